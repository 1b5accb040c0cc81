"""Hierarchies: the category tree, management chains and the product catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.hierarchy import CYCLE, ROOT, walk_to_top
from starmart.plans.dimension_sql import DIM_PRODUCT_SQL
from starmart.plans.loads import dimension_history
from starmart.sources.tables import Sources


CATEGORY_WALK_SQL = """
WITH RECURSIVE w(start_id, parent_id, names, visited) AS (
  SELECT categoryID, parentCategoryID, [categoryName], [categoryID] FROM category
  UNION ALL
  SELECT w.start_id, c.parentCategoryID, list_append(w.names, c.categoryName),
         list_append(w.visited, c.categoryID)
  FROM w JOIN category c ON c.categoryID = w.parent_id
  WHERE NOT list_contains(w.visited, c.categoryID)
),
last AS (SELECT start_id, arg_max(names, len(visited)) AS names,
                arg_max(visited, len(visited)) AS visited,
                arg_max(parent_id IS NULL, len(visited)) AS complete
         FROM w GROUP BY start_id)
SELECT start_id AS categoryID, visited[len(visited)] AS root_id,
       CAST(len(visited) AS INTEGER) AS depth,
       array_to_string(list_reverse(list_filter(names, lambda x: x IS NOT NULL)), ' > ') AS path,
       complete AS is_complete
FROM last
"""

CATEGORY_PATHS_SQL = CATEGORY_WALK_SQL


def category_path_table(category: DataFrame) -> DataFrame:
    """categoryID → root_id, depth, path of names from the root and is_complete."""
    walks = walk_to_top(category, "categoryID", "parentCategoryID", label="categoryName")
    return walks.select(
        F.col("start").alias("categoryID"), F.col("top").alias("root_id"),
        F.size("visited").cast("int").alias("depth"),
        F.array_join(F.reverse("labels"), " > ").alias("path"),
        (F.col("stop") == ROOT).alias("is_complete"),
    )


def category_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every category with its root, depth and full path of names."""
    return category_path_table(Sources(spark, source_dir).table("category"))


def management_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every employee of the last snapshot day: top of the chain, levels, cycle flag."""
    src = Sources(spark, source_dir)
    last = src.landing_days("employee")[-1]
    staff = src.snapshot("employee", last).select("employeeID", "managerID")
    walks = walk_to_top(staff, "employeeID", "managerID")
    return walks.select(
        F.col("start").alias("employeeID"), F.col("top").alias("top_manager_id"),
        F.col("steps").cast("int").alias("levels"), (F.col("stop") == CYCLE).alias("has_cycle"))


CURRENT_PRODUCT_CATALOGUE_SQL = f"""
WITH h AS ({DIM_PRODUCT_SQL}),
paths AS ({CATEGORY_WALK_SQL}),
lastp AS (SELECT DISTINCT productID, categoryID FROM product
          WHERE snapshotDate = (SELECT max(snapshotDate) FROM product))
SELECT h.product_sk, h.product_id, h.product_name, h.selling_price, h.avail, h.color_name,
       paths.path AS category_path
FROM h LEFT JOIN lastp ON lastp.productID = h.product_id
LEFT JOIN paths ON paths.categoryID = lastp.categoryID
WHERE h.current_flag = 1
"""


def current_product_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open product versions with the full category path of the last snapshot day and colour."""
    src = Sources(spark, source_dir)
    last = src.landing_days("product")[-1]
    current = dimension_history(src, "product").where(F.col("current_flag") == 1)
    cats = src.snapshot("product", last).select(
        F.col("productID").alias("_pid"), "categoryID").distinct()
    paths = category_path_table(src.table("category")).select(
        F.col("categoryID").alias("_cid"), F.col("path").alias("category_path"))
    j = (current.join(cats, current["product_id"] == cats["_pid"], "left")
         .join(paths, F.col("categoryID") == paths["_cid"], "left"))
    return j.select("product_sk", "product_id", "product_name", "selling_price", "avail",
                    "color_name", "category_path")
