"""Reports over the star schema and the dimension histories.

The fact and the type-2 histories are the ones a backfill over every landing
day produces, computed in one pass (:class:`starmart.plans.loads.StarHistory`).
A fact row joins a dimension on its surrogate key, whatever that version's
``current_flag``, so old sales keep the attributes they were sold with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.merge import snapshot_diff
from starmart.plans.dimension_sql import (
    CUSTOMER_FLAT_SQL,
    DIM_CUSTOMER_SQL,
    EMPLOYEE_FLAT_SQL,
    PRODUCT_FLAT_SQL,
)
from starmart.plans.dimensions import CUSTOMER, SOURCE_OF, SPECS, flattened_snapshot, with_city_country
from starmart.plans.loads import StarHistory, dimension_history
from starmart.plans.sales import lines_by_order
from starmart.plans.star import star_query
from starmart.sources.tables import Sources, parse_day

MONEY = "decimal(30,2)"

REVENUE_BY_COUNTRY_MONTH_SQL = f"""
WITH days AS (SELECT DISTINCT snapshotDate AS d FROM shopper WHERE snapshotDate IS NOT NULL),
flat AS ({CUSTOMER_FLAT_SQL}),
f AS (
  SELECT o.orderDate, o.customerID, l.subTotal, l.quantity
  FROM sale_order o LEFT JOIN (SELECT DISTINCT * FROM order_detail) l ON l.orderID = o.orderID
  WHERE o.orderDate IN (SELECT d FROM days)
)
SELECT c.country, CAST(year(f.orderDate) * 100 + month(f.orderDate) AS INTEGER) AS year_month,
       CAST(sum(f.subTotal) AS DECIMAL(30,2)) AS revenue, CAST(sum(f.quantity) AS BIGINT) AS units,
       CAST(count(*) AS BIGINT) AS line_rows
FROM f LEFT JOIN flat c ON c.customer_id = f.customerID AND c.snapshotDate = f.orderDate
GROUP BY 1, 2
"""


#: Revenue, units and fact rows.
SALES_MEASURES = {"revenue": ("sum", "sub_total", MONEY), "units": ("sum", "quantity", "bigint"), "line_rows": ("count", "*", "bigint")}


def country_month_revenue(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Revenue, units and fact rows per customer country and ``yyyyMM`` of the fact."""
    fact = fact.withColumn("year_month", (F.col("date_key") / 100).cast("int"))
    return star_query(
        fact, {"customer_sk": (dim_customer, "customer_sk")}, ["country", "year_month"],
        SALES_MEASURES,
    )


def revenue_by_country_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units and fact rows per customer country and calendar month."""
    star = StarHistory(Sources(spark, source_dir))
    return country_month_revenue(star.fact(keys=("customer",)), star.dimension("customer"))


CATEGORY_SALES_ROLLUP_SQL = f"""
WITH days AS (SELECT DISTINCT snapshotDate AS d FROM shopper WHERE snapshotDate IS NOT NULL),
flat AS ({PRODUCT_FLAT_SQL}),
f AS (
  SELECT o.orderDate, l.productID, l.subTotal, l.quantity
  FROM sale_order o JOIN (SELECT DISTINCT * FROM order_detail) l ON l.orderID = o.orderID
  WHERE o.orderDate IN (SELECT d FROM days)
),
x AS (SELECT p.parent_category_name, p.category_name, f.subTotal, f.quantity
      FROM f JOIN flat p ON p.product_id = f.productID AND p.snapshotDate = f.orderDate)
SELECT CAST(2 - grouping(parent_category_name) - grouping(category_name) AS INTEGER) AS level,
       parent_category_name, category_name,
       CAST(sum(subTotal) AS DECIMAL(30,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(count(*) AS BIGINT) AS line_rows
FROM x GROUP BY ROLLUP (parent_category_name, category_name)
"""


def category_sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and units by parent category and category, with subtotals and a grand total."""
    star = StarHistory(Sources(spark, source_dir))
    return category_rollup(star.fact(keys=("product",)), star.dimension("product"))


def category_rollup(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Rollup of the fact over (parent category, category) with ``level`` 2, 1, 0."""
    fact = fact.where(F.col("product_sk").isNotNull()).groupBy("product_sk").agg(
        F.sum("sub_total").alias("sub_total"), F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("line_rows"))
    prod = dim_product.select(
        F.col("product_sk").alias("_sk"), "parent_category_name", "category_name")
    j = fact.join(prod, fact["product_sk"] == prod["_sk"], "inner")
    g = j.rollup("parent_category_name", "category_name").agg(
        F.grouping_id().alias("_gid"),
        F.sum("sub_total").cast(MONEY).alias("revenue"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("line_rows").alias("line_rows"),
    )
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0).cast("int")
    return g.select(level.alias("level"), "parent_category_name", "category_name", "revenue",
                    "units", "line_rows")


CUSTOMER_AS_OF_SQL = f"""
SELECT * FROM ({DIM_CUSTOMER_SQL}) h
WHERE h.effective_date <= DATE '2024-05-09' AND DATE '2024-05-09' < h.expiration_date
"""


def versions_valid_on(dim: DataFrame, day: dt.date) -> DataFrame:
    """Rows of a type-2 dimension valid on ``day``: ``effective_date <= day < expiration_date``."""
    return dim.where((F.col("effective_date") <= F.lit(day))
                     & (F.lit(day) < F.col("expiration_date")))


def customer_as_of(spark: SparkSession, source_dir: str, as_of="2024-05-09") -> DataFrame:
    """The customer dimension as it stood on ``as_of``: the version valid that day."""
    hist = dimension_history(Sources(spark, source_dir), "customer")
    return versions_valid_on(hist, parse_day(as_of))


SCD2_INTEGRITY_REPORT_SQL = f"""
WITH h AS ({DIM_CUSTOMER_SQL}),
ne AS (SELECT * FROM h WHERE effective_date < expiration_date)
SELECT 'duplicate_sk' AS check_name,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS violations
FROM (SELECT count(*) AS n FROM h GROUP BY customer_sk HAVING count(*) > 1)
UNION ALL
SELECT 'multiple_open', CAST(count(*) AS BIGINT)
FROM (SELECT customer_id FROM h WHERE current_flag = 1 GROUP BY customer_id HAVING count(*) > 1)
UNION ALL
SELECT 'overlapping_versions', CAST(count(*) AS BIGINT)
FROM ne a JOIN ne b ON a.customer_id = b.customer_id AND a.customer_sk < b.customer_sk
WHERE a.effective_date < b.expiration_date AND b.effective_date < a.expiration_date
UNION ALL
SELECT 'bad_flag', CAST(count(*) AS BIGINT) FROM h
WHERE current_flag IS DISTINCT FROM (CASE WHEN expiration_date = DATE '9999-12-31' THEN 1 ELSE 0 END)
UNION ALL
SELECT 'sk_gaps', CAST(coalesce(max(customer_sk), 0) - count(DISTINCT customer_sk) AS BIGINT)
FROM h WHERE customer_sk >= 1
"""


def scd2_integrity_checks(dim: DataFrame, key: str, sk: str) -> DataFrame:
    """Violation counts of a type-2 dimension's invariants, one row per check.

    Overlapping versions are counted without pairing rows: per key, a sweep
    over start and end events counts, for each version, the earlier-starting
    versions that have not yet ended.
    """
    dup = dim.groupBy(sk).count().where(F.col("count") > 1).agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("v"))
    multi = dim.where(F.col("current_flag") == 1).groupBy(key).count() \
        .where(F.col("count") > 1).agg(F.count(F.lit(1)).cast("long").alias("v"))
    ne = dim.where(F.col("effective_date") < F.col("expiration_date"))
    events = ne.select(key, F.col("effective_date").alias("_at"), F.lit(1).alias("_start"),
                       F.col(sk).alias("_tie")).unionByName(
        ne.select(key, F.col("expiration_date").alias("_at"), F.lit(0).alias("_start"),
                  F.col(sk).alias("_tie")))
    w = Window.partitionBy(key).orderBy("_at", "_start", "_tie").rowsBetween(
        Window.unboundedPreceding, 0)
    swept = events.select(
        "_start",
        (F.sum("_start").over(w) - 1).alias("_starts_before"),
        F.sum(1 - F.col("_start")).over(w).alias("_ended"),
    )
    overlap = swept.where(F.col("_start") == 1).agg(
        F.coalesce(F.sum(F.col("_starts_before") - F.col("_ended")), F.lit(0)).cast("long")
        .alias("v"))
    expected = F.when(F.col("expiration_date") == F.lit(dt.date(9999, 12, 31)), 1).otherwise(0)
    bad = dim.where(~F.col("current_flag").eqNullSafe(expected)).agg(
        F.count(F.lit(1)).cast("long").alias("v"))
    gaps = dim.where(F.col(sk) >= 1).agg(
        (F.coalesce(F.max(sk), F.lit(0)) - F.count_distinct(sk)).cast("long").alias("v"))
    parts = [("duplicate_sk", dup), ("multiple_open", multi), ("overlapping_versions", overlap),
             ("bad_flag", bad), ("sk_gaps", gaps)]
    out = None
    for name, df in parts:
        row = df.select(F.lit(name).alias("check_name"), F.col("v").alias("violations"))
        out = row if out is None else out.unionByName(row)
    return out


def scd2_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the type-2 customer dimension for broken history."""
    dim = dimension_history(Sources(spark, source_dir), "customer").checkpoint()
    return scd2_integrity_checks(dim, "customer_id", "customer_sk")


CUSTOMER_360_SQL = f"""
WITH h AS ({DIM_CUSTOMER_SQL}),
t AS (SELECT orderID, sum(subTotal) AS s FROM (SELECT DISTINCT * FROM order_detail) GROUP BY orderID),
o AS (SELECT o.customerID, count(*) AS orders, coalesce(sum(t.s), 0) AS revenue,
             max(o.orderDate) AS last_order_date
      FROM sale_order o LEFT JOIN t ON t.orderID = o.orderID GROUP BY o.customerID),
fb AS (SELECT customerID, arg_min(branchID, (-n, branchID)) AS b
       FROM (SELECT customerID, branchID, count(*) AS n FROM sale_order
             WHERE branchID IS NOT NULL GROUP BY 1, 2) GROUP BY customerID)
SELECT h.customer_id, h.fullname, h.email, h.city, h.country,
       CAST(coalesce(o.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(o.revenue, 0) AS DECIMAL(30,2)) AS revenue,
       o.last_order_date, fb.b AS favourite_branch
FROM h LEFT JOIN o ON o.customerID = h.customer_id LEFT JOIN fb ON fb.customerID = h.customer_id
WHERE h.current_flag = 1
"""


def customer_360(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current customers with lifetime orders, revenue, favourite shop and last order date."""
    from starmart.plans.sales import orders_with_totals

    src = Sources(spark, source_dir)
    current = dimension_history(src, "customer").where(F.col("current_flag") == 1)
    orders = orders_with_totals(src).where(F.col("customerID").isNotNull())
    stats = orders.groupBy("customerID").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast(MONEY).alias("revenue"),
        F.max("orderDate").alias("last_order_date"))
    per_shop = orders.where(F.col("branchID").isNotNull()).groupBy("customerID", "branchID") \
        .agg(F.count(F.lit(1)).alias("n"))
    fav = per_shop.groupBy("customerID").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("branchID").alias("b"))).alias("_f")
    ).select(F.col("customerID").alias("_fc"), F.col("_f.b").alias("favourite_branch"))
    j = (current.join(stats, current["customer_id"] == stats["customerID"], "left")
         .join(fav, current["customer_id"] == fav["_fc"], "left"))
    return j.select(
        "customer_id", "fullname", "email", "city", "country",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
        "last_order_date", "favourite_branch")


# --- cubes and rankings over snapshots of the order date -------------------------------------
def _lines_with_orders(src: Sources, orders: DataFrame) -> DataFrame:
    return lines_by_order(src).join(orders, "orderID")


def _customer_country_on(src: Sources) -> DataFrame:
    """(customerID, snapshotDate) → country of the customer's city that day."""
    shop = src.table("shopper").select("customerID", "snapshotDate", "cityID").distinct()
    return with_city_country(shop, "cityID", src).select(
        F.col("customerID").alias("_c_id"), F.col("snapshotDate").alias("_c_day"),
        "cityID", "city", "country")


SALES_CUBE_COUNTRY_LINE_DAY_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_detail),
x AS (
  SELECT co.country, p.productLine AS product_line, o.orderDate AS order_date, l.subTotal, l.quantity
  FROM l JOIN sale_order o ON o.orderID = l.orderID
  LEFT JOIN (SELECT DISTINCT customerID, snapshotDate, cityID FROM shopper) s
    ON s.customerID = o.customerID AND s.snapshotDate = o.orderDate
  LEFT JOIN city c ON c.cityID = s.cityID
  LEFT JOIN country co ON co.countryID = c.countryID
  LEFT JOIN (SELECT DISTINCT productID, snapshotDate, productLine FROM product) p
    ON p.productID = l.productID AND p.snapshotDate = o.orderDate
)
SELECT CAST(grouping(country, product_line, order_date) AS INTEGER) AS grouping_id,
       country, product_line, order_date,
       CAST(sum(subTotal) AS DECIMAL(30,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
FROM x GROUP BY CUBE (country, product_line, order_date)
"""


def sales_cube_country_line_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue cube over customer country, product line and order date."""
    src = Sources(spark, source_dir)
    orders, cc = src.table("sale_order"), _customer_country_on(src)
    rows = _lines_with_orders(src, orders.join(
        cc, (orders["customerID"] == cc["_c_id"]) & (orders["orderDate"] == cc["_c_day"]), "left"))
    prod = src.table("product").select(
        F.col("productID").alias("_p_id"), F.col("snapshotDate").alias("_p_day"),
        F.col("productLine").alias("product_line")).distinct()
    x = rows.join(prod, (rows["productID"] == prod["_p_id"]) & (rows["orderDate"] == prod["_p_day"]), "left")
    # The cube copies its rows for every grouping set: it gets sums, not order lines.
    sums = x.groupBy("country", "product_line", F.col("orderDate").alias("order_date")).agg(
        F.sum("subTotal").alias("subTotal"), F.sum("quantity").alias("quantity"))
    g = sums.cube("country", "product_line", "order_date").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.sum("subTotal").cast(MONEY).alias("revenue"),
        F.sum("quantity").cast("long").alias("units"))
    return g.select("grouping_id", "country", "product_line", "order_date", "revenue", "units")


TOP_CITIES_PER_COUNTRY_SQL = """
WITH t AS (SELECT orderID, sum(subTotal) AS s FROM (SELECT DISTINCT * FROM order_detail) GROUP BY orderID),
x AS (
  SELECT co.country, s.cityID, c.city, t.s
  FROM sale_order o
  JOIN (SELECT DISTINCT customerID, snapshotDate, cityID FROM shopper) s
    ON s.customerID = o.customerID AND s.snapshotDate = o.orderDate
  LEFT JOIN city c ON c.cityID = s.cityID
  LEFT JOIN country co ON co.countryID = c.countryID
  LEFT JOIN t ON t.orderID = o.orderID
  WHERE s.cityID IS NOT NULL
),
g AS (SELECT country, cityID, any_value(city) AS city, sum(s) AS revenue FROM x GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY revenue DESC NULLS LAST, cityID) AS rk FROM g)
SELECT country, CAST(rk AS INTEGER) AS rank, cityID AS city_id, city,
       CAST(revenue AS DECIMAL(30,2)) AS revenue FROM r WHERE rk <= 3
"""


def top_cities_per_country(spark: SparkSession, source_dir: str, top: int = 3) -> DataFrame:
    """The cities with the highest revenue in each customer country."""
    from starmart.plans.sales import order_line_totals

    src = Sources(spark, source_dir)
    totals = order_line_totals(src).select(F.col("orderID").alias("_t_o"), "line_total")
    orders = src.table("sale_order").select("orderID", "customerID", "orderDate")
    cc = _customer_country_on(src).where(F.col("cityID").isNotNull())
    x = (orders.join(cc, (orders["customerID"] == cc["_c_id"])
                     & (orders["orderDate"] == cc["_c_day"]), "inner")
         .join(totals, orders["orderID"] == totals["_t_o"], "left"))
    g = x.groupBy("country", "cityID").agg(F.first("city").alias("city"),
                                            F.sum("line_total").cast(MONEY).alias("revenue"))
    w = Window.partitionBy("country").orderBy(F.col("revenue").desc_nulls_last(), "cityID")
    return g.withColumn("rank", F.row_number().over(w).cast("int")).where(
        F.col("rank") <= top).select("country", "rank", F.col("cityID").alias("city_id"),
                                     "city", "revenue")


PRODUCT_LINE_RUNNING_REVENUE_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_detail),
x AS (SELECT p.productLine AS product_line, o.orderDate AS order_date, l.subTotal
      FROM l JOIN sale_order o ON o.orderID = l.orderID
      LEFT JOIN (SELECT DISTINCT productID, snapshotDate, productLine FROM product) p
        ON p.productID = l.productID AND p.snapshotDate = o.orderDate
      WHERE o.orderDate IS NOT NULL),
g AS (SELECT product_line, order_date, sum(subTotal) AS revenue FROM x GROUP BY 1, 2)
SELECT product_line, order_date, CAST(revenue AS DECIMAL(30,2)) AS revenue,
       CAST(sum(revenue) OVER (PARTITION BY product_line ORDER BY order_date
                               ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2)) AS running_revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY product_line) = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY product_line) AS DOUBLE)
       END AS day_share
FROM g
"""


def product_line_running_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue per product line with a running total and each day's share."""
    src = Sources(spark, source_dir)
    # A product's day has one line, so its sales are summed before they meet it.
    rows = _lines_with_orders(src, src.table("sale_order").where(F.col("orderDate").isNotNull())).groupBy(
        "productID", "orderDate").agg(F.sum("subTotal").alias("subTotal"))
    prod = src.table("product").select(
        F.col("productID").alias("_p_id"), F.col("snapshotDate").alias("_p_day"),
        F.col("productLine").alias("product_line")).distinct()
    x = rows.join(prod, (rows["productID"] == prod["_p_id"])
                  & (rows["orderDate"] == prod["_p_day"]), "left")
    g = x.groupBy("product_line", F.col("orderDate").alias("order_date")).agg(
        F.sum("subTotal").cast(MONEY).alias("revenue"))
    w = Window.partitionBy("product_line").orderBy("order_date").rowsBetween(
        Window.unboundedPreceding, 0)
    total = F.sum("revenue").over(Window.partitionBy("product_line"))
    return g.select(
        "product_line", "order_date", "revenue",
        F.sum("revenue").over(w).cast("decimal(38,2)").alias("running_revenue"),
        F.when(total != 0, F.col("revenue").cast("double") / total.cast("double")).alias(
            "day_share"))


# --- snapshot comparisons ---------------------------------------------------------------------
SNAPSHOT_DIFF_CUSTOMER_SQL = f"""
WITH flat AS ({CUSTOMER_FLAT_SQL}),
a AS (SELECT * FROM flat WHERE snapshotDate = DATE '2024-05-06'),
b AS (SELECT * FROM flat WHERE snapshotDate = DATE '2024-05-07')
SELECT coalesce(b.customer_id, a.customer_id) AS customer_id,
       CASE WHEN a.customer_id IS NULL THEN 'insert' WHEN b.customer_id IS NULL THEN 'delete'
            WHEN a.phone IS DISTINCT FROM b.phone OR a.email IS DISTINCT FROM b.email
              OR a.city IS DISTINCT FROM b.city OR a.country IS DISTINCT FROM b.country
            THEN 'update' ELSE 'nochange' END AS action,
       CASE WHEN a.customer_id IS NULL OR b.customer_id IS NULL THEN ''
            ELSE concat_ws(',',
              CASE WHEN a.phone IS DISTINCT FROM b.phone THEN 'phone' END,
              CASE WHEN a.email IS DISTINCT FROM b.email THEN 'email' END,
              CASE WHEN a.city IS DISTINCT FROM b.city THEN 'city' END,
              CASE WHEN a.country IS DISTINCT FROM b.country THEN 'country' END) END AS changed_columns
FROM a FULL OUTER JOIN b ON a.customer_id = b.customer_id
"""


def snapshot_diff_customer(spark: SparkSession, source_dir: str, old_day=None,
                           new_day=None) -> DataFrame:
    """Label each customer insert, update, delete or nochange between two snapshot days.

    The days default to the first two landing days.
    """
    src = Sources(spark, source_dir)
    if old_day is None or new_day is None:
        days = src.landing_days("shopper")
        old_day, new_day = days[0], days[1]
    old = flattened_snapshot(src, "customer", parse_day(old_day))
    new = flattened_snapshot(src, "customer", parse_day(new_day))
    cols = [CUSTOMER.key, *CUSTOMER.attributes]
    d = snapshot_diff(new.select(cols), old.select(cols), CUSTOMER.key, CUSTOMER.tracked)
    return d.select(F.coalesce("n_customer_id", "o_customer_id").alias("customer_id"),
                    "action", "changed_columns")


def change_counts(snapshots: DataFrame, spec, days: list[dt.date]) -> DataFrame:
    """Per landing day: keys inserted, updated, deleted and unchanged since the previous day.

    One window pass per key over its days (at most one row per key and day).
    """
    spark = snapshots.sparkSession
    index = spark.createDataFrame([(d, i) for i, d in enumerate(days)],
                                  "snapshotDate date, _i int")
    rows = snapshots.join(F.broadcast(index), "snapshotDate")
    w = Window.partitionBy(spec.key).orderBy("_i")
    prev_i, next_i = F.lag("_i").over(w), F.lead("_i").over(w)
    differs = None
    for c in spec.tracked:
        d = ~F.col(c).eqNullSafe(F.lag(c).over(w))
        differs = d if differs is None else differs | d
    present_before = prev_i.isNotNull() & (prev_i == F.col("_i") - 1)
    labelled = rows.select(
        "_i",
        F.when(~present_before, "inserts").when(differs, "updates").otherwise("nochange")
        .alias("_label"),
        ((next_i.isNull() | (next_i != F.col("_i") + 1))
         & (F.col("_i") < len(days) - 1)).alias("_gone_next"),
    )
    present = labelled.groupBy("_i").agg(
        F.count(F.when(F.col("_label") == "inserts", 1)).alias("inserts"),
        F.count(F.when(F.col("_label") == "updates", 1)).alias("updates"),
        F.count(F.when(F.col("_label") == "nochange", 1)).alias("nochange"))
    gone = labelled.where("_gone_next").groupBy((F.col("_i") + 1).alias("_i")).agg(
        F.count(F.lit(1)).alias("deletes"))
    out = index.join(present, "_i", "left").join(gone, "_i", "left")
    return out.select(
        F.col("snapshotDate").alias("snapshot_date"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
          for c in ("inserts", "updates", "deletes", "nochange")])


def daily_change_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dimension and landing day: inserts, updates, deletes and unchanged keys."""
    src = Sources(spark, source_dir)
    out = None
    for dim, spec in SPECS.items():
        days = src.landing_days(SOURCE_OF[dim])
        counts = change_counts(flattened_snapshot(src, dim), spec, days).select(
            F.lit(dim).alias("dimension"), "*")
        out = counts if out is None else out.unionByName(counts)
    return out


CUSTOMER_GEOGRAPHY_SQL = """
SELECT s.customerID, s.firstName, s.lastName, c.city, co.country
FROM (SELECT DISTINCT * FROM shopper WHERE snapshotDate = DATE '2024-05-12') s
JOIN city c ON c.cityID = s.cityID JOIN country co ON co.countryID = c.countryID
"""


def customer_geography(spark: SparkSession, source_dir: str, day=None) -> DataFrame:
    """Customers of one snapshot day (default the last) with resolved city and country."""
    src = Sources(spark, source_dir)
    day = parse_day(day) if day is not None else src.landing_days("shopper")[-1]
    shop = src.snapshot("shopper", day)
    city = src.table("city")
    country = src.table("country").withColumnRenamed("countryID", "_co")
    j = (shop.join(city.withColumnRenamed("cityID", "_ci"), shop["cityID"] == F.col("_ci"))
         .join(country, F.col("countryID") == F.col("_co")))
    return j.select("customerID", "firstName", "lastName", "city", "country")


# --- more star queries over the backfilled fact ------------------------------------------------
REVENUE_BY_STAFF_POSITION_SQL = f"""
WITH days AS (SELECT DISTINCT snapshotDate AS d FROM shopper WHERE snapshotDate IS NOT NULL),
flat AS ({EMPLOYEE_FLAT_SQL}),
f AS (
  SELECT o.orderDate, o.employeeID, l.subTotal, l.quantity
  FROM sale_order o LEFT JOIN (SELECT DISTINCT * FROM order_detail) l ON l.orderID = o.orderID
  WHERE o.orderDate IN (SELECT d FROM days)
)
SELECT e.position, CAST(sum(f.subTotal) AS DECIMAL(30,2)) AS revenue,
       CAST(sum(f.quantity) AS BIGINT) AS units, CAST(count(*) AS BIGINT) AS line_rows
FROM f LEFT JOIN flat e ON e.employee_id = f.employeeID AND e.snapshotDate = f.orderDate
GROUP BY 1
"""


def revenue_by_staff_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units and fact rows by the seller's position at the time of the sale."""
    star = StarHistory(Sources(spark, source_dir))
    return star_query(
        star.fact(keys=("employee",)), {"employee_sk": (star.dimension("employee"), "employee_sk")},
        ["position"],
        SALES_MEASURES,
    )


REVENUE_BY_AD_MEDIUM_SQL = """
WITH days AS (SELECT DISTINCT snapshotDate AS d FROM shopper WHERE snapshotDate IS NOT NULL),
p AS (SELECT DISTINCT promotionID, snapshotDate, adsMediaType FROM promotion),
f AS (
  SELECT o.orderDate, o.promotionID, l.subTotal, l.quantity
  FROM sale_order o LEFT JOIN (SELECT DISTINCT * FROM order_detail) l ON l.orderID = o.orderID
  WHERE o.orderDate IN (SELECT d FROM days)
)
SELECT p.adsMediaType AS ads_media_type, CAST(sum(f.subTotal) AS DECIMAL(30,2)) AS revenue,
       CAST(sum(f.quantity) AS BIGINT) AS units, CAST(count(*) AS BIGINT) AS line_rows
FROM f LEFT JOIN p ON p.promotionID = f.promotionID AND p.snapshotDate = f.orderDate
GROUP BY 1
"""


def revenue_by_ad_medium(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units and fact rows by the advertising medium of the order's promotion.

    The promotion is the type-1 row loaded on the order's day; orders without
    a promotion, or whose promotion was not loaded that day, form the NULL group.
    """
    star = StarHistory(Sources(spark, source_dir))
    fact = star.fact(keys=("promotion",)).withColumn("_day", F.to_date(
        F.col("date_key").cast("string"), "yyyyMMdd"))
    states = star.promotion_states().select(
        F.col("load_date").alias("_p_day"), F.col("promotion_sk").alias("_p_sk"),
        "ads_media_type")
    j = fact.join(states, (fact["promotion_sk"] == states["_p_sk"])
                  & (fact["_day"] == states["_p_day"]), "left")
    return j.groupBy("ads_media_type").agg(
        F.sum("sub_total").cast(MONEY).alias("revenue"),
        F.sum("quantity").cast("long").alias("units"), F.count(F.lit(1)).alias("line_rows"))


# --- history audit ------------------------------------------------------------------------------
DIM_CUSTOMER_CHANGES_SQL = f"""
WITH h AS ({DIM_CUSTOMER_SQL}),
w AS (SELECT *, lag(expiration_date) OVER k AS prev_end, lag(phone) OVER k AS p_phone,
             lag(email) OVER k AS p_email, lag(city) OVER k AS p_city,
             lag(country) OVER k AS p_country,
             row_number() OVER k AS rn
      FROM h WINDOW k AS (PARTITION BY customer_id ORDER BY effective_date, customer_sk)),
c AS (SELECT *, rn > 1 AND prev_end = effective_date AS is_update,
             rn > 1 AND prev_end < effective_date AS is_return FROM w)
SELECT customer_id, CAST(count(*) AS BIGINT) AS versions,
       CAST(count(*) FILTER (WHERE is_update) AS BIGINT) AS updates,
       CAST(count(*) FILTER (WHERE is_return) AS BIGINT) AS returns,
       concat_ws(',',
         CASE WHEN bool_or(is_update AND phone IS DISTINCT FROM p_phone) THEN 'phone' END,
         CASE WHEN bool_or(is_update AND email IS DISTINCT FROM p_email) THEN 'email' END,
         CASE WHEN bool_or(is_update AND city IS DISTINCT FROM p_city) THEN 'city' END,
         CASE WHEN bool_or(is_update AND country IS DISTINCT FROM p_country) THEN 'country' END
       ) AS changed_columns,
       bool_or(current_flag = 1) AS is_current
FROM c GROUP BY customer_id
"""


def version_changes(dim: DataFrame, key: str, sk: str, tracked) -> DataFrame:
    """Per key: versions, in-place updates, returns after an absence, and changed columns.

    A window per key runs over that key's versions only (one per change), so a
    key with a long history is still a small group.
    """
    w = Window.partitionBy(key).orderBy("effective_date", sk)
    prev_end = F.lag("expiration_date").over(w)
    first = F.row_number().over(w) == 1
    marked = dim.select(
        key, "current_flag",
        (~first & (prev_end == F.col("effective_date"))).alias("_upd"),
        (~first & (prev_end < F.col("effective_date"))).alias("_ret"),
        *[(~F.col(c).eqNullSafe(F.lag(c).over(w))).alias("_d_" + c) for c in tracked],
    )
    agg = marked.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col("_upd"), 1)).alias("updates"),
        F.count(F.when(F.col("_ret"), 1)).alias("returns"),
        *[F.max(F.col("_upd") & F.col("_d_" + c)).alias("_c_" + c) for c in tracked],
        F.max(F.col("current_flag") == 1).alias("is_current"),
    )
    changed = F.concat_ws(",", *[F.when(F.col("_c_" + c), F.lit(c)) for c in tracked])
    return agg.select(key, "versions", "updates", "returns", changed.alias("changed_columns"),
                      "is_current")


def dim_customer_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: how the type-2 history changed — versions, updates, returns, columns."""
    hist = dimension_history(Sources(spark, source_dir), "customer")
    return version_changes(hist, "customer_id", "customer_sk", CUSTOMER.tracked)
