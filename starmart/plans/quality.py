"""Data-quality jobs: snapshot key checks, referential integrity, line quarantine,
and the small maintenance writes (upserts, order-total refresh)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.columns import full_name, line_subtotal, row_hash, split_full_name
from starmart.operators.merge import update_from, upsert_by_key
from starmart.plans.quality_checks import snapshot_key_report
from starmart.plans.pipeline import run_concurrently
from starmart.plans.sales import materialised, order_line_totals
from starmart.session import work_dir
from starmart.sources.schemas import SNAPSHOT_TABLES
from starmart.sources.tables import Sources, distinct_by, parse_day
from starmart.sources.warehouse import replace_table

VALIDATE_SNAPSHOT_KEYS_SQL = " UNION ALL ".join(
    f"""
SELECT '{t}' AS table_name, snapshotDate AS snapshot_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count({k}) AS BIGINT) AS null_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t} x
                         WHERE x.snapshotDate IS NOT DISTINCT FROM s.snapshotDate)) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {t} y
                 WHERE y.snapshotDate IS NOT DISTINCT FROM s.snapshotDate AND y.{k} IS NOT NULL)
              GROUP BY {k} HAVING count(*) > 1)) AS BIGINT) AS conflicting_keys,
       (count(*) - count({k}) = 0 AND (SELECT count(*) FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {t} z
                 WHERE z.snapshotDate IS NOT DISTINCT FROM s.snapshotDate AND z.{k} IS NOT NULL)
              GROUP BY {k} HAVING count(*) > 1)) = 0) AS passed
FROM {t} s GROUP BY snapshotDate"""
    for t, k in SNAPSHOT_TABLES.items())


def validate_snapshot_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per snapshot table and day: rows, NULL keys, repeated rows, conflicting keys, passed."""
    src = Sources(spark, source_dir)
    out = None
    for table, key in SNAPSHOT_TABLES.items():
        rep = snapshot_key_report(src.table(table), key).select(
            F.lit(table).alias("table_name"), F.col("snapshotDate").alias("snapshot_date"),
            "rows", "null_keys", "repeated_rows", "conflicting_keys",
            ((F.col("null_keys") == 0) & (F.col("conflicting_keys") == 0)).alias("passed"))
        out = rep if out is None else out.unionByName(rep)
    return out


REFERENTIAL_INTEGRITY_REPORT_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_detail)
SELECT 'line_order' AS check_name, CAST(count(orderID) AS BIGINT) AS checked,
       CAST(count(*) FILTER (WHERE orderID IS NOT NULL AND orderID NOT IN (SELECT orderID FROM sale_order WHERE orderID IS NOT NULL)) AS BIGINT) AS broken FROM l
UNION ALL
SELECT 'line_product', CAST(count(productID) AS BIGINT),
       CAST(count(*) FILTER (WHERE productID IS NOT NULL AND productID NOT IN (SELECT productID FROM product WHERE productID IS NOT NULL)) AS BIGINT) FROM l
UNION ALL
SELECT 'order_customer', CAST(count(customerID) AS BIGINT),
       CAST(count(*) FILTER (WHERE customerID IS NOT NULL AND customerID NOT IN (SELECT customerID FROM shopper WHERE customerID IS NOT NULL)) AS BIGINT) FROM sale_order
UNION ALL
SELECT 'order_employee', CAST(count(employeeID) AS BIGINT),
       CAST(count(*) FILTER (WHERE employeeID IS NOT NULL AND employeeID NOT IN (SELECT employeeID FROM employee WHERE employeeID IS NOT NULL)) AS BIGINT) FROM sale_order
UNION ALL
SELECT 'order_branch', CAST(count(branchID) AS BIGINT),
       CAST(count(*) FILTER (WHERE branchID IS NOT NULL AND branchID NOT IN (SELECT branchID FROM branch WHERE branchID IS NOT NULL)) AS BIGINT) FROM sale_order
UNION ALL
SELECT 'order_promotion', CAST(count(promotionID) AS BIGINT),
       CAST(count(*) FILTER (WHERE promotionID IS NOT NULL AND promotionID NOT IN (SELECT promotionID FROM promotion WHERE promotionID IS NOT NULL)) AS BIGINT) FROM sale_order
UNION ALL
SELECT 'order_without_lines', CAST(count(orderID) AS BIGINT),
       CAST(count(*) FILTER (WHERE orderID NOT IN (SELECT orderID FROM order_detail WHERE orderID IS NOT NULL)) AS BIGINT) FROM sale_order
"""


def _broken(rows: DataFrame, col: str, parent: DataFrame, parent_col: str, name: str) -> DataFrame:
    keys = parent.select(F.col(parent_col).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    checked = rows.where(F.col(col).isNotNull())
    flagged = checked.join(keys, checked[col] == keys["_pk"], "left")
    return flagged.agg(F.count(F.lit(1)).alias("checked"),
                       F.count(F.when(F.col("_pk").isNull(), 1)).alias("broken")).select(
        F.lit(name).alias("check_name"), F.col("checked").cast("long"),
        F.col("broken").cast("long"))


def _broken_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Both references of the distinct lines, checked in one pass: lines are counted per product before they meet it."""
    known = orders.select(F.col("orderID").alias("_o")).where(F.col("_o").isNotNull()).distinct()
    sold = products.select(F.col("productID").alias("_p")).where(F.col("_p").isNotNull()).distinct()
    own = distinct_by(lines, "orderID")
    per_product = own.join(known, own["orderID"] == known["_o"], "left").groupBy("productID").agg(
        F.count(F.lit(1)).alias("n"), F.count("orderID").alias("orders"), F.count("_o").alias("found"))
    sums = per_product.join(sold, per_product["productID"] == sold["_p"], "left").agg(*[
        F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in {
            "orders": F.col("orders"), "lost_orders": F.col("orders") - F.col("found"),
            "products": F.when(F.col("productID").isNotNull(), F.col("n")),
            "lost_products": F.when(F.col("productID").isNotNull() & F.col("_p").isNull(), F.col("n"))}.items()])
    return sums.selectExpr("stack(2, 'line_order', orders, lost_orders, 'line_product', products, lost_products)"
                           " AS (check_name, checked, broken)")


def referential_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order and line references that resolve to nothing, per kind of reference."""
    src = Sources(spark, source_dir)
    orders = src.table("sale_order")
    parts = [
        _broken_lines(src.table("order_detail"), orders, src.table("product")),
        _broken(orders, "customerID", src.table("shopper"), "customerID", "order_customer"),
        _broken(orders, "employeeID", src.table("employee"), "employeeID", "order_employee"),
        _broken(orders, "branchID", src.table("branch"), "branchID", "order_branch"),
        _broken(orders, "promotionID", src.table("promotion"), "promotionID", "order_promotion"),
        _broken(orders, "orderID", src.table("order_detail"), "orderID", "order_without_lines"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


QUARANTINE_ORDER_LINES_SQL = """
WITH c AS (SELECT orderDetailID, orderID, productID, quantity, discount, unitPrice, subTotal,
                  count(*) AS copies
           FROM order_detail GROUP BY ALL),
r AS (SELECT c.*, CASE
        WHEN orderID IS NULL OR orderID NOT IN (SELECT orderID FROM sale_order WHERE orderID IS NOT NULL) THEN 'missing_order'
        WHEN productID IS NULL THEN 'missing_product'
        WHEN quantity IS NULL OR quantity < 1 THEN 'missing_quantity'
        WHEN subTotal IS NULL OR subTotal IS DISTINCT FROM
             CAST(round(unitPrice * quantity * (1 - discount), 2) AS DECIMAL(20,2)) THEN 'bad_subtotal'
      END AS reason FROM c)
SELECT orderDetailID, orderID, productID, quantity, discount, unitPrice, subTotal, reason,
       CAST(copies AS BIGINT) AS copies FROM r WHERE reason IS NOT NULL
"""


def split_order_lines(src: Sources) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined) distinct order lines; quarantined rows carry a reason and copies."""
    lines = src.table("order_detail")
    counted = lines.repartition("orderID").groupBy(*lines.columns).agg(F.count(F.lit(1)).cast("long").alias("copies"))
    orders = src.table("sale_order").select(F.col("orderID").alias("_o")).where(
        F.col("_o").isNotNull()).distinct()
    j = counted.join(orders, counted["orderID"] == orders["_o"], "left")
    expected = line_subtotal("unitPrice", "quantity", "discount")
    reason = (
        F.when(F.col("_o").isNull(), "missing_order")
        .when(F.col("productID").isNull(), "missing_product")
        .when(F.col("quantity").isNull() | (F.col("quantity") < 1), "missing_quantity")
        .when(F.col("subTotal").isNull() | ~F.col("subTotal").eqNullSafe(expected), "bad_subtotal")
    )
    marked = materialised(j.withColumn("reason", reason).drop("_o"), "judged-lines")  # both outputs read them
    clean = marked.where(F.col("reason").isNull()).select(*lines.columns)
    quarantined = marked.where(F.col("reason").isNotNull()).select(*lines.columns, "reason",
                                                                   "copies")
    return clean, quarantined


def quarantine_order_lines(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write clean and quarantined order lines; return the quarantine with reasons."""
    clean, quarantined = split_order_lines(Sources(spark, source_dir))
    root = root or work_dir(spark, "quarantine")
    outputs = {"order_detail_clean": clean, "order_detail_quarantine": quarantined}
    run_concurrently(lambda name: replace_table(outputs[name], f"{root}/{name}"), outputs)
    return spark.read.parquet(f"{root}/order_detail_quarantine")


UPSERT_CUSTOMER_ROWS_SQL = """
WITH t AS (SELECT DISTINCT customerID, firstName, lastName, phone, email, cityID
           FROM shopper WHERE snapshotDate = (SELECT min(snapshotDate) FROM shopper)),
b AS (SELECT DISTINCT * FROM shopper WHERE snapshotDate = (SELECT max(snapshotDate) FROM shopper)),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customerID ORDER BY snapshotDate DESC,
        firstName DESC NULLS LAST, lastName DESC NULLS LAST, phone DESC NULLS LAST,
        email DESC NULLS LAST, cityID DESC NULLS LAST) AS rn FROM b) WHERE rn = 1)
SELECT customerID, firstName, lastName, phone, email, cityID FROM w
UNION ALL
SELECT * FROM t WHERE customerID NOT IN (SELECT customerID FROM w)
"""


def upsert_customer_rows(spark: SparkSession, source_dir: str, target_day=None, batch_day=None,
                         root: str | None = None) -> DataFrame:
    """Upsert one day's customer rows into a customer table holding an earlier day's rows.

    Defaults: the first landing day is the target, the last one the batch.
    The upserted table is written and read back.
    """
    src = Sources(spark, source_dir)
    days = src.landing_days("shopper")
    t_day = parse_day(target_day) if target_day else days[0]
    b_day = parse_day(batch_day) if batch_day else days[-1]
    target = src.snapshot("shopper", t_day).drop("snapshotDate")
    batch = src.snapshot("shopper", b_day)
    order = ["snapshotDate", "firstName", "lastName", "phone", "email", "cityID"]
    merged = upsert_by_key(target, batch, "customerID", order)
    path = f"{root or work_dir(spark, 'customer_upsert')}/customer"
    replace_table(merged, path)
    return spark.read.parquet(path)


ORDER_TOTAL_REFRESH_SQL = """
WITH t AS (SELECT orderID, sum(subTotal) AS s FROM (SELECT DISTINCT * FROM order_detail) GROUP BY orderID)
SELECT o.orderID, o.promotionID, o.customerID, o.employeeID, o.branchID, o.orderDate,
       CASE WHEN t.orderID IS NULL THEN o.totalAmount
            ELSE CAST(coalesce(t.s, 0) AS DECIMAL(25,2)) END AS totalAmount
FROM sale_order o LEFT JOIN t ON t.orderID = o.orderID
"""


def refresh_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Set each order's total to the sum of its distinct lines; orders without lines keep theirs."""
    totals = lines.distinct().where(F.col("orderID").isNotNull()).groupBy("orderID").agg(
        F.coalesce(F.sum("subTotal"), F.lit(0)).cast("decimal(25,2)").alias("totalAmount"))
    return update_from(orders, totals, "orderID", ["totalAmount"])


def order_total_refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write the order headers with totals refreshed from their lines; return them."""
    src = Sources(spark, source_dir)
    updated = refresh_order_totals(src.table("sale_order"), src.table("order_detail"))
    path = f"{root or work_dir(spark, 'order_refresh')}/sale_order"
    replace_table(updated, path)
    return spark.read.parquet(path)


SPLIT_FULL_NAMES_SQL = """
WITH n AS (SELECT DISTINCT employeeID, firstName || ' ' || lastName AS full_name FROM employee),
t AS (SELECT *, regexp_replace(full_name, '^\\s+', '') AS tr FROM n)
SELECT employeeID, full_name,
       CASE WHEN tr IS NULL THEN NULL ELSE regexp_extract(tr, '^(\\S*)', 1) END AS first_name,
       CASE WHEN regexp_matches(tr, '\\s') THEN regexp_replace(tr, '^\\S*\\s+', '') END AS rest
FROM t
"""


def split_full_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staff full names split into the first word and the rest."""
    emp = Sources(spark, source_dir).table("employee")
    names = emp.select("employeeID", full_name("firstName", "lastName").alias("full_name")).distinct()
    first, rest = split_full_name("full_name")
    return names.select("employeeID", "full_name", first.alias("first_name"), rest.alias("rest"))


TRACKED_ROW_HASH_SQL = """
WITH r AS (SELECT DISTINCT customerID, snapshotDate, phone, email, cityID FROM shopper)
SELECT customerID, snapshotDate, md5(
  coalesce(CAST(length(phone) AS VARCHAR) || ':' || phone, '-') ||
  coalesce(CAST(length(email) AS VARCHAR) || ':' || email, '-') ||
  coalesce(CAST(length(CAST(cityID AS VARCHAR)) AS VARCHAR) || ':' || CAST(cityID AS VARCHAR), '-')) AS row_hash
FROM r
"""


def tracked_row_hash(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unambiguous MD5 of each customer row's tracked columns."""
    rows = Sources(spark, source_dir).table("shopper").select(
        "customerID", "snapshotDate", "phone", "email", "cityID").distinct()
    return rows.select("customerID", "snapshotDate",
                       row_hash(["phone", "email", "cityID"]).alias("row_hash"))


__all__ = [
    "validate_snapshot_keys", "referential_integrity_report", "quarantine_order_lines",
    "upsert_customer_rows", "order_total_refresh", "split_full_names", "tracked_row_hash",
    "order_line_totals",
]
