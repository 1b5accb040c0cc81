"""Sales reports straight from the order tables.

Every report works on distinct order lines (repeated deliveries of a line
count once).  Lines are aggregated per order first — one row per order,
with map-side partial aggregation — and only then joined to the order
headers, so a hot product or customer never funnels its lines through one
task.  Each report has a reference SQL text beside it, stating its result
over the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.history import day_index
from starmart.operators.keys import number_rows
from starmart.operators.ordering import global_running_sum
from starmart.session import checkpoint_dir, work_dir
from starmart.sources.tables import Sources, distinct_by
from starmart.sources.warehouse import replace_table

MONEY = "decimal(30,2)"


def distinct_lines(src: Sources) -> DataFrame:
    return src.table("order_detail").distinct()


def lines_by_order(src: Sources) -> DataFrame:
    """The distinct lines that name an order, dealt out by it."""
    return distinct_by(src.table("order_detail").where(F.col("orderID").isNotNull()), "orderID")


def order_line_totals(src: Sources) -> DataFrame:
    """Per orderID: distinct line count, units and subtotal sum (NULLs ignored)."""
    return lines_by_order(src).groupBy("orderID").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("subTotal").cast(MONEY).alias("line_total"),
    )


def orders_with_totals(src: Sources) -> DataFrame:
    """Every order header with its line count, units and revenue (0 without lines)."""
    totals = order_line_totals(src).withColumnRenamed("orderID", "_t_order")
    orders = src.table("sale_order")
    return orders.join(totals, orders["orderID"] == totals["_t_order"], "left").select(
        *[orders[c] for c in orders.columns],
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
        F.col("units"),
        F.coalesce("line_total", F.lit(0)).cast(MONEY).alias("revenue"),
        F.col("line_total"),
    )


# --- order totals ------------------------------------------------------------------
ORDER_TOTAL_MISMATCHES_SQL = """
WITH t AS (SELECT orderID, count(*) AS n, sum(subTotal) AS s
           FROM (SELECT DISTINCT * FROM order_detail) GROUP BY orderID)
SELECT o.orderID, o.totalAmount,
       CAST(coalesce(t.s, 0) AS DECIMAL(30,2)) AS line_total,
       CAST(o.totalAmount - coalesce(t.s, 0) AS DECIMAL(31,2)) AS difference,
       CAST(coalesce(t.n, 0) AS BIGINT) AS line_count
FROM sale_order o LEFT JOIN t ON o.orderID = t.orderID
WHERE o.totalAmount IS NULL OR o.totalAmount <> coalesce(t.s, 0)
"""


def order_total_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose stored total differs from the sum of their lines."""
    o = orders_with_totals(Sources(spark, source_dir))
    return o.where(F.col("totalAmount").isNull() | (F.col("totalAmount") != F.col("revenue"))) \
        .select(
            "orderID", "totalAmount",
            F.col("revenue").cast(MONEY).alias("line_total"),
            (F.col("totalAmount") - F.col("revenue")).cast("decimal(31,2)").alias("difference"),
            F.col("line_count"),
        )


# --- shop and day ------------------------------------------------------------------
DAILY_BRANCH_SALES_SQL = """
WITH days AS (SELECT DISTINCT snapshotDate AS d FROM branch WHERE snapshotDate IS NOT NULL),
t AS (SELECT orderID, count(*) AS n, sum(quantity) AS u, sum(subTotal) AS s
      FROM (SELECT DISTINCT * FROM order_detail) GROUP BY orderID),
names AS (SELECT DISTINCT branchID, snapshotDate, branchName FROM branch),
o AS (SELECT o.* FROM sale_order o WHERE o.orderDate IN (SELECT d FROM days))
SELECT o.branchID AS branch_id, o.orderDate AS order_date, any_value(nm.branchName) AS branch_name,
       CAST(count(*) AS BIGINT) AS orders, CAST(coalesce(sum(t.n), 0) AS BIGINT) AS lines,
       CAST(sum(t.u) AS BIGINT) AS units, CAST(coalesce(sum(t.s), 0) AS DECIMAL(30,2)) AS revenue
FROM o LEFT JOIN t ON o.orderID = t.orderID
LEFT JOIN names nm ON nm.branchID = o.branchID AND nm.snapshotDate = o.orderDate
GROUP BY o.branchID, o.orderDate
"""


def daily_branch_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per shop and landing day: orders, lines, units and revenue, with the shop's name that day."""
    src = Sources(spark, source_dir)
    days = src.table("branch").select(F.col("snapshotDate").alias("_d")).where(
        F.col("_d").isNotNull()).distinct()
    orders = orders_with_totals(src)
    orders = orders.join(days, orders["orderDate"] == days["_d"], "left_semi")
    per_group = orders.groupBy("branchID", "orderDate").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("line_count").cast("long").alias("lines"),
        F.sum("units").cast("long").alias("units"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
    )
    names = src.table("branch").select(
        F.col("branchID").alias("_b"), F.col("snapshotDate").alias("_bd"), "branchName"
    ).distinct()
    names = names.groupBy("_b", "_bd").agg(F.first("branchName").alias("branch_name"))
    joined = per_group.join(
        names, (per_group["branchID"] == names["_b"]) & (per_group["orderDate"] == names["_bd"]),
        "left")
    return joined.select(
        F.col("branchID").alias("branch_id"), F.col("orderDate").alias("order_date"),
        "branch_name", "orders", "lines", "units", "revenue")


# --- promotions ----------------------------------------------------------------------
PROMOTION_EFFECTIVENESS_SQL = """
WITH p AS (SELECT DISTINCT promotionID, snapshotDate, promotionType FROM promotion),
latest AS (SELECT promotionID, arg_max_null(promotionType, snapshotDate) AS t
           FROM p GROUP BY promotionID),
lines AS (SELECT DISTINCT * FROM order_detail),
t AS (SELECT orderID, sum(subTotal) AS s FROM lines GROUP BY orderID),
o AS (
  SELECT o.orderID,
         CASE WHEN o.promotionID IS NULL THEN 'none'
              WHEN sd.promotionID IS NOT NULL THEN sd.promotionType
              WHEN l.promotionID IS NOT NULL THEN l.t
              ELSE 'unknown' END AS promotion_type,
         coalesce(t.s, 0) AS revenue
  FROM sale_order o
  LEFT JOIN p sd ON sd.promotionID = o.promotionID AND sd.snapshotDate = o.orderDate
  LEFT JOIN latest l ON l.promotionID = o.promotionID
  LEFT JOIN t ON t.orderID = o.orderID
),
d AS (SELECT o.promotion_type, avg(lines.discount) AS md
      FROM o JOIN lines ON lines.orderID = o.orderID GROUP BY o.promotion_type)
SELECT o.promotion_type, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(o.revenue) AS DECIMAL(30,2)) AS revenue,
       CAST(sum(o.revenue) AS DOUBLE) / count(*) AS revenue_per_order,
       CAST(any_value(d.md) AS DOUBLE) AS mean_discount
FROM o LEFT JOIN d ON d.promotion_type IS NOT DISTINCT FROM o.promotion_type
GROUP BY o.promotion_type
"""


def promotion_type_of_orders(src: Sources) -> DataFrame:
    """orderID → promotion type on the order date, else the latest known, 'none' or 'unknown'."""
    promo = src.table("promotion").select("promotionID", "snapshotDate", "promotionType").distinct()
    same_day = promo.select(F.col("promotionID").alias("_sd_id"),
                            F.col("snapshotDate").alias("_sd_day"),
                            F.col("promotionType").alias("_sd_type"))
    latest = promo.groupBy("promotionID").agg(
        F.max_by("promotionType", "snapshotDate").alias("_l_type")
    ).withColumnRenamed("promotionID", "_l_id")
    orders = src.table("sale_order").select("orderID", "promotionID", "orderDate")
    joined = (
        orders.join(same_day, (orders["promotionID"] == same_day["_sd_id"])
                    & (orders["orderDate"] == same_day["_sd_day"]), "left")
        .join(latest, orders["promotionID"] == latest["_l_id"], "left")
    )
    ptype = (
        F.when(F.col("promotionID").isNull(), F.lit("none"))
        .when(F.col("_sd_id").isNotNull(), F.col("_sd_type"))
        .when(F.col("_l_id").isNotNull(), F.col("_l_type"))
        .otherwise(F.lit("unknown"))
    )
    return joined.select("orderID", ptype.alias("promotion_type"))


def promotion_effectiveness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per promotion type: orders, revenue, revenue per order and mean line discount."""
    src = Sources(spark, source_dir)
    types = promotion_type_of_orders(src)
    lines = lines_by_order(src).groupBy("orderID").agg(
        F.sum("subTotal").alias("_rev"), F.sum("discount").alias("_dsum"),
        F.count("discount").alias("_dn"))
    per_order = types.join(lines, "orderID", "left")
    return per_order.groupBy("promotion_type").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("_rev"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.sum("_dsum").alias("_dsum"), F.sum("_dn").alias("_dn"),
    ).select(
        "promotion_type", "orders", "revenue",
        (F.col("revenue").cast("double") / F.col("orders")).alias("revenue_per_order"),
        F.when(F.col("_dn") > 0, F.col("_dsum").cast("double") / F.col("_dn")).alias(
            "mean_discount"),
    )


PROMOTION_DATE_VIOLATIONS_SQL = """
WITH p AS (SELECT DISTINCT * FROM promotion),
latest AS (SELECT promotionID, arg_max_null(startDate, snapshotDate) AS s,
                  arg_max_null(endDate, snapshotDate) AS e FROM p GROUP BY promotionID)
SELECT o.orderID, o.promotionID, o.orderDate, l.s AS startDate, l.e AS endDate,
       CASE WHEN l.promotionID IS NULL THEN 'unknown'
            WHEN o.orderDate < l.s THEN 'before_start' ELSE 'after_end' END AS reason
FROM sale_order o LEFT JOIN latest l ON l.promotionID = o.promotionID
WHERE o.promotionID IS NOT NULL AND o.orderDate IS NOT NULL
  AND (l.promotionID IS NULL OR o.orderDate < l.s OR o.orderDate > l.e)
"""


def promotion_date_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose promotion was not running on the order date (or is unknown)."""
    src = Sources(spark, source_dir)
    promo = src.table("promotion").distinct()
    latest = promo.groupBy("promotionID").agg(
        F.max_by(F.struct("startDate", "endDate"), "snapshotDate").alias("_p")
    ).select(F.col("promotionID").alias("_pid"), F.col("_p.startDate").alias("startDate"),
             F.col("_p.endDate").alias("endDate"))
    orders = src.table("sale_order").where(
        F.col("promotionID").isNotNull() & F.col("orderDate").isNotNull())
    j = orders.join(latest, orders["promotionID"] == latest["_pid"], "left")
    reason = (
        F.when(F.col("_pid").isNull(), F.lit("unknown"))
        .when(F.col("orderDate") < F.col("startDate"), F.lit("before_start"))
        .when(F.col("orderDate") > F.col("endDate"), F.lit("after_end"))
    )
    return j.select("orderID", "promotionID", "orderDate", "startDate", "endDate",
                    reason.alias("reason")).where(F.col("reason").isNotNull())


# --- products ---------------------------------------------------------------------------
TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_detail),
pr AS (SELECT productID, sum(subTotal) AS r, sum(quantity) AS u FROM lines
       WHERE productID IS NOT NULL GROUP BY productID),
cat AS (SELECT productID, arg_max_null(categoryID, snapshotDate) AS c
        FROM (SELECT DISTINCT productID, snapshotDate, categoryID FROM product) GROUP BY productID),
ranked AS (SELECT cat.c AS category_id, pr.productID AS product_id,
                  CAST(coalesce(pr.r, 0) AS DECIMAL(30,2)) AS revenue, CAST(pr.u AS BIGINT) AS units,
                  row_number() OVER (PARTITION BY cat.c ORDER BY coalesce(pr.r, 0) DESC, pr.productID) AS rk
           FROM pr LEFT JOIN cat ON cat.productID = pr.productID)
SELECT category_id, CAST(rk AS INTEGER) AS rank, product_id, revenue, units FROM ranked WHERE rk <= 5
"""


def top_products_per_category(spark: SparkSession, source_dir: str, top: int = 5) -> DataFrame:
    """The best-selling products by revenue within each product category."""
    src = Sources(spark, source_dir)
    per_product = distinct_lines(src).where(F.col("productID").isNotNull()).groupBy(
        "productID").agg(F.coalesce(F.sum("subTotal"), F.lit(0)).cast(MONEY).alias("revenue"),
                         F.sum("quantity").cast("long").alias("units"))
    cat = src.table("product").select("productID", "snapshotDate", "categoryID").distinct() \
        .groupBy("productID").agg(F.max_by("categoryID", "snapshotDate").alias("category_id")) \
        .withColumnRenamed("productID", "_cp")
    j = per_product.join(cat, per_product["productID"] == cat["_cp"], "left")
    w = Window.partitionBy("category_id").orderBy(F.col("revenue").desc(), F.col("productID"))
    return j.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).select(
        "category_id", F.col("rank").cast("int"), F.col("productID").alias("product_id"),
        "revenue", "units")


DISCOUNT_BAND_REVENUE_SQL = """
SELECT discount, CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(unitPrice * quantity) AS DECIMAL(38,2)) AS gross_revenue,
       CAST(sum(subTotal) AS DECIMAL(38,2)) AS net_revenue
FROM (SELECT DISTINCT * FROM order_detail) GROUP BY discount
"""


def discount_band_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, units, gross and net revenue for each discount rate."""
    lines = distinct_lines(Sources(spark, source_dir))
    return lines.groupBy("discount").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum(F.col("unitPrice") * F.col("quantity")).cast("decimal(38,2)").alias("gross_revenue"),
        F.sum("subTotal").cast("decimal(38,2)").alias("net_revenue"),
    )


PRODUCT_ABC_CLASSES_SQL = """
WITH pr AS (SELECT productID, sum(subTotal) AS r
            FROM (SELECT DISTINCT * FROM order_detail)
            WHERE productID IS NOT NULL AND subTotal IS NOT NULL GROUP BY productID),
o AS (SELECT productID, r, row_number() OVER (ORDER BY r DESC, productID) AS rk,
             sum(r) OVER (ORDER BY r DESC, productID ROWS UNBOUNDED PRECEDING) AS run,
             sum(r) OVER () AS tot FROM pr)
SELECT productID AS product_id, CAST(r AS DECIMAL(30,2)) AS revenue, CAST(rk AS BIGINT) AS rank,
       CAST(run AS DOUBLE) / CAST(tot AS DOUBLE) AS cumulative_share,
       CASE WHEN CAST(run - r AS DOUBLE) / CAST(tot AS DOUBLE) < 0.80 THEN 'A'
            WHEN CAST(run - r AS DOUBLE) / CAST(tot AS DOUBLE) < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM o
"""


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pareto classes: A for the top 80 % of revenue, B for the next 15 %, C for the rest."""
    lines = distinct_lines(Sources(spark, source_dir)).where(
        F.col("productID").isNotNull() & F.col("subTotal").isNotNull())
    per_product = lines.groupBy("productID").agg(F.sum("subTotal").cast(MONEY).alias("revenue"))
    ranked = global_running_sum(per_product, [F.col("revenue").desc(), F.col("productID")],
                                "revenue", position="rank", running="_run")
    grand_total = ranked.agg(F.max_by("_run", "rank")).collect()[0][0]
    j = ranked.withColumn("_tot", F.lit(grand_total).cast("decimal(38,2)"))
    share = F.col("_run").cast("double") / F.col("_tot").cast("double")
    before = (F.col("_run") - F.col("revenue")).cast("double") / F.col("_tot").cast("double")
    return j.select(
        F.col("productID").alias("product_id"), "revenue", F.col("rank").cast("long"),
        share.alias("cumulative_share"),
        F.when(before < 0.80, "A").when(before < 0.95, "B").otherwise("C").alias("abc_class"),
    )


PRODUCT_PRICE_HISTORY_SQL = """
WITH p AS (SELECT DISTINCT productID, snapshotDate, sellingPrice FROM product),
w AS (SELECT *, lag(sellingPrice) OVER (PARTITION BY productID ORDER BY snapshotDate) AS prev,
             row_number() OVER (PARTITION BY productID ORDER BY snapshotDate) AS rn FROM p)
SELECT productID AS product_id, CAST(count(DISTINCT snapshotDate) AS BIGINT) AS days_present,
       arg_min_null(sellingPrice, snapshotDate) AS first_price, arg_max_null(sellingPrice, snapshotDate) AS last_price,
       min(sellingPrice) AS min_price, max(sellingPrice) AS max_price,
       CAST(sum(CASE WHEN rn > 1 AND sellingPrice IS DISTINCT FROM prev THEN 1 ELSE 0 END) AS BIGINT) AS price_changes
FROM w GROUP BY productID
"""


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: first, last, lowest and highest selling price and number of changes."""
    p = Sources(spark, source_dir).table("product").select(
        "productID", "snapshotDate", "sellingPrice").distinct()
    w = Window.partitionBy("productID").orderBy("snapshotDate")
    prev = F.lag("sellingPrice").over(w)
    changed = F.when((F.row_number().over(w) > 1) & ~F.col("sellingPrice").eqNullSafe(prev), 1) \
        .otherwise(0)
    marked = p.withColumn("_chg", changed)
    return marked.groupBy("productID").agg(
        F.count_distinct("snapshotDate").alias("days_present"),
        F.min_by("sellingPrice", "snapshotDate").alias("first_price"),
        F.max_by("sellingPrice", "snapshotDate").alias("last_price"),
        F.min("sellingPrice").alias("min_price"),
        F.max("sellingPrice").alias("max_price"),
        F.sum("_chg").cast("long").alias("price_changes"),
    ).withColumnRenamed("productID", "product_id")


# --- staff and customers ------------------------------------------------------------------
SELLER_RANKING_PER_BRANCH_SQL = """
WITH t AS (SELECT orderID, sum(subTotal) AS s FROM (SELECT DISTINCT * FROM order_detail) GROUP BY orderID),
g AS (SELECT o.branchID, o.employeeID, count(*) AS orders, coalesce(sum(t.s), 0) AS revenue
      FROM sale_order o LEFT JOIN t ON t.orderID = o.orderID
      WHERE o.branchID IS NOT NULL AND o.employeeID IS NOT NULL GROUP BY 1, 2)
SELECT branchID AS branch_id, employeeID AS employee_id, CAST(orders AS BIGINT) AS orders,
       CAST(revenue AS DECIMAL(30,2)) AS revenue,
       CAST(dense_rank() OVER (PARTITION BY branchID ORDER BY revenue DESC) AS INTEGER) AS seller_rank,
       CASE WHEN sum(revenue) OVER (PARTITION BY branchID) = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY branchID) AS DOUBLE) END AS share
FROM g
"""


def seller_ranking_per_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staff ranked within each shop by the revenue of the orders they sold.

    A shop's distinct revenues are numbered in one order over all shops, so
    even a shop with nearly all staff is spread over many tasks.
    """
    checkpoint_dir(spark)
    o = orders_with_totals(Sources(spark, source_dir)).where(
        F.col("branchID").isNotNull() & F.col("employeeID").isNotNull())
    g = o.groupBy("branchID", "employeeID").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast(MONEY).alias("revenue")).checkpoint()
    places, _ = number_rows(g.select("branchID", "revenue").distinct(),
                            [F.col("branchID"), F.col("revenue").desc()], "_place")
    shops = g.groupBy("branchID").agg(F.sum("revenue").alias("_total")).join(
        places.groupBy("branchID").agg(F.min("_place").alias("_first")), "branchID")
    total = F.col("_total")
    return g.join(places, ["branchID", "revenue"]).join(shops, "branchID").select(
        F.col("branchID").alias("branch_id"), F.col("employeeID").alias("employee_id"),
        "orders", "revenue", (F.col("_place") - F.col("_first") + 1).cast("int").alias("seller_rank"),
        F.when(total != 0, F.col("revenue").cast("double") / total.cast("double")).alias("share"),
    )


CUSTOMER_LIFETIME_VALUE_SQL = """
WITH t AS (SELECT orderID, sum(subTotal) AS s FROM (SELECT DISTINCT * FROM order_detail) GROUP BY orderID)
SELECT o.customerID AS customer_id, CAST(count(*) AS BIGINT) AS orders,
       CAST(coalesce(sum(t.s), 0) AS DECIMAL(30,2)) AS revenue,
       min(o.orderDate) AS first_order_date, max(o.orderDate) AS last_order_date,
       CAST(coalesce(sum(t.s), 0) AS DOUBLE) / count(*) AS avg_order_value
FROM sale_order o LEFT JOIN t ON t.orderID = o.orderID
WHERE o.customerID IS NOT NULL GROUP BY o.customerID
"""


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: orders, revenue, first and last order date, average order value."""
    o = orders_with_totals(Sources(spark, source_dir)).where(F.col("customerID").isNotNull())
    g = o.groupBy("customerID").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast(MONEY).alias("revenue"),
        F.min("orderDate").alias("first_order_date"), F.max("orderDate").alias("last_order_date"))
    return g.select(
        F.col("customerID").alias("customer_id"), "orders", "revenue", "first_order_date",
        "last_order_date", (F.col("revenue").cast("double") / F.col("orders")).alias(
            "avg_order_value"))


BASKET_SIZE_DISTRIBUTION_SQL = """
WITH t AS (SELECT orderID, count(*) AS n, sum(subTotal) AS s
           FROM (SELECT DISTINCT * FROM order_detail) GROUP BY orderID)
SELECT CAST(coalesce(t.n, 0) AS INTEGER) AS basket_size, CAST(count(*) AS BIGINT) AS orders,
       avg(CAST(coalesce(t.s, 0) AS DOUBLE)) AS avg_revenue
FROM sale_order o LEFT JOIN t ON t.orderID = o.orderID GROUP BY 1
"""


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many orders have each number of distinct lines, and their mean revenue."""
    o = orders_with_totals(Sources(spark, source_dir))
    return o.groupBy(F.col("line_count").cast("int").alias("basket_size")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.col("revenue").cast("double")).alias("avg_revenue"))


WEEKDAY_SALES_PROFILE_SQL = """
WITH t AS (SELECT orderID, sum(subTotal) AS s FROM (SELECT DISTINCT * FROM order_detail) GROUP BY orderID)
SELECT CAST(isodow(o.orderDate) AS INTEGER) AS day_of_week, dayname(o.orderDate) AS day_name,
       CAST(count(*) AS BIGINT) AS orders, CAST(coalesce(sum(t.s), 0) AS DECIMAL(30,2)) AS revenue,
       CAST(count(DISTINCT o.orderDate) AS BIGINT) AS days,
       CAST(coalesce(sum(t.s), 0) AS DOUBLE) / count(DISTINCT o.orderDate) AS revenue_per_day
FROM sale_order o LEFT JOIN t ON t.orderID = o.orderID
WHERE o.orderDate IS NOT NULL GROUP BY 1, 2
"""


def weekday_sales_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue per day of the week, Monday first."""
    o = orders_with_totals(Sources(spark, source_dir)).where(F.col("orderDate").isNotNull())
    g = o.groupBy(F.weekday("orderDate").alias("_wd")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast(MONEY).alias("revenue"),
        F.count_distinct("orderDate").alias("days"),
        F.first(F.date_format("orderDate", "EEEE")).alias("day_name"))
    return g.select(
        (F.col("_wd") + 1).cast("int").alias("day_of_week"), "day_name", "orders", "revenue",
        "days", (F.col("revenue").cast("double") / F.col("days")).alias("revenue_per_day"))


NEW_VS_RETURNING_CUSTOMERS_SQL = """
WITH o AS (SELECT * FROM sale_order WHERE customerID IS NOT NULL AND orderDate IS NOT NULL),
f AS (SELECT customerID, min(orderDate) AS first_day FROM o GROUP BY customerID)
SELECT o.orderDate AS order_date,
       CAST(count(DISTINCT CASE WHEN f.first_day = o.orderDate THEN o.customerID END) AS BIGINT) AS new_customers,
       CAST(count(DISTINCT CASE WHEN f.first_day < o.orderDate THEN o.customerID END) AS BIGINT) AS returning_customers,
       CAST(count(*) AS BIGINT) AS orders
FROM o JOIN f ON f.customerID = o.customerID GROUP BY o.orderDate
"""


def new_vs_returning_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order date: first-time buyers, returning buyers and orders."""
    o = Sources(spark, source_dir).table("sale_order").where(
        F.col("customerID").isNotNull() & F.col("orderDate").isNotNull())
    per_day = o.groupBy("customerID", "orderDate").agg(F.count(F.lit(1)).alias("_n"))
    first = F.min("orderDate").over(Window.partitionBy("customerID"))
    marked = per_day.withColumn("_new", F.col("orderDate") == first)
    return marked.groupBy(F.col("orderDate").alias("order_date")).agg(
        F.count(F.when(F.col("_new"), 1)).cast("long").alias("new_customers"),
        F.count(F.when(~F.col("_new"), 1)).cast("long").alias("returning_customers"),
        F.sum("_n").cast("long").alias("orders"))


BRANCH_STAFF_PRODUCTIVITY_SQL = """
WITH lb AS (SELECT DISTINCT branchID FROM branch WHERE snapshotDate = (SELECT max(snapshotDate) FROM branch)),
st AS (SELECT branchID, count(DISTINCT employeeID) AS n FROM employee
       WHERE snapshotDate = (SELECT max(snapshotDate) FROM employee) GROUP BY branchID),
t AS (SELECT orderID, sum(subTotal) AS s FROM (SELECT DISTINCT * FROM order_detail) GROUP BY orderID),
og AS (SELECT o.branchID, count(*) AS orders, coalesce(sum(t.s), 0) AS revenue
       FROM sale_order o LEFT JOIN t ON t.orderID = o.orderID GROUP BY o.branchID)
SELECT lb.branchID AS branch_id, CAST(coalesce(st.n, 0) AS BIGINT) AS staff,
       CAST(coalesce(og.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(og.revenue, 0) AS DECIMAL(30,2)) AS revenue,
       CASE WHEN coalesce(st.n, 0) = 0 THEN NULL
            ELSE CAST(coalesce(og.revenue, 0) AS DOUBLE) / st.n END AS revenue_per_staff
FROM lb LEFT JOIN st ON st.branchID = lb.branchID LEFT JOIN og ON og.branchID = lb.branchID
"""


def branch_staff_productivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per shop of the last branch snapshot: staff, orders, revenue, revenue per staff member."""
    src = Sources(spark, source_dir)
    last_branch = src.landing_days("branch")[-1]
    last_employee = src.landing_days("employee")[-1]
    shops = src.table("branch").where(F.col("snapshotDate") == F.lit(last_branch)) \
        .select("branchID").distinct()
    staff = src.table("employee").where(F.col("snapshotDate") == F.lit(last_employee)) \
        .groupBy("branchID").agg(F.count_distinct("employeeID").alias("staff"))
    sold = orders_with_totals(src).groupBy("branchID").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast(MONEY).alias("revenue"))
    j = shops.join(staff, "branchID", "left").join(sold, "branchID", "left")
    staff_n = F.coalesce("staff", F.lit(0)).cast("long")
    revenue = F.coalesce("revenue", F.lit(0)).cast(MONEY)
    return j.select(
        F.col("branchID").alias("branch_id"), staff_n.alias("staff"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"), revenue.alias("revenue"),
        F.when(staff_n > 0, revenue.cast("double") / staff_n).alias("revenue_per_staff"))


# --- order slices that the daily load never sees ------------------------------------------------
ORDERS_NEVER_LOADED_SQL = """
WITH days AS (SELECT DISTINCT snapshotDate AS d FROM shopper WHERE snapshotDate IS NOT NULL),
t AS (SELECT orderID, count(*) AS n, sum(subTotal) AS s FROM (SELECT DISTINCT * FROM order_detail) GROUP BY orderID)
SELECT o.orderID, o.customerID, o.branchID, o.orderDate, o.totalAmount,
       CAST(coalesce(t.n, 0) AS BIGINT) AS line_count, CAST(coalesce(t.s, 0) AS DECIMAL(30,2)) AS line_total,
       CAST(date_diff('day', o.orderDate, (SELECT min(d) FROM days)) AS INTEGER) AS days_before_first
FROM sale_order o LEFT JOIN t ON t.orderID = o.orderID
WHERE o.orderDate IS NULL OR o.orderDate NOT IN (SELECT d FROM days)
"""


def orders_never_loaded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders dated on no landing day, which no daily slice picks up."""
    src = Sources(spark, source_dir)
    days = src.landing_days("shopper")
    o = orders_with_totals(src)
    missed = o.where(F.col("orderDate").isNull() | ~F.col("orderDate").isin(days))
    return missed.select(
        "orderID", "customerID", "branchID", "orderDate", "totalAmount", "line_count",
        F.col("revenue").alias("line_total"),
        F.datediff(F.lit(days[0]), F.col("orderDate")).cast("int").alias("days_before_first"))


PREVIEW_FIRST_ORDERS_SQL = "SELECT * FROM sale_order ORDER BY orderID LIMIT 20"


def preview_first_orders(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` order headers in key order (a top-n, so only n rows move)."""
    return Sources(spark, source_dir).table("sale_order").orderBy("orderID").limit(n)


PRICE_PERIOD_SALES_SQL = """
WITH day AS (SELECT d, row_number() OVER (ORDER BY d) AS i FROM (SELECT DISTINCT snapshotDate AS d FROM product)),
p AS (SELECT DISTINCT productID, sellingPrice, d, i FROM product JOIN day ON d = snapshotDate),
s AS (SELECT *, coalesce(i - 1 = lag(i) OVER w AND sellingPrice IS NOT DISTINCT FROM lag(sellingPrice) OVER w, false) AS goes_on
      FROM p WINDOW w AS (PARTITION BY productID ORDER BY i)),
n AS (SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER (PARTITION BY productID ORDER BY i) AS period FROM s),
line AS (SELECT o.orderDate AS d, l.productID, l.quantity, l.subTotal
         FROM (SELECT DISTINCT * FROM order_detail) l JOIN sale_order o ON o.orderID = l.orderID),
sold AS (SELECT d, productID, sum(quantity) AS units, sum(subTotal) AS revenue FROM line GROUP BY 1, 2),
total AS (SELECT d, sum(quantity) AS all_units FROM line GROUP BY 1),
f AS (SELECT n.productID, period, min(n.d) AS first_day, max(n.d) AS last_day, any_value(sellingPrice) AS price, count(*) AS days,
             coalesce(sum(units), 0) AS units, coalesce(sum(revenue), 0) AS revenue, coalesce(sum(all_units), 0) AS all_units
      FROM n LEFT JOIN sold ON sold.productID = n.productID AND sold.d = n.d LEFT JOIN total ON total.d = n.d GROUP BY 1, 2),
r AS (SELECT *, CASE WHEN all_units <> 0 THEN CAST(units AS DOUBLE) / CAST(all_units AS DOUBLE) END AS share FROM f)
SELECT productID AS product_id, first_day, last_day, price AS selling_price, CAST(days AS INTEGER) AS days, CAST(units AS BIGINT) AS units,
       CAST(revenue AS DECIMAL(30,2)) AS revenue, share AS unit_share,
       CAST(price AS DOUBLE) / nullif(CAST(lag(price) OVER w AS DOUBLE), 0) AS price_ratio, share / nullif(lag(share) OVER w, 0) AS share_ratio
FROM r WINDOW w AS (PARTITION BY productID ORDER BY first_day)
"""


def price_period_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each product sold in every period in which it kept its price, and against the period before.

    Lines are summed per product and day first, so a best-seller meets the
    periods as a few rows.
    """
    src = Sources(spark, source_dir)
    days = src.landing_days("product")
    index = day_index(spark, days).withColumnRenamed("snapshotDate", "day")
    prices = src.snapshot("product").select("productID", "sellingPrice", F.col("snapshotDate").alias("day")).distinct()
    prices = prices.join(F.broadcast(index), "day")  # one row per landing day
    by_day = Window.partitionBy("productID").orderBy("_day_i")
    goes_on = (F.lag("_day_i").over(by_day) == F.col("_day_i") - 1) & F.lag("sellingPrice").over(by_day).eqNullSafe(F.col("sellingPrice"))
    begins = prices.withColumn("_begins", F.when(goes_on, 0).otherwise(1))
    periods = begins.withColumn("_period", F.sum("_begins").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))

    orders = src.table("sale_order").where(F.col("orderDate").isin(days)).select("orderID", F.col("orderDate").alias("day"))
    sold = lines_by_order(src).join(orders, "orderID").groupBy("day", "productID").agg(
        F.sum("quantity").alias("units"), F.sum("subTotal").alias("revenue"))
    sold = materialised(sold, "product-days")
    totals = sold.groupBy("day").agg(F.sum("units").alias("all_units"))
    found = periods.join(sold, ["day", "productID"], "left").join(F.broadcast(totals), "day", "left").groupBy("productID", "_period").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.first("sellingPrice").alias("selling_price"),
        F.count(F.lit(1)).cast("int").alias("days"), F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"), F.coalesce(F.sum("all_units"), F.lit(0)).alias("all_units"))
    found = found.withColumn("unit_share", F.try_divide(F.col("units").cast("double"), F.col("all_units").cast("double")))
    before = Window.partitionBy("productID").orderBy("first_day")
    price, share = F.col("selling_price").cast("double"), F.col("unit_share")
    return found.select(
        F.col("productID").alias("product_id"), "first_day", "last_day", "selling_price", "days", "units", "revenue", "unit_share",
        F.try_divide(price, F.lag(price).over(before)).alias("price_ratio"), F.try_divide(share, F.lag(share).over(before)).alias("share_ratio"))


def materialised(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once in the shared folder and read back, for results that several steps read."""
    path = work_dir(df.sparkSession, name)
    replace_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
