"""Repeatable synthetic shop data, generated as Spark jobs of any size.

Every random choice is a hash of ``(seed, column, row id)``
(:func:`starmart.functions.columns.draw`), so the output does not depend on
partitioning or on the order tasks run in.  Foreign keys are drawn
uniformly from existing parents: the parents are numbered without gaps
(:func:`starmart.operators.keys.assign_surrogate_keys`) and each row joins
the parent whose number is ``draw % count + 1`` — an equi-join, never a
collect of the parent keys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.columns import draw, format_business_key, line_subtotal
from starmart.operators.keys import assign_surrogate_keys
from starmart.operators.ordering import global_running_sum
from starmart.session import work_dir
from starmart.sources.tables import Sources
from starmart.sources.warehouse import replace_table

# Syllables that invented names are built from.
SYLLABLES = ["ka", "lo", "mi", "ra", "ten", "vo", "sa", "ne", "qui", "dor", "bel", "fa",
             "zan", "tor", "li", "wen", "pri", "gar", "jo", "nel"]
# Words of invented shop names.
SHOP_WORDS = ["Boutique", "Outfitters", "Closet", "Threads", "Wardrobe", "Atelier", "Store",
              "Corner", "House", "Studio"]
# Staff positions below the store manager and their relative weights.
STAFF_POSITIONS = [("Sales Associate", 50), ("Cashier", 10), ("Stock Clerk", 10),
                   ("Assistant Manager", 5)]
# Advertising media of promotions, drawn uniformly.
AD_MEDIA = ["Email", "Social Media", "Television", "Radio", "Print", "Billboard",
            "In-Store Display"]
# The shop database's promotion types, drawn uniformly.
PROMOTION_TYPES = ["Bundle Deal", "Buy One Get One", "Clearance", "Flash Sale", "Free Delivery",
                   "Gift With Purchase", "Loyalty Points", "Percentage Off", "Seasonal Offer"]
# Line discounts and their relative weights.
DISCOUNTS = [("0.00", 50), ("0.05", 10), ("0.10", 10), ("0.15", 10), ("0.20", 10),
             ("0.30", 5), ("0.40", 5)]


def random_date(start: dt.date, end: dt.date, d: Column) -> Column:
    """A date uniform in ``[start, end]``, both ends included."""
    if end < start:
        raise ValueError(f"end {end} is before start {start}")
    span = (end - start).days + 1
    return F.date_add(F.lit(start), (d % F.lit(span)).cast("int"))


def weighted_choice(values: Sequence[tuple[object, int]], d: Column) -> Column:
    """Pick a value with probability proportional to its weight."""
    total = sum(w for _, w in values)
    r = d % F.lit(total)
    out = None
    acc = 0
    for value, weight in values:
        acc += weight
        cond = r < F.lit(acc)
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return out


def invented_word(seed, field: str, row_id: Column, syllables: int = 2) -> Column:
    """A capitalised word of ``syllables`` syllables chosen by draws."""
    parts = [F.element_at(F.array(*[F.lit(s) for s in SYLLABLES]),
                          (draw(seed, f"{field}{i}", row_id) % len(SYLLABLES) + 1).cast("int"))
             for i in range(syllables)]
    return F.initcap(F.concat(*parts))


def phone_number(seed, field: str, row_id: Column) -> Column:
    d = draw(seed, field, row_id)
    return F.format_string("555-%03d-%04d", (d % 1000).cast("int"),
                           ((d / 1000).cast("long") % 10000).cast("int"))


def indexed_parents(keys: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Distinct non-NULL parent keys numbered 1..n in key order, and n."""
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    idx = assign_surrogate_keys(distinct, [key], "_idx")
    return idx, idx.count()


def sample_foreign_key(rows: DataFrame, row_id: str, parent: DataFrame, key: str, out: str,
                       seed, null_share: float = 0.0) -> DataFrame:
    """Add ``out``: a parent key drawn uniformly per row, or NULL with ``null_share``."""
    idx, n = indexed_parents(parent, key)
    if n == 0:
        return rows.withColumn(out, F.lit(None).cast("string"))
    pick = (draw(seed, out, F.col(row_id)) % F.lit(n) + 1).cast("long")
    if null_share > 0:
        keep = draw(seed, out + "_null", F.col(row_id)) % 1000 >= int(null_share * 1000)
        pick = F.when(keep, pick)
    picked = rows.withColumn("_pick_" + out, pick)
    p = idx.select(F.col("_idx").alias("_pick_" + out), F.col(key).alias(out))
    return picked.join(p, "_pick_" + out, "left").drop("_pick_" + out)


def gen_promotions(spark: SparkSession, source_dir: str, n: int | None = None, seed: int = 42,
                   first: dt.date = dt.date(2021, 1, 1), last: dt.date = dt.date(2023, 12, 31)
                   ) -> DataFrame:
    """``n`` promotions (default: as many as the last promotion snapshot holds).

    Ids ``P`` plus five digits from 1; the name counts from 0; the
    description is empty; the start lies in ``first``..``last`` and the end
    between the start and ``last``.
    """
    if n is None:
        src = Sources(spark, source_dir)
        n = src.snapshot("promotion", src.landing_days("promotion")[-1]).count()
    base = spark.range(1, n + 1).withColumnRenamed("id", "i")
    start = random_date(first, last, draw(seed, "start", F.col("i")))
    span = F.datediff(F.lit(last), start) + 1
    end = F.date_add(start, (draw(seed, "end", F.col("i")) % span).cast("int"))
    word = F.element_at(F.array(*[F.lit(w) for w in ("Spring", "Summer", "Autumn", "Winter",
                                                        "Member", "Launch")]),
                        (draw(seed, "pname", F.col("i")) % 6 + 1).cast("int"))
    return base.select(
        format_business_key("P", F.col("i"), 5).alias("promotionID"),
        F.concat(word, F.lit(" Offer "), (F.col("i") - 1).cast("string")).alias("promotionName"),
        F.lit("").alias("promotionDescription"),
        start.alias("startDate"), end.alias("endDate"),
        weighted_choice([(m, 1) for m in AD_MEDIA], draw(seed, "media", F.col("i")))
        .alias("adsMediaType"),
        weighted_choice([(t, 1) for t in PROMOTION_TYPES], draw(seed, "ptype", F.col("i")))
        .alias("promotionType"),
    )


def gen_customers(spark: SparkSession, source_dir: str, n: int = 100_000, seed: int = 42) -> DataFrame:
    """``n`` customers with invented names, phone, e-mail and a city of the city table."""
    base = spark.range(1, n + 1).withColumnRenamed("id", "i")
    first = invented_word(seed, "first", F.col("i"))
    last = F.concat(invented_word(seed, "last", F.col("i"), 3),
                    F.when(draw(seed, "last2", F.col("i")) % 5 == 0,
                           F.concat(F.lit(" "), invented_word(seed, "last_b", F.col("i"))))
                    .otherwise(F.lit("")))
    rows = base.select(
        "i", format_business_key("CUST", F.col("i"), 7).alias("customerID"),
        first.alias("firstName"), last.alias("lastName"),
        phone_number(seed, "phone", F.col("i")).alias("phone"))
    rows = rows.withColumn("email", F.concat(
        F.lower(F.col("firstName")), F.lit("."), F.lower(F.regexp_replace("lastName", " ", "")),
        F.lit("@example.com")))
    city = Sources(spark, source_dir).table("city")
    rows = sample_foreign_key(rows, "i", city, "cityID", "cityID", seed)
    return rows.select("customerID", "firstName", "lastName", "phone", "email",
                       F.col("cityID").cast("long"))


def gen_branches(spark: SparkSession, source_dir: str, n: int | None = None,
                 seed: int = 42) -> DataFrame:
    """``n`` shops (default 600, at most one per address) on the smallest addresses."""
    idx, count = indexed_parents(Sources(spark, source_dir).table("address"), "addressID")
    n = min(600, count) if n is None else n
    if n > count:
        raise ValueError(f"{n} shops need {n} addresses; there are {count}")
    base = spark.range(1, n + 1).withColumnRenamed("id", "i")
    name = F.concat(invented_word(seed, "shop", F.col("i")), F.lit(" "),
                    F.element_at(F.array(*[F.lit(w) for w in SHOP_WORDS]),
                                 (draw(seed, "shop_word", F.col("i")) % len(SHOP_WORDS) + 1)
                                 .cast("int")))
    rows = base.select(
        "i", format_business_key("BR", F.col("i"), 5).alias("branchID"), name.alias("branchName"),
        phone_number(seed, "phone", F.col("i")).alias("phone"),
        F.format_string("store%d@example.com", F.col("i")).alias("email"))
    addr = idx.select(F.col("_idx").alias("i"), "addressID")
    return rows.join(addr, "i").select("branchID", "branchName", "phone", "email", "addressID")


def gen_employees(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """One store manager and fifty staff per shop of the last branch snapshot."""
    src = Sources(spark, source_dir)
    last = src.landing_days("branch")[-1]
    shops, _ = indexed_parents(src.snapshot("branch", last), "branchID")
    staff = shops.select(
        F.col("branchID"), (F.col("_idx") - 1).alias("b"),
        F.explode(F.sequence(F.lit(0), F.lit(50))).alias("j"))
    k = F.col("b") * 51 + F.col("j") + 1
    staff = staff.withColumn("k", k)
    first = invented_word(seed, "first", F.col("k"))
    last_name = invented_word(seed, "last", F.col("k"), 3)
    position = F.when(F.col("j") == 0, F.lit("Store Manager")).otherwise(
        weighted_choice(STAFF_POSITIONS, draw(seed, "position", F.col("k"))))
    return staff.select(
        format_business_key("EMP", F.col("k"), 5).alias("employeeID"),
        first.alias("firstName"), last_name.alias("lastName"),
        F.concat(F.lower(first), F.lit("."), F.lower(last_name), F.lit("@staff.example.com"))
        .alias("email"),
        phone_number(seed, "phone", F.col("k")).alias("phone"),
        position.alias("position"),
        random_date(dt.date(2019, 1, 1), dt.date(2021, 1, 1), draw(seed, "hire", F.col("k")))
        .alias("hireDate"),
        F.when(F.col("j") > 0, format_business_key("EMP", F.col("b") * 51 + 1, 5)).alias(
            "managerID"),
        "branchID",
    )


def gen_orders(spark: SparkSession, source_dir: str, n: int = 300_000, seed: int = 42,
               start: dt.date = dt.date(2023, 1, 1), end: dt.date = dt.date(2023, 1, 5)) -> DataFrame:
    """``n`` order headers with keys drawn from the last snapshots of their parents."""
    src = Sources(spark, source_dir)
    rows = spark.range(1, n + 1).withColumnRenamed("id", "i").select(
        "i", format_business_key("OD", F.col("i"), 8).alias("orderID"))
    for table, key, out, null_share in [
        ("promotion", "promotionID", "promotionID", 0.5),
        ("shopper", "customerID", "customerID", 0.0),
        ("employee", "employeeID", "employeeID", 0.0),
        ("branch", "branchID", "branchID", 0.0),
    ]:
        last = src.landing_days(table)[-1]
        rows = sample_foreign_key(rows, "i", src.snapshot(table, last), key, out, seed, null_share)
    return rows.select(
        "orderID", "promotionID", "customerID", "employeeID", "branchID",
        random_date(start, end, draw(seed, "orderDate", F.col("i"))).alias("orderDate"),
        F.lit(0).cast("decimal(25,2)").alias("totalAmount"))


def gen_order_lines(spark: SparkSession, source_dir: str, seed: int = 42,
                    root: str | None = None) -> DataFrame:
    """1–10 lines per order with prices, weighted discounts and subtotals.

    Line ids are consecutive in (orderID, line) order: a distributed running
    sum of the line counts gives each order its first id.  The orders with
    totals filled from their lines are written beside the lines.
    """
    src = Sources(spark, source_dir)
    orders = src.table("sale_order").where(F.col("orderID").isNotNull())
    counts = orders.select("orderID", (draw(seed, "lines", F.col("orderID")) % 10 + 1)
                           .cast("long").alias("_k"))
    numbered = global_running_sum(counts, ["orderID"], "_k", position="_pos", running="_run")
    lines = numbered.select(
        "orderID", F.explode(F.sequence(F.lit(1), F.col("_k").cast("int"))).alias("_line"),
        (F.col("_run") - F.col("_k")).alias("_first"))
    lines = lines.withColumn("_lid", F.concat(F.col("orderID"), F.lit(":"), F.col("_line")))
    last = src.landing_days("product")[-1]
    products = src.snapshot("product", last)
    lines = sample_foreign_key(lines, "_lid", products, "productID", "productID", seed)
    price = products.groupBy(F.col("productID").alias("_pid")).agg(
        F.max("sellingPrice").alias("unitPrice"))
    lines = lines.join(price, lines["productID"] == price["_pid"], "left")
    quantity = (draw(seed, "quantity", F.col("_lid")) % 10 + 1).cast("int")
    discount = weighted_choice(DISCOUNTS, draw(seed, "discount", F.col("_lid"))).cast(
        "decimal(5,2)")
    out = lines.select(
        (F.col("_first") + F.col("_line")).cast("long").alias("orderDetailID"),
        "orderID", "productID", quantity.alias("quantity"), discount.alias("discount"),
        F.col("unitPrice").cast("decimal(15,2)").alias("unitPrice"))
    out = out.withColumn("subTotal", line_subtotal("unitPrice", "quantity", "discount"))
    root = root or work_dir(spark, "generated")
    replace_table(out, f"{root}/order_detail")
    written = spark.read.parquet(f"{root}/order_detail")
    totals = written.groupBy(F.col("orderID").alias("_o")).agg(
        F.sum("subTotal").cast("decimal(25,2)").alias("_total"))
    updated = orders.join(totals, orders["orderID"] == totals["_o"], "left").select(
        *[c for c in orders.columns if c != "totalAmount"],
        F.col("_total").cast("decimal(25,2)").alias("totalAmount"))
    replace_table(updated, f"{root}/sale_order")
    return written
