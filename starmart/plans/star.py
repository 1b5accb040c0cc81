"""The line-level sales fact and the lookups that give it surrogate keys.

One fact row per distinct order line, plus one row with NULL product and
measures for an order that has no line; a line whose order is missing is
dropped.  Natural keys become surrogate keys of the dimension versions that
are open after the load; a NULL or unknown key gives a NULL surrogate key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import date_key
from starmart.operators.keys import lookup_surrogate_key
from starmart.sources.schemas import FACT_COLUMNS
from starmart.sources.tables import distinct_by


LINE_COLUMNS = ("productID", "quantity", "discount", "unitPrice", "subTotal", "orderDetailID")


def order_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders with their distinct lines; an order without lines stays as one row.

    Lines are shuffled once, by their order, both to find copies and to join them.
    """
    own = distinct_by(lines.where(F.col("orderID").isNotNull()), "orderID").select(
        F.col("orderID").alias("_line_order"), *LINE_COLUMNS)
    return orders.join(own, orders["orderID"] == own["_line_order"], "left")


def build_fact(
    orders: DataFrame,
    lines: DataFrame,
    customer: DataFrame,
    employee: DataFrame,
    branch: DataFrame,
    product: DataFrame,
    promotion: DataFrame,
) -> DataFrame:
    """Fact rows of ``orders``; each dimension frame has one row per natural key.

    Orders get their keys before they meet their lines, of which there are more.
    """
    for fact_key, dim, key, sk in [
        ("branchID", branch, "branch_id", "branch_sk"),
        ("promotionID", promotion, "promotion_id", "promotion_sk"),
        ("employeeID", employee, "employee_id", "employee_sk"),
        ("customerID", customer, "customer_id", "customer_sk"),
    ]:
        orders = lookup_surrogate_key(orders, fact_key, dim, key, sk)
    rows = lookup_surrogate_key(order_lines(orders, lines), "productID", product, "product_id", "product_sk")
    return rows.select(
        date_key("orderDate").alias("date_key"),
        "employee_sk", "customer_sk", "product_sk", "branch_sk", "promotion_sk",
        F.col("quantity").cast("int").alias("quantity"),
        F.col("discount").cast("decimal(10,2)").alias("discount"),
        F.col("unitPrice").cast("decimal(15,2)").alias("unit_price"),
        F.col("subTotal").cast("decimal(20,2)").alias("sub_total"),
    ).select(FACT_COLUMNS)


def versions_as_of(
    rows: DataFrame,
    fact_key: str,
    day_col: str,
    versions: DataFrame,
    key: str,
    sk: str,
) -> DataFrame:
    """Join each row to the version open after the load of its day.

    A version is open after day ``d`` when ``effective_date <= d <
    expiration_date``.  Versions per key are few, so this is an equi-join on
    the key with a range condition, never a cross product.
    """
    v = versions.select(
        F.col(key).alias("_v_key"), F.col("effective_date").alias("_v_from"),
        F.col("expiration_date").alias("_v_to"), F.col(sk),
    )
    cond = (
        (rows[fact_key] == v["_v_key"])
        & (v["_v_from"] <= rows[day_col]) & (rows[day_col] < v["_v_to"])
    )
    return rows.join(v, cond, "left").drop("_v_key", "_v_from", "_v_to")


def build_fact_history(
    orders: DataFrame,
    lines: DataFrame,
    customer: DataFrame,
    employee: DataFrame,
    branch: DataFrame,
    product: DataFrame,
    promotion_states: DataFrame,
) -> DataFrame:
    """Fact rows of orders over many load days in one pass.

    Each order takes, for every type-2 dimension, the version open after the
    load of its ``orderDate``; ``promotion_states`` holds the type-1 table
    after each load day (``load_date``, ``promotion_id``, ``promotion_sk``).
    Orders must be dated on load days.  A dimension given as ``None`` is not
    looked up and its key column is NULL.  Orders get their keys before they
    meet their lines, of which there are more.
    """
    def with_version(rows: DataFrame, fact_key: str, dim: DataFrame | None, key: str, sk: str) -> DataFrame:
        if dim is None:
            return rows.withColumn(sk, F.lit(None).cast("long"))
        return versions_as_of(rows, fact_key, "orderDate", dim, key, sk)

    if promotion_states is None:
        orders = orders.withColumn("promotion_sk", F.lit(None).cast("long"))
    else:
        promo = promotion_states.select(
            F.col("load_date").alias("_p_day"), F.col("promotion_id").alias("_p_key"),
            "promotion_sk")
        orders = orders.join(
            promo,
            (orders["promotionID"] == promo["_p_key"]) & (orders["orderDate"] == promo["_p_day"]),
            "left").drop("_p_day", "_p_key")
    orders = with_version(orders, "branchID", branch, "branch_id", "branch_sk")
    orders = with_version(orders, "employeeID", employee, "employee_id", "employee_sk")
    orders = with_version(orders, "customerID", customer, "customer_id", "customer_sk")
    rows = with_version(order_lines(orders, lines), "productID", product, "product_id", "product_sk")
    return rows.select(
        date_key("orderDate").alias("date_key"),
        "employee_sk", "customer_sk", "product_sk", "branch_sk", "promotion_sk",
        F.col("quantity").cast("int").alias("quantity"),
        F.col("discount").cast("decimal(10,2)").alias("discount"),
        F.col("unitPrice").cast("decimal(15,2)").alias("unit_price"),
        F.col("subTotal").cast("decimal(20,2)").alias("sub_total"),
    ).select(FACT_COLUMNS)


def star_query(
    fact: DataFrame,
    dimensions: dict[str, tuple[DataFrame, str]],
    by: list[str],
    measures: dict[str, Column | tuple[str, str, str]],
    where: Column | None = None,
) -> DataFrame:
    """Aggregate the fact by dimension attributes.

    ``dimensions`` maps a fact key column (``customer_sk`` …) to the
    dimension frame and its key; every version is joined, whatever its
    ``current_flag``, so old sales keep the attributes they were sold with.
    ``by`` and ``where`` may name any attribute.  One that several dimensions
    have is written with its dimension, which is the fact key without ``_sk``:
    ``customer.city`` becomes the result column ``customer_city``.

    A measure given as (``sum``, ``count``, ``min`` or ``max``, fact column, type)
    is taken per surrogate key first, so that only one row per key meets the
    dimensions; ``where`` can then name attributes and columns of ``by`` only.
    Measures given as columns are taken over the joined fact rows.
    """
    rows = fact
    if partial := all(isinstance(m, tuple) for m in measures.values()):
        keys = [*dimensions, *(c for c in by if c in fact.columns and c not in dimensions)]
        rows = fact.groupBy(*keys).agg(*[getattr(F, kind)(column).alias(f"_m_{n}") for n, (kind, column, _) in measures.items()])
    for fact_key, (dim, dim_key) in dimensions.items():
        key = "_k_" + fact_key
        d = dim.withColumnRenamed(dim_key, key).alias(fact_key.removesuffix("_sk"))
        rows = rows.join(d, F.col(fact_key) == F.col(key), "left")
    if where is not None:
        rows = rows.where(where)
    if partial:
        taken = [getattr(F, "sum" if kind == "count" else kind)(f"_m_{n}").cast(dtype).alias(n) for n, (kind, _, dtype) in measures.items()]
    else:
        taken = [m.alias(n) for n, m in measures.items()]
    return rows.groupBy(*[F.col(c).alias(c.replace(".", "_")) for c in by]).agg(*taken)
