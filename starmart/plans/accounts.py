"""Customer accounts that belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.components import connected_components
from starmart.sources.tables import Sources


def link_accounts(customers: DataFrame) -> DataFrame:
    """Groups of customers that share an e-mail address or a phone number, also through others.

    Every customer is linked to its address and its number, not to the
    customers that share them, so links grow with the customers even where
    thousands share one number.  An address counts without case and
    surrounding white space, a number by its digits; empty ones link nobody.
    """
    email = F.regexp_replace(F.lower("email"), r"(?U)^\s+|\s+$", "")
    phone = F.regexp_replace("phone", "[^0-9]", "")
    # "c" sorts before "e" and "p": the least node of a group is its least customer.
    links = customers.select(F.concat(F.lit("c"), "customerID").alias("a"), F.explode(F.array(
        F.when(email != "", F.concat(F.lit("e"), email)),
        F.when(phone != "", F.concat(F.lit("p"), phone)))).alias("b")).where("b IS NOT NULL")
    groups = connected_components(links).where(F.col("node").startswith("c")).select(
        F.expr("substring(node, 2)").alias("customerID"), F.expr("substring(component, 2)").alias("group_id"))
    rows = customers.select("customerID").join(groups, "customerID", "left").select(
        F.col("customerID").alias("customer_id"), F.coalesce("group_id", "customerID").alias("group_id"))
    return rows.join(rows.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")), "group_id").select(
        "customer_id", "group_id", "group_size")


def linked_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Possible double registrations among the customers of the last snapshot."""
    src = Sources(spark, source_dir)
    return link_accounts(src.snapshot("shopper", src.landing_days("shopper")[-1]))
