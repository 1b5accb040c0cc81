"""Calendar rules, lookup CSV loading, safe overwrite and the generic star query."""

import datetime as dt

from pyspark.sql import functions as F
from starmart.plans.star import star_query
from starmart.sources.warehouse import read_latest_version, write_new_version


def test_new_version_of_a_table_being_read(spark, tmp_path):
    path = str(tmp_path / "t")
    assert write_new_version(spark.range(5), path) == 1
    current = read_latest_version(spark, path)
    assert write_new_version(current.withColumn("id", F.col("id") * 2), path) == 2
    assert sorted(r.id for r in read_latest_version(spark, path).collect()) == [0, 2, 4, 6, 8]
    assert sorted(r.id for r in spark.read.parquet(path + "/version=1").collect()) == list(range(5))


def test_star_query_joins_any_version(spark):
    fact = spark.createDataFrame([(1, 10), (2, 5), (None, 7)], "customer_sk long, qty int")
    dim = spark.createDataFrame([(1, "X", 0), (2, "X", 1)],
                                "customer_sk long, country string, current_flag int")
    out = star_query(fact, {"customer_sk": (dim, "customer_sk")}, ["country"],
                     {"units": F.sum("qty")}).collect()
    assert sorted((r.country or "", r.units) for r in out) == [("", 7), ("X", 15)]


def test_star_query_sums_before_it_joins(spark):
    fact = spark.createDataFrame([(1, 10, 5), (1, 1, 5), (2, 5, 6), (None, None, 6)], "customer_sk long, qty int, day int")
    dim = spark.createDataFrame([(1, "X"), (2, "X")], "customer_sk long, country string")
    measures = {"units": ("sum", "qty", "bigint"), "n": ("count", "*", "bigint"), "top": ("max", "qty", "int")}
    out = star_query(fact, {"customer_sk": (dim, "customer_sk")}, ["country", "day"], measures)
    assert sorted(map(tuple, out.collect()), key=repr) == [("X", 5, 11, 2, 10), ("X", 6, 5, 1, 5), (None, 6, None, 1, None)]
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.rindex("Aggregate")  # an aggregation lies below the join


def test_star_query_filters_on_an_attribute_it_does_not_group_by(spark):
    fact = spark.createDataFrame([(1, 1, 10), (2, 1, 5)], "customer_sk long, branch_sk long, qty int")
    people = spark.createDataFrame([(1, "X", "Rome"), (2, "X", "Oslo")], "customer_sk long, country string, city string")
    shops = spark.createDataFrame([(1, "Bonn")], "branch_sk long, city string")
    out = star_query(fact, {"customer_sk": (people, "customer_sk"), "branch_sk": (shops, "branch_sk")},
                     ["country", "branch.city"], {"units": F.sum("qty")}, where=F.col("customer.city") == "Oslo")
    assert [r.asDict() for r in out.collect()] == [{"country": "X", "branch_city": "Bonn", "units": 5}]
