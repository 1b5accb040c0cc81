"""Generators: laws, repeatability and independence from partitioning."""

import os

import pytest
from pyspark.sql import functions as F

from starmart.plans import synth
from tests.conftest import duckdb_rows


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_customers_laws_and_repeatability(spark, folder):
    a = synth.gen_customers(spark, folder, n=500, seed=3)
    rows = a.collect()
    assert len(rows) == 500 and len({r.customerID for r in rows}) == 500
    assert rows[0].customerID.startswith("CUST") and len(rows[0].customerID) == 11
    cities = {r[0] for r in duckdb_rows(folder, "SELECT cityID FROM city")}
    assert all(r.cityID in cities for r in rows)
    assert all(r.email.count("@") == 1 and r.phone and " " not in r.firstName for r in rows)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = synth.gen_customers(spark, folder, n=500, seed=3).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert sorted(rows) == sorted(b)


def test_employees_have_one_manager_per_shop(spark, folder):
    e = synth.gen_employees(spark, folder).cache()
    shops = e.select("branchID").distinct().count()
    assert e.count() == 51 * shops
    managers = e.where(F.col("position") == "Store Manager")
    assert managers.count() == shops and managers.where("managerID IS NOT NULL").count() == 0
    staff = e.where(F.col("position") != "Store Manager").alias("s").join(
        managers.alias("m"), F.col("s.managerID") == F.col("m.employeeID"))
    assert staff.where(F.col("s.branchID") != F.col("m.branchID")).count() == 0
    assert staff.count() == 50 * shops


def test_orders_and_lines(spark, folder, tmp_path):
    o = synth.gen_orders(spark, folder, n=300, seed=5).collect()
    assert len(o) == 300 and all(r.totalAmount == 0 for r in o)
    assert all(r.orderDate.isoformat() >= "2023-01-01" and r.orderDate.isoformat() <= "2023-01-05"
               for r in o)
    lines = synth.gen_order_lines(spark, folder, seed=5, root=str(tmp_path)).collect()
    ids = sorted(r.orderDetailID for r in lines)
    assert ids == list(range(1, len(lines) + 1))
    per_order = {}
    for r in lines:
        per_order[r.orderID] = per_order.get(r.orderID, 0) + 1
    assert set(per_order.values()) <= set(range(1, 11))
    orders = spark.read.parquet(str(tmp_path / "sale_order"))
    assert orders.count() == duckdb_rows(folder, "SELECT count(*) FROM sale_order")[0][0]


def test_branches_use_smallest_addresses(spark, folder):
    b = synth.gen_branches(spark, folder).collect()
    addresses = sorted(r[0] for r in duckdb_rows(folder, "SELECT addressID FROM address"))
    assert sorted(r.addressID for r in b) == addresses[:len(b)]


def test_promotions(spark, folder):
    rows = synth.gen_promotions(spark, folder, n=200, seed=9).collect()
    assert len(rows) == 200 and rows[0].promotionID.startswith("P")
    assert {r.promotionName.split()[-1] for r in rows} == {str(i) for i in range(200)}
    assert all(r.startDate <= r.endDate <= synth.dt.date(2023, 12, 31) for r in rows)
    assert all(r.startDate >= synth.dt.date(2021, 1, 1) and r.promotionDescription == ""
               for r in rows)
