"""How often jobs move order lines between tasks, read from the plans of small tables."""

import contextlib
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F

from starmart.plans import quality, sales, star_reports
from starmart.plans.star import build_fact
from starmart.sources import warehouse
from starmart.sources.schemas import SNAPSHOT_TABLES, SOURCE_SCHEMAS
from starmart.sources.tables import Sources
from starmart.sources.warehouse import dealt_by_date

KEYS = {"orderDate": dt.date(2024, 1, 1), "snapshotDate": dt.date(2024, 1, 1)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Every source table with one row, whose keys are all 1."""
    path = str(tmp_path_factory.mktemp("one-row"))
    for name, schema in SOURCE_SCHEMAS.items():
        values = [F.lit(KEYS.get(f.name, None if f.dataType.typeName() == "date" else 1)).cast(f.dataType).alias(f.name) for f in schema]
        spark.range(1).select(values).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.fixture(autouse=True)
def large_tables(spark):
    """Joins as for tables that are too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan(df) -> list[str]:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue().splitlines()


def shuffles_above(df, operator: str) -> int:
    """The most shuffles that rows pass between an operator and the result."""
    lines = plan(df)
    depth = [re.search(r"\w", line).start() if re.search(r"\w", line) else 0 for line in lines]
    most = -1
    for i, line in enumerate(lines):
        if re.search(operator, line):
            passed, at = 0, depth[i]
            for j in range(i - 1, -1, -1):
                if depth[j] < at:
                    at = depth[j]
                    passed += "Exchange hashpartitioning" in lines[j]
            most = max(most, passed)
    assert most >= 0, operator
    return most


LINES = r"FileScan parquet \[.*orderDetailID#"


def test_fact_lines_are_shuffled_for_their_order_and_their_product_only(spark, folder):
    src = Sources(spark, folder)
    dims = [src.table(t).select(F.col(SNAPSHOT_TABLES[t]).alias(f"{d}_id"), F.lit(1).cast("long").alias(f"{d}_sk")) for t, d in
            (("shopper", "customer"), ("employee", "employee"), ("branch", "branch"), ("product", "product"), ("promotion", "promotion"))]
    fact = build_fact(src.table("sale_order"), src.table("order_detail"), *dims)
    assert shuffles_above(fact, LINES) == 2
    assert fact.count() == 1


@pytest.mark.parametrize("query, most", [
    (star_reports.revenue_by_staff_position, 4),
    (star_reports.sales_cube_country_line_day, 4),
    (sales.order_total_mismatches, 1),
    (star_reports.product_line_running_revenue, 4),
])
def test_reports_shuffle_lines_once_before_they_sum_or_join_them(spark, folder, query, most):
    assert shuffles_above(query(spark, folder), LINES) <= most


def test_distinct_lines_join_their_orders_without_another_shuffle(spark, folder):
    src = Sources(spark, folder)
    assert shuffles_above(sales.lines_by_order(src).join(src.table("sale_order"), "orderID"), LINES) == 1


def test_judged_lines_are_stored_as_a_table(spark, folder):
    clean, quarantined = quality.split_order_lines(Sources(spark, folder))
    assert not any("ExistingRDD" in line for df in (clean, quarantined) for line in plan(df))
    assert clean.count() + quarantined.count() == 1


def test_both_references_of_lines_are_checked_in_one_pass(spark, folder):
    report = quality.referential_integrity_report(spark, folder)
    assert sum(bool(re.search(LINES, line)) for line in plan(report)) == 1
    assert {r.check_name: (r.checked, r.broken) for r in report.collect()}["line_product"] == (1, 0)


def test_lines_of_few_orders_are_found_where_they_are(spark, folder):
    src = Sources(spark, folder)
    lines = src.lines_of(src.table("sale_order"))
    assert shuffles_above(lines, LINES) == 0 and lines.count() == 1


def test_facts_of_few_dates_are_written_without_another_shuffle(spark):
    fact = spark.range(3).selectExpr("id AS date_key", "id AS product_sk", "id AS customer_sk")
    assert not any("Exchange" in line for line in plan(dealt_by_date(fact, 7)))
    assert any("Exchange rangepartitioning" in line for line in plan(dealt_by_date(fact, 400)))
