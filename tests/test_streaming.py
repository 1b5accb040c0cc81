"""Streaming jobs: results equal their batch definitions, also across a stop and restart."""

import os

import pytest
from pyspark.sql import functions as F

from starmart.plans import pipeline
from starmart.plans.dimension_sql import DIM_CUSTOMER_SQL
from starmart.sources.tables import Sources
from starmart.sources.warehouse import Warehouse
from starmart.streaming import jobs
from tests.conftest import assert_same_rows, duckdb_rows, norm_rows


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_dedup_matches_distinct_lines(spark, folder):
    assert_same_rows(jobs.stream_dedup_order_lines(spark, folder), folder,
                     jobs.STREAM_DEDUP_ORDER_LINES_SQL)


def test_branch_revenue_matches_sql(spark, folder):
    assert_same_rows(jobs.stream_branch_daily_revenue(spark, folder), folder,
                     jobs.STREAM_BRANCH_DAILY_REVENUE_SQL)


def test_late_orders_match_sql(spark, folder):
    assert_same_rows(jobs.stream_late_order_counts(spark, folder), folder,
                     jobs.STREAM_LATE_ORDER_COUNTS_SQL)


def test_customer_stream_matches_replay(spark, sf001):
    assert_same_rows(jobs.stream_customer_scd2(spark, sf001), sf001, DIM_CUSTOMER_SQL)


def test_restart_neither_loses_nor_repeats(spark, folder, tmp_path):
    src = Sources(spark, folder)
    lines = src.table("order_detail")
    feed = str(tmp_path / "feed")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    first, second = lines.randomSplit([0.5, 0.5], seed=1)
    first.repartition(3).write.parquet(feed)
    jobs.dedup_order_lines(spark, feed, out, ckpt)
    second.repartition(2).write.mode("append").parquet(feed)
    again = jobs.dedup_order_lines(spark, feed, out, ckpt)
    assert sorted(again.collect()) == sorted(lines.distinct().collect())
    # a late order split over several batches keeps the watermark between batches
    orders = src.table("sale_order").orderBy("orderID")
    ofeed = str(tmp_path / "orders")
    n = orders.count()
    head = orders.limit(n // 2)
    head.coalesce(1).write.parquet(ofeed)
    tail = orders.join(head.select("orderID"), "orderID", "left_anti").select(orders.columns)
    tail.coalesce(1).write.mode("append").parquet(ofeed)
    got = jobs.late_order_counts(spark, ofeed, str(tmp_path / "late"), str(tmp_path / "lc"))
    assert_same_rows(got, folder, jobs.STREAM_LATE_ORDER_COUNTS_SQL)


def test_customer_stream_across_restart_and_redelivery(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    src = Sources(spark, sf001)
    days = src.landing_days("shopper")
    shopper = src.table("shopper")
    feed = str(tmp_path / "feed")
    root, ckpt = str(tmp_path / "wh"), str(tmp_path / "ckpt")
    for d in days[:3]:
        shopper.where(F.col("snapshotDate") == F.lit(d)).coalesce(1).write.mode("append").parquet(feed)
    jobs.customer_scd2_stream(spark, feed, src, root, ckpt)
    for d in days[3:]:
        shopper.where(F.col("snapshotDate") == F.lit(d)).coalesce(1).write.mode("append").parquet(feed)
    shopper.where(F.col("snapshotDate") == F.lit(days[1])).coalesce(1).write.mode("append") \
        .parquet(feed)
    final = jobs.customer_scd2_stream(spark, feed, src, root, ckpt)
    assert_same_rows(final, sf001, DIM_CUSTOMER_SQL)


def test_branch_revenue_state_survives_a_restart(spark, folder, tmp_path):
    src = Sources(spark, folder)
    lines = src.table("order_detail")
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    first, second = lines.randomSplit([0.6, 0.4], seed=3)
    first.repartition(2).write.parquet(feed)
    jobs.branch_daily_revenue(spark, feed, src.table("sale_order"), out)
    # the second delivery repeats part of the first one, as a re-sent file would
    second.unionByName(first.limit(50)).repartition(2).write.mode("append").parquet(feed)
    final = jobs.branch_daily_revenue(spark, feed, src.table("sale_order"), out)
    assert_same_rows(final, folder, jobs.STREAM_BRANCH_DAILY_REVENUE_SQL)


def test_a_batch_rewrites_only_the_totals_that_it_changes(spark, folder, tmp_path):
    src = Sources(spark, folder)
    orders, lines = src.table("sale_order"), src.table("order_detail")
    feed, root = str(tmp_path / "feed"), str(tmp_path / "totals")
    held_back = [r[0] for r in lines.where("orderID IS NOT NULL").select("orderID").distinct().orderBy("orderID").limit(4).collect()]
    late = lines.where(F.col("orderID").isin(held_back) & (F.col("orderDetailID") % 2 == 0))
    lines.join(late.select("orderDetailID"), "orderDetailID", "left_anti").select(lines.columns).write.parquet(feed)
    jobs.order_totals(spark, feed, orders, root)
    late.unionByName(lines.limit(80)).coalesce(1).write.mode("append").parquet(feed)  # with copies from before the restart
    final = jobs.order_totals(spark, feed, orders, root)
    assert_same_rows(final, folder, jobs.STREAM_ORDER_TOTALS_SQL)
    changed = spark.read.parquet(f"{root}/changed/batch=1")
    assert {r[0] for r in changed.select("order_id").collect()} == {r[0] for r in late.select("orderID").distinct().collect()}


def test_streams_do_not_depend_on_the_files(spark, sf001, tmp_path):
    """Days and orders spread over several files, out of order, with a restart within a day."""
    src = Sources(spark, sf001)
    days = src.landing_days("shopper")[:3]
    feed, parts = str(tmp_path / "feed"), {}
    for day in days:
        rows = src.table("shopper").where(F.col("snapshotDate") == F.lit(day))
        parts[day] = [rows.where(F.crc32("customerID") % 2 == k) for k in (1, 0)]
    wh, ckpt = str(tmp_path / "wh"), str(tmp_path / "c")
    for p in (parts[days[1]][0], parts[days[0]][1], parts[days[0]][0]):
        p.coalesce(1).write.mode("append").parquet(feed)
    jobs.customer_scd2_stream(spark, feed, src, wh, ckpt)
    for p in (parts[days[2]][1], parts[days[1]][1], parts[days[2]][0]):
        p.coalesce(1).write.mode("append").parquet(feed)
    got = jobs.customer_scd2_stream(spark, feed, src, wh, ckpt)
    want = pipeline.replay_dimension(src, Warehouse(spark, str(tmp_path / "batch")), "customer", days=days)
    assert norm_rows(got.collect()) == norm_rows(want.select(got.columns).collect())

    orders = str(tmp_path / "orders")
    src.table("sale_order").repartition(5).write.parquet(orders)
    assert norm_rows(jobs.late_order_counts(spark, orders, str(tmp_path / "late"), str(tmp_path / "lc")).collect()) == \
        norm_rows(duckdb_rows(sf001, jobs.STREAM_LATE_ORDER_COUNTS_SQL))
