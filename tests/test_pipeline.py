"""The daily load end to end: backfill, rerun, refusal, restart, and plan checks."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starmart.plans import loads, pipeline
from starmart.sources import warehouse
from starmart.sources.tables import Sources
from starmart.sources.warehouse import Warehouse
from tests.conftest import norm_rows


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    root = str(tmp_path_factory.mktemp("wh"))
    fact = loads.warehouse_backfill(spark, folder, root=root)
    return folder, root, norm_rows(fact.collect())


def test_backfill_equals_one_pass_star(spark, built):
    folder, _, fact_rows = built
    star = loads.StarHistory(Sources(spark, folder))
    assert fact_rows == norm_rows(star.fact().collect())


def test_backfill_dimensions_equal_one_pass_history(spark, built):
    folder, root, _ = built
    wh = Warehouse(spark, root)
    src = Sources(spark, folder)
    last = src.landing_days("shopper")[-1]
    for dim in ("customer", "employee", "branch", "product"):
        stored = pipeline.dimension_after(wh, dim, last)
        assert norm_rows(stored.collect()) == norm_rows(
            loads.dimension_history(src, dim, src.landing_days("shopper")).collect()), dim


def test_one_pass_equals_one_day_after_the_other(spark, built, tmp_path):
    folder, root, fact_rows = built
    src, once, daily = Sources(spark, folder), Warehouse(spark, root), Warehouse(spark, str(tmp_path))
    for day in src.landing_days():
        pipeline.daily_load(src, daily, day)
    assert norm_rows(daily.fact().collect()) == fact_rows
    for day in src.landing_days()[3:]:
        for dim in pipeline.SPECS:
            assert norm_rows(pipeline.dimension_after(once, dim, day).collect()) == \
                norm_rows(pipeline.dimension_after(daily, dim, day).collect()), (dim, day)
        assert once.highest_keys_after(day) == daily.highest_keys_after(day)
    assert once.orders_digests() == daily.orders_digests()


def test_a_day_writes_only_its_changes(spark, built):
    _, root, _ = built
    wh = Warehouse(spark, root)
    for dim in pipeline.TYPE2:
        spec = pipeline.SPECS[dim]
        versions = spark.read.parquet(wh.star_path(spec.name, "versions"))
        assert versions.count() == versions.select(spec.sk).distinct().count() == wh.dimension(spec.name, wh.latest_loaded()).count()


def test_rerunning_the_last_day_changes_nothing(spark, built):
    folder, root, fact_rows = built
    src = Sources(spark, folder)
    wh = Warehouse(spark, root)
    last = src.landing_days("shopper")[-1]
    before = norm_rows(pipeline.dimension_after(wh, "customer", last).collect())
    pipeline.daily_load(src, wh, last)
    assert norm_rows(wh.fact().collect()) == fact_rows
    assert norm_rows(pipeline.dimension_after(wh, "customer", last).collect()) == before


def test_an_earlier_day_is_refused(spark, built):
    folder, root, _ = built
    src = Sources(spark, folder)
    with pytest.raises(pipeline.LoadOrderError):
        pipeline.daily_load(src, Warehouse(spark, root), src.landing_days("shopper")[0])
    with pytest.raises(ValueError):
        pipeline.daily_load(src, Warehouse(spark, root), "not a day")


def test_restart_resumes_after_the_loaded_days(spark, sf001, tmp_path):
    src = Sources(spark, sf001)
    days = src.landing_days("shopper")
    wh = Warehouse(spark, str(tmp_path))
    pipeline.backfill(src, wh, days[:3])
    assert wh.loaded_days() == days[:3]
    fact = pipeline.backfill(src, wh, days)
    assert wh.loaded_days() == days
    assert norm_rows(fact.collect()) == norm_rows(loads.StarHistory(src, days).fact().collect())


def test_daily_load_job_returns_that_day(spark, sf001):
    day = Sources(spark, sf001).landing_days("shopper")[-1]
    rows = loads.daily_load(spark, sf001, day)
    key = day.year * 10000 + day.month * 100 + day.day
    assert rows.where(F.col("date_key") != key).count() == 0 and rows.count() > 0


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_date_filter_reaches_the_scan(spark, sf001, capsys):
    orders = Sources(spark, sf001).table("sale_order").where(
        F.col("orderDate") == F.lit(dt.date(2024, 5, 12)))
    plan = plan_text(orders, capsys)
    assert "PushedFilters: [IsNotNull(orderDate), EqualTo(orderDate,2024-05-12)]" in plan


def test_fact_reads_prune_partitions(spark, built, capsys):
    _, root, _ = built
    fact = Warehouse(spark, root).fact().where(F.col("date_key") == 20240512)
    plan = plan_text(fact, capsys)
    assert "PartitionFilters: [isnotnull(date_key" in plan


def test_reports_over_the_stored_star_equal_the_jobs(spark, built):
    from starmart.plans import star_reports as sr

    folder, root, _ = built
    wh = Warehouse(spark, root)
    last = wh.latest_loaded()
    stored = sr.country_month_revenue(wh.fact(), wh.dimension("dim_customer", last))
    assert norm_rows(stored.collect()) == norm_rows(
        sr.revenue_by_country_month(spark, folder).collect())
    rollup = sr.category_rollup(wh.fact(), wh.dimension("dim_product", last))
    assert norm_rows(rollup.collect()) == norm_rows(
        sr.category_sales_rollup(spark, folder).collect())


def test_a_failed_day_stops_later_days_and_a_rerun_resumes(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from starmart.plans.quality_checks import SnapshotError
    from tests.conftest import TABLES

    src = Sources(spark, sf001)
    days = src.landing_days("shopper")
    bad_dir, good_dir = tmp_path / "bad", tmp_path / "good"
    for t in TABLES:
        df = src.table(t)
        df.write.parquet(str(good_dir / f"{t}.parquet"))
        if t == "shopper":
            # a made-up second row for one customer on the third day, with another phone
            clash = df.where(F.col("snapshotDate") == F.lit(days[2])).limit(1) \
                .withColumn("phone", F.lit("000-made-up"))
            df = df.unionByName(clash)
        df.write.parquet(str(bad_dir / f"{t}.parquet"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    with pytest.raises(SnapshotError):
        pipeline.backfill(Sources(spark, str(bad_dir)), wh)
    assert wh.loaded_days() == days[:2]
    assert wh.dimension("dim_customer", days[-1]).where(F.col("effective_date") >= F.lit(days[2])).count() == 0
    fact = pipeline.backfill(Sources(spark, str(good_dir)), wh)
    assert wh.loaded_days() == days
    assert norm_rows(fact.collect()) == norm_rows(loads.StarHistory(src).fact().collect())


def test_line_slice_scan_is_bounded_by_the_days_orders(spark, sf001, tmp_path, capsys):
    src = Sources(spark, sf001)
    wh = Warehouse(spark, str(tmp_path))
    pipeline.ingest_daily_order_slice(src, wh, "2024-05-11")
    lines = pipeline.ingest_daily_line_slice(src, wh)
    assert lines.count() > 0
    orders = wh.raw().table("sale_order").select("orderID")
    lo, hi = orders.agg(F.min("orderID"), F.max("orderID")).collect()[0]
    scan = src.table("order_detail").where(F.col("orderID").between(lo, hi))
    plan = plan_text(scan, capsys)
    assert "GreaterThanOrEqual(orderID" in plan and "LessThanOrEqual(orderID" in plan


def test_a_landing_day_without_orders(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from tests.conftest import TABLES

    src = Sources(spark, sf001)
    days = src.landing_days("shopper")
    folder = tmp_path / "src"
    for t in TABLES:
        df = src.table(t)
        if t == "sale_order":
            df = df.where(F.col("orderDate").isNull() | (F.col("orderDate") != F.lit(days[3])))
        df.write.parquet(str(folder / f"{t}.parquet"))
    quiet = Sources(spark, str(folder))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    fact = pipeline.backfill(quiet, wh)
    key = days[3].year * 10000 + days[3].month * 100 + days[3].day
    assert fact.where(F.col("date_key") == key).count() == 0
    assert norm_rows(fact.collect()) == norm_rows(loads.StarHistory(quiet).fact().collect())


def test_a_failed_write_of_closed_versions_is_made_up_for(spark, sf001, tmp_path, monkeypatch):
    src = Sources(spark, sf001)
    days = src.landing_days("shopper")[:3]
    wh, whole = Warehouse(spark, str(tmp_path / "a")), Warehouse(spark, str(tmp_path / "b"))
    want = pipeline.replay_dimension(src, whole, "customer", days=days)
    write = warehouse.replace_partition

    def fail_once(df, path, column, value):
        if column == "expiration_date" and value == days[1]:
            raise OSError("the disk is full")
        write(df, path, column, value)

    monkeypatch.setattr(warehouse, "replace_partition", fail_once)
    with pytest.raises(OSError):
        pipeline.replay_dimension(src, wh, "customer", days=days)
    monkeypatch.setattr(warehouse, "replace_partition", write)
    got = pipeline.replay_dimension(src, wh, "customer", days=days)
    assert norm_rows(got.collect()) == norm_rows(want.collect())


def test_highest_keys_are_those_of_the_last_load_of_a_day(spark, tmp_path):
    wh, day = Warehouse(spark, str(tmp_path / "w")), dt.date(2024, 5, 6)
    for n in (188, 190, 196):
        wh.mark_loaded(day, {"dim_customer": n})
    assert wh.highest_keys_after(day) == {"dim_customer": 196}
