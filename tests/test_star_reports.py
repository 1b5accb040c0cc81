"""Star-schema reports against reference SQL, and change counts against the pairwise diff."""

import os

import pytest
from pyspark.sql import functions as F

from starmart.plans import star_reports as sr
from tests.conftest import assert_same_rows

CASES = [
    ("revenue_by_country_month", sr.revenue_by_country_month, sr.REVENUE_BY_COUNTRY_MONTH_SQL),
    ("category_sales_rollup", sr.category_sales_rollup, sr.CATEGORY_SALES_ROLLUP_SQL),
    ("customer_as_of", sr.customer_as_of, sr.CUSTOMER_AS_OF_SQL),
    ("scd2_integrity_report", sr.scd2_integrity_report, sr.SCD2_INTEGRITY_REPORT_SQL),
    ("customer_360", sr.customer_360, sr.CUSTOMER_360_SQL),
    ("sales_cube_country_line_day", sr.sales_cube_country_line_day,
     sr.SALES_CUBE_COUNTRY_LINE_DAY_SQL),
    ("top_cities_per_country", sr.top_cities_per_country, sr.TOP_CITIES_PER_COUNTRY_SQL),
    ("product_line_running_revenue", sr.product_line_running_revenue,
     sr.PRODUCT_LINE_RUNNING_REVENUE_SQL),
    ("snapshot_diff_customer", sr.snapshot_diff_customer, sr.SNAPSHOT_DIFF_CUSTOMER_SQL),
    ("customer_geography", sr.customer_geography, sr.CUSTOMER_GEOGRAPHY_SQL),
    ("revenue_by_staff_position", sr.revenue_by_staff_position,
     sr.REVENUE_BY_STAFF_POSITION_SQL),
    ("revenue_by_ad_medium", sr.revenue_by_ad_medium, sr.REVENUE_BY_AD_MEDIUM_SQL),
    ("dim_customer_changes", sr.dim_customer_changes, sr.DIM_CUSTOMER_CHANGES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, scale, name, job, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, folder), folder, sql)


def test_change_counts_agree_with_pairwise_diff(spark, sf001):
    counts = sr.daily_change_counts(spark, sf001)
    rows = counts.where(F.col("dimension") == "customer").orderBy("snapshot_date").collect()
    first, second = rows[0], rows[1]
    assert first["updates"] == first["deletes"] == first["nochange"] == 0
    diff = sr.snapshot_diff_customer(spark, sf001).groupBy("action").count().collect()
    by_action = {r["action"]: r["count"] for r in diff}
    assert second["inserts"] == by_action.get("insert", 0)
    assert second["updates"] == by_action.get("update", 0)
    assert second["deletes"] == by_action.get("delete", 0)
    assert second["nochange"] == by_action.get("nochange", 0)
    assert counts.select("dimension").distinct().count() == 5


@pytest.mark.parametrize("job", [sr.revenue_by_country_month, sr.top_cities_per_country,
                                 sr.daily_change_counts])
def test_results_do_not_depend_on_partition_count(spark, sf001, job):
    from tests.conftest import norm_rows

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = norm_rows(job(spark, sf001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        eleven = norm_rows(job(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert three == eleven


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_change_counts_match_sql(spark, scale):
    from starmart.plans.dimension_sql import DAILY_CHANGE_COUNTS_SQL

    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(sr.daily_change_counts(spark, folder), folder, DAILY_CHANGE_COUNTS_SQL)
