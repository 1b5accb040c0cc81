"""Quality and maintenance jobs against reference SQL."""

import os

import pytest

from starmart.functions.columns import line_subtotal, split_full_name
from starmart.plans import quality as q
from tests.conftest import assert_same_rows

CASES = [
    ("validate_snapshot_keys", q.validate_snapshot_keys, q.VALIDATE_SNAPSHOT_KEYS_SQL),
    ("referential_integrity_report", q.referential_integrity_report,
     q.REFERENTIAL_INTEGRITY_REPORT_SQL),
    ("quarantine_order_lines", q.quarantine_order_lines, q.QUARANTINE_ORDER_LINES_SQL),
    ("upsert_customer_rows", q.upsert_customer_rows, q.UPSERT_CUSTOMER_ROWS_SQL),
    ("order_total_refresh", q.order_total_refresh, q.ORDER_TOTAL_REFRESH_SQL),
    ("split_full_names", q.split_full_names, q.SPLIT_FULL_NAMES_SQL),
    ("tracked_row_hash", q.tracked_row_hash, q.TRACKED_ROW_HASH_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, scale, name, job, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, folder), folder, sql)


def test_scalar_rules(spark):
    df = spark.createDataFrame(
        [("19.99", 3, "0.15"), ("0.25", 1, "0.50")], "p string, q int, d string")
    got = df.select(line_subtotal(df.p.cast("decimal(15,2)"), "q",
                                  df.d.cast("decimal(5,2)")).alias("s")).collect()
    assert [str(r.s) for r in got] == ["50.97", "0.13"]
    names = spark.createDataFrame([("  Mary Ann  Lee",), ("Solo",), (None,), ("Zoë\tÅsa",)], "n string")
    first, rest = split_full_name("n")
    out = names.select(first.alias("f"), rest.alias("r")).collect()
    assert [(r.f, r.r) for r in out] == [("Mary", "Ann  Lee"), ("Solo", None), (None, None),
                                         ("Zoë", "Åsa")]
