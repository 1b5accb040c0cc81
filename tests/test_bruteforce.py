"""Queries without reference SQL, checked against plain-Python replays of their rules."""

import os
from collections import defaultdict

import pytest

from starmart.plans import dimension_sql, loads, star_reports
from tests.conftest import duckdb_rows, norm_rows

PROMO_COLS = ["promotionName", "promotionDescription", "startDate", "endDate", "adsMediaType",
              "promotionType"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def promotion_snapshots(folder):
    rows = duckdb_rows(folder, f"""SELECT DISTINCT snapshotDate, promotionID, {", ".join(PROMO_COLS)}
                                   FROM promotion WHERE snapshotDate IS NOT NULL""")
    by_day = defaultdict(dict)
    for day, pid, *vals in rows:
        by_day[day][pid] = tuple(vals)
    return [by_day[d] for d in sorted(by_day)]


def replay_type1(days, keep):
    stored = {}
    highest = 0
    for snap in days:
        base = highest if keep else max((sk for sk, _ in stored.values()), default=0)
        new = {}
        for pid, vals in snap.items():
            if pid in stored:
                new[pid] = (stored[pid][0], vals)
        if keep:
            for pid, v in stored.items():
                new.setdefault(pid, v)
        for i, pid in enumerate(sorted(p for p in snap if p not in stored)):
            new[pid] = (base + i + 1, snap[pid])
        stored = new
        highest = max([highest] + [sk for sk, _ in stored.values()])
    return sorted((sk, pid, *vals) for pid, (sk, vals) in stored.items())


@pytest.mark.parametrize("keep", [False, True])
def test_type1_promotion_matches_python_replay(spark, folder, keep):
    job = loads.build_dim_promotion_keep if keep else loads.build_dim_promotion
    got = norm_rows(job(spark, folder).collect())
    want = norm_rows(replay_type1(promotion_snapshots(folder), keep))
    assert got == want


def test_change_counts_match_python(spark, folder):
    flat = duckdb_rows(folder, f"SELECT snapshotDate, customer_id, phone, email, city, country "
                               f"FROM ({dimension_sql.CUSTOMER_FLAT_SQL})")
    by_day = defaultdict(dict)
    for day, cid, *vals in flat:
        by_day[day][cid] = tuple(vals)
    days = sorted(by_day)
    want = []
    prev = {}
    for d in days:
        cur = by_day[d]
        ins = sum(1 for k in cur if k not in prev)
        upd = sum(1 for k in cur if k in prev and prev[k] != cur[k])
        dele = sum(1 for k in prev if k not in cur)
        want.append((d, ins, upd, dele, len(cur) - ins - upd))
        prev = cur
    got = star_reports.daily_change_counts(spark, folder).where("dimension = 'customer'") \
        .select("snapshot_date", "inserts", "updates", "deletes", "nochange").collect()
    assert norm_rows(got) == norm_rows(want)


def test_rebuilt_fact_counts_and_customer_keys(spark, folder):
    fact = loads.rebuild_sales_fact(spark, folder)
    expected_rows = duckdb_rows(folder, """
        SELECT count(*) FROM sale_order o
        LEFT JOIN (SELECT DISTINCT * FROM order_detail) l ON l.orderID = o.orderID""")[0][0]
    assert fact.count() == expected_rows
    want = duckdb_rows(folder, f"""
        WITH h AS ({dimension_sql.DIM_CUSTOMER_SQL})
        SELECT h.customer_sk, count(*) FROM sale_order o
        LEFT JOIN (SELECT DISTINCT * FROM order_detail) l ON l.orderID = o.orderID
        LEFT JOIN h ON h.customer_id = o.customerID AND h.current_flag = 1
        GROUP BY 1""")
    got = fact.groupBy("customer_sk").count().collect()
    assert norm_rows(got) == norm_rows(want)


def test_type1_daily_states_match_python_replay(spark, folder):
    from starmart.plans.dimensions import SPECS, flattened_snapshot
    from starmart.operators.history import type1_drop_states
    from starmart.sources.tables import Sources

    src = Sources(spark, folder)
    days = src.landing_days("promotion")
    snaps = promotion_snapshots(folder)
    states = type1_drop_states(flattened_snapshot(src, "promotion"), SPECS["promotion"], days)
    for i, day in enumerate(days):
        want = norm_rows(replay_type1(snaps[: i + 1], keep=False))
        got = norm_rows(states.where(states.load_date == day).drop("load_date").collect())
        assert got == want, day


def test_type1_states_with_gaps_and_returns(spark):
    import datetime as dt

    from starmart.operators.history import type1_drop_states
    from starmart.operators.merge import DimensionSpec

    spec = DimensionSpec(name="p", key="k", sk="sk", attributes=("v",), tracked=("v",),
                         scd_type=1)
    days = [dt.date(2024, 1, d) for d in range(1, 7)]
    present = [{"A", "B", "C"}, {"A", "C"}, set(), {"B", "D"}, {"D", "E", "C"}, {"A", "E"}]
    rows = [(k, f"{k}{i}", days[i]) for i, ks in enumerate(present) for k in sorted(ks)]
    snaps = spark.createDataFrame(rows, "k string, v string, snapshotDate date")
    states = type1_drop_states(snaps, spec, days)
    python_days = [{k: (f"{k}{i}",) for k in ks} for i, ks in enumerate(present)]
    for i, day in enumerate(days):
        want = sorted((sk, k, *v) for sk, k, *v in replay_type1(python_days[: i + 1], keep=False))
        got = sorted(tuple(r) for r in states.where(states.load_date == day)
                     .drop("load_date").collect())
        assert got == want, day
