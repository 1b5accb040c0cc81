"""Properties: the one-pass history equals the day-by-day replay on random snapshots,
and the result keeps the type-2 invariants."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.operators.history import scd2_history
from starmart.operators.merge import DimensionSpec, scd2_merge_step
from starmart.plans.star_reports import scd2_integrity_checks

SPEC = DimensionSpec(name="d", key="k", sk="sk", attributes=("note", "a", "b"), tracked=("a", "b"))
HIST = "sk long, k string, note string, a string, b string, effective_date date, " \
       "expiration_date date, current_flag int"
DAYS = [dt.date(2024, 5, 6) + dt.timedelta(days=i) for i in range(4)]

value = st.sampled_from([None, "x", "y", ""])
day_rows = st.dictionaries(st.sampled_from(["K1", "K2", "K3", "K4", "K5"]),
                           st.tuples(st.sampled_from(["n1", "n2"]), value, value), max_size=5)


@settings(max_examples=6, deadline=None)
@given(st.lists(day_rows, min_size=len(DAYS), max_size=len(DAYS)))
def test_one_pass_history_equals_replay(spark, snapshots):
    rows = [(k, n, a, b, day) for day, snap in zip(DAYS, snapshots)
            for k, (n, a, b) in snap.items()]
    snaps = spark.createDataFrame(rows, "k string, note string, a string, b string, "
                                        "snapshotDate date")
    one_pass = scd2_history(snaps, SPEC, DAYS).collect()

    open_rows = spark.createDataFrame([], HIST)
    closed = []
    highest = 0
    for day in DAYS:
        snap = snaps.where(snaps.snapshotDate == day).drop("snapshotDate")
        open_rows, closed_now, highest = scd2_merge_step(open_rows, snap, SPEC, day, highest)
        open_rows = open_rows.checkpoint()
        closed += closed_now.collect()
    replay = closed + open_rows.collect()
    assert sorted(map(tuple, one_pass)) == sorted(map(tuple, replay))

    checks = {r.check_name: r.violations for r in scd2_integrity_checks(
        spark.createDataFrame(one_pass, HIST), "k", "sk").collect()} if one_pass else {}
    assert all(v == 0 for v in checks.values())
    last = snapshots[-1]
    current = {r.k: (r.a, r.b) for r in one_pass if r.current_flag == 1}
    assert current == {k: (a, b) for k, (_, a, b) in last.items()}
