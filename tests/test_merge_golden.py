"""Hand-worked merge cases and properties of the merge operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.operators.keys import assign_surrogate_keys
from starmart.operators.merge import DimensionSpec, scd1_merge, scd2_merge, upsert_by_key
from starmart.plans.quality_checks import SnapshotError, require_valid_snapshot

D0, D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)
END = dt.date(9999, 12, 31)
SPEC = DimensionSpec(name="dim_person", key="id", sk="sk", attributes=("name", "phone", "city"),
                     tracked=("phone", "city"))
HIST = "sk long, id string, name string, phone string, city string, effective_date date, " \
       "expiration_date date, current_flag int"
SNAP = "id string, name string, phone string, city string"


def test_type2_golden_cases(spark):
    history = spark.createDataFrame([
        (1, "A", "Ann", "1", "X", D1, END, 1),
        (2, "B", "Bo", "2", "X", D1, END, 1),
        (3, "C", "Cy", "3", "X", D1, END, 1),
        (4, "D", "Di", "4", "X", D1, END, 1),
        (5, "E", "Ed", None, "X", D1, END, 1),
        (6, "F", "Flo", "ab", "c", D1, END, 1),
        (7, "G", "Gus", "7", "X", D0, D1, 0),
    ], HIST)
    snapshot = spark.createDataFrame([
        ("A", "Ann", "1", "X"), ("B", "Bob", "2", "Y"), ("D", "Dina", "4", "X"),
        ("E", "Ed", None, "X"), ("F", "Flo", "a", "bc"), ("G", "Gus", "7", "X"),
        ("H", "Hal", "8", "X"),
    ], SNAP)
    got = {tuple(r) for r in scd2_merge(history, snapshot, SPEC, D2).collect()}
    want = {
        (1, "A", "Ann", "1", "X", D1, END, 1),
        (2, "B", "Bo", "2", "X", D1, D2, 0), (10, "B", "Bob", "2", "Y", D2, END, 1),
        (3, "C", "Cy", "3", "X", D1, D2, 0),
        (4, "D", "Di", "4", "X", D1, END, 1),
        (5, "E", "Ed", None, "X", D1, END, 1),
        (6, "F", "Flo", "ab", "c", D1, D2, 0), (11, "F", "Flo", "a", "bc", D2, END, 1),
        (7, "G", "Gus", "7", "X", D0, D1, 0), (8, "G", "Gus", "7", "X", D2, END, 1),
        (9, "H", "Hal", "8", "X", D2, END, 1),
    }
    assert got == want
    assert len([r for r in got if r[-1] == 1]) == 7


def test_type2_edges(spark):
    empty_hist = spark.createDataFrame([], HIST)
    snap = spark.createDataFrame([("B", "b", "1", "X"), ("A", "a", None, None)], SNAP)
    first = scd2_merge(empty_hist, snap, SPEC, D1)
    assert sorted((r.sk, r.id) for r in first.collect()) == [(1, "A"), (2, "B")]
    closed = scd2_merge(first, spark.createDataFrame([], SNAP), SPEC, D2).collect()
    assert all(r.current_flag == 0 and r.expiration_date == D2 for r in closed)
    one = DimensionSpec(name="x", key="id", sk="sk", attributes=("name", "phone", "city"),
                        tracked=("phone",))
    again = scd2_merge(first, spark.createDataFrame([("A", "a", "9", None)], SNAP), one, D2)
    assert {(r.id, r.sk, r.current_flag) for r in again.collect()} == {
        ("A", 1, 0), ("A", 3, 1), ("B", 2, 0)}
    with pytest.raises(ValueError):
        DimensionSpec(name="x", key="id", sk="sk", attributes=("a",), tracked=())


def test_merging_the_same_snapshot_twice_changes_nothing(spark):
    snap = spark.createDataFrame([("A", "a", "1", "X"), ("B", None, None, None)], SNAP)
    once = scd2_merge(spark.createDataFrame([], HIST), snap, SPEC, D1).checkpoint()
    twice = scd2_merge(once, snap, SPEC, D1)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_type1_golden(spark):
    spec = DimensionSpec(name="p", key="pid", sk="sk", attributes=("v",), tracked=("v",),
                         scd_type=1)
    stored = spark.createDataFrame([(1, "P1", "a"), (2, "P2", "b"), (3, "P3", "c")],
                                   "sk long, pid string, v string")
    snap = spark.createDataFrame([("P1", "a"), ("P2", "z"), ("P4", "d")], "pid string, v string")
    drop = {tuple(r) for r in scd1_merge(stored, snap, spec).collect()}
    assert drop == {(1, "P1", "a"), (2, "P2", "z"), (4, "P4", "d")}
    keep = {tuple(r) for r in scd1_merge(stored, snap, spec, on_missing="keep").collect()}
    assert keep == drop | {(3, "P3", "c")}


def test_snapshot_validation_rejects_conflicts(spark):
    ok = spark.createDataFrame([("A", 1, D1), ("A", 1, D1)], "k string, v int, snapshotDate date")
    require_valid_snapshot(ok, "k", "t")
    bad = spark.createDataFrame([("A", 1, D1), ("A", 2, D1)], "k string, v int, snapshotDate date")
    with pytest.raises(SnapshotError):
        require_valid_snapshot(bad, "k", "t")
    nulls = spark.createDataFrame([(None, 1, D1)], "k string, v int, snapshotDate date")
    with pytest.raises(SnapshotError):
        require_valid_snapshot(nulls, "k", "t")


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_surrogate_keys_do_not_depend_on_partitioning(spark, parts):
    df = spark.range(0, 500).select(F.format_string("K%04d", (F.col("id") * 7919) % 500)
                                    .alias("k"))
    got = assign_surrogate_keys(df, ["k"], "sk", offset=10, partitions=parts)
    rows = sorted((r.sk, r.k) for r in got.collect())
    assert rows == [(11 + i, f"K{i:04d}") for i in range(500)]


def test_upsert_last_row_wins(spark):
    target = spark.createDataFrame([("A", "old"), ("B", "keep")], "k string, v string")
    batch = spark.createDataFrame([("A", None, 1), ("A", "new", 2), ("C", "c", 1)],
                                  "k string, v string, o int")
    got = upsert_by_key(target, batch, "k", ["o"]).collect()
    assert sorted(tuple(r) for r in got) == [("A", "new"), ("B", "keep"), ("C", "c")]


def test_merge_refuses_a_past_date_and_keeps_odd_flags(spark):
    history = spark.createDataFrame([
        (1, "A", "Ann", "1", "X", D1, END, 1),
        (2, "B", "Bo", "2", "X", D0, D1, None),
    ], HIST)
    snap = spark.createDataFrame([("A", "Ann", "1", "X")], SNAP)
    with pytest.raises(ValueError):
        scd2_merge(history, snap, SPEC, D0)
    out = {r.sk for r in scd2_merge(history, snap, SPEC, D2).collect()}
    assert out == {1, 2}
