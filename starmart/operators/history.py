"""Type-2 history of many daily snapshots in one pass.

Replaying snapshots day by day through :func:`scd2_merge_parts` gives, per
key, one version for every run of consecutive landing days on which the key
is present with the same tracked values.  This module computes those runs
directly with window functions partitioned by the natural key (at most one
row per key and landing day), then numbers all versions at once in the
replay's order — by start day, inserts before updates, then key.  The result
equals the day-by-day replay, at the cost of one shuffle by key instead of
one merge per day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.columns import null_safe_differs
from starmart.operators.keys import assign_surrogate_keys, number_rows
from starmart.operators.merge import DimensionSpec


def day_index(spark, days: Sequence[dt.date]) -> DataFrame:
    """Landing days numbered 0, 1, … in ascending order (one row per day)."""
    ordered = sorted(set(days))
    return spark.createDataFrame(
        [(d, i) for i, d in enumerate(ordered)], "snapshotDate date, _day_i int")


def scd2_history(
    snapshots: DataFrame,
    spec: DimensionSpec,
    days: Sequence[dt.date],
    sk_offset: int = 0,
) -> DataFrame:
    """The type-2 dimension after merging every day of ``days`` in order.

    ``snapshots`` holds the flattened distinct snapshot rows of all days with
    a ``snapshotDate`` column and at most one row per key and day.  Rows of
    dates outside ``days`` are ignored.  A key missing on a landing day is
    closed on that day, as an empty or partial snapshot would close it.
    """
    if not days:
        raise ValueError("at least one landing day is required")
    spark = snapshots.sparkSession
    ordered = sorted(set(days))
    index = day_index(spark, ordered)
    last_i = len(ordered) - 1
    idx_to_day = F.element_at(
        F.create_map(*[x for i, d in enumerate(ordered) for x in (F.lit(i), F.lit(d))]),
        F.col("_end_i") + 1,
    )
    rows = snapshots.join(F.broadcast(index), "snapshotDate", "inner")
    by_key = Window.partitionBy(spec.key).orderBy("_day_i")
    prev = [F.lag(c).over(by_key) for c in spec.tracked]
    prev_i = F.lag("_day_i").over(by_key)
    absent_before = prev_i.isNull() | (prev_i != F.col("_day_i") - 1)
    tracked_prev = rows.select(
        "*",
        absent_before.alias("_absent_before"),
        *[p.alias("_prev_" + c) for p, c in zip(prev, spec.tracked)],
    )
    starts = tracked_prev.withColumn(
        "_starts",
        F.col("_absent_before")
        | null_safe_differs(list(spec.tracked), ["_prev_" + c for c in spec.tracked]),
    ).withColumn("_group", F.when(F.col("_absent_before"), 0).otherwise(1))
    nxt = F.lead("_starts").over(by_key)
    marked = starts.withColumn("_ends", nxt.isNull() | nxt)
    bounds = marked.where(F.col("_starts") | F.col("_ends"))
    end_i = F.when(F.col("_ends"), F.col("_day_i")).otherwise(F.lead("_day_i").over(by_key))
    versions = (
        bounds.withColumn("_end_i", end_i)
        .where(F.col("_starts"))
        .select(
            spec.key, *spec.attributes, "_group", "_day_i", "_end_i",
            F.col("snapshotDate").alias("effective_date"),
        )
        .withColumn(
            "expiration_date",
            F.when(F.col("_end_i") < last_i, idx_to_day).otherwise(F.lit(spec.open_end)),
        )
        .withColumn("current_flag", F.when(F.col("_end_i") < last_i, 0).otherwise(1))
    )
    numbered = assign_surrogate_keys(versions, ["_day_i", "_group", spec.key], spec.sk,
                                     offset=sk_offset)
    return numbered.select(spec.columns)


def type1_drop_states(
    snapshots: DataFrame,
    spec: DimensionSpec,
    days: Sequence[dt.date],
) -> DataFrame:
    """The type-1 table after each landing day when absent keys are dropped.

    A key keeps its surrogate key for each run of consecutive landing days on
    which it is present; a run starting on day ``s`` gets the highest key
    present after day ``s - 1`` plus its rank among that day's new keys.  The
    highest key present after day ``d`` belongs to the latest-started run
    still present on ``d`` (earlier runs hold smaller keys), so it follows
    from two numbers per day: the latest start among the runs present and
    their highest rank.  Those per-day numbers reach the driver, nothing else.

    Returns the table's columns plus ``load_date``.
    """
    if not days:
        raise ValueError("at least one landing day is required")
    spark = snapshots.sparkSession
    ordered = sorted(set(days))
    index = day_index(spark, ordered)
    rows = snapshots.join(F.broadcast(index), "snapshotDate", "inner")
    by_key = Window.partitionBy(spec.key).orderBy("_day_i")
    prev_i = F.lag("_day_i").over(by_key)
    starts = prev_i.isNull() | (prev_i != F.col("_day_i") - 1)
    run_start = F.max(F.when(F.col("_starts"), F.col("_day_i"))).over(
        by_key.rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("_starts", starts).withColumn("_run", run_start).checkpoint()
    runs = rows.where("_starts").select(spec.key, F.col("_run"))
    numbered, _ = number_rows(runs, ["_run", spec.key], "_pos")
    first_pos = {int(r["_run"]): int(r["p"]) for r in
                 numbered.groupBy("_run").agg(F.min("_pos").alias("p")).collect()}
    pos_map = F.create_map(*[x for s, p in sorted(first_pos.items())
                             for x in (F.lit(s), F.lit(p))])
    ranked = numbered.select(spec.key, "_run",
                             (F.col("_pos") - F.element_at(pos_map, F.col("_run")) + 1)
                             .alias("_rank"))
    present = rows.select(spec.key, "_day_i", "_run").join(ranked, [spec.key, "_run"])
    latest = {int(r["_day_i"]): (int(r["m"]["_run"]), int(r["m"]["_rank"])) for r in
              present.groupBy("_day_i").agg(F.max(F.struct("_run", "_rank")).alias("m"))
              .collect()}
    highest_after = {-1: 0}
    for d in range(len(ordered)):
        if d in latest:
            s, r = latest[d]
            highest_after[d] = highest_after[s - 1] + r
        else:
            highest_after[d] = 0
    base_map = F.create_map(*[x for d, m in sorted(highest_after.items())
                              for x in (F.lit(d), F.lit(m))])
    keyed = ranked.select(spec.key, "_run", (F.element_at(base_map, F.col("_run") - 1)
                                             + F.col("_rank")).cast("long").alias(spec.sk))
    return rows.join(keyed, [spec.key, "_run"]).select(
        *spec.columns, F.col("snapshotDate").alias("load_date"))
