"""Positions and running sums over a global order without a single-task window.

A window with an ``orderBy`` but no ``partitionBy`` moves every row into one
task.  :func:`global_running_sum` range-partitions and sorts the rows
instead, materialises them once in the checkpoint folder, totals each
partition (a handful of numbers reach the driver) and adds those offsets to
a running sum computed within each partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.keys import by_partition, range_partitioned
from starmart.session import checkpoint_dir

_MID, _PART = "_go_mid", "_go_part"


def global_running_sum(
    df: DataFrame,
    order_by: Sequence[str | Column],
    value: str,
    position: str = "position",
    running: str = "running_sum",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``position`` (1, 2, …) and ``running`` (sum of ``value`` so far, inclusive).

    ``order_by`` must order the rows completely (ties broken) for a
    repeatable result.
    """
    checkpoint_dir(df.sparkSession)
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = (
        range_partitioned(df, keys, partitions).sortWithinPartitions(*keys)
        .withColumn(_MID, F.monotonically_increasing_id())
        .withColumn(_PART, F.shiftright(F.col(_MID), 33))
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("s")) \
        .orderBy(_PART).collect()
    count_before, sum_before = {}, {}
    c_run, s_run = 0, None
    for r in totals:
        count_before[int(r[_PART])] = c_run
        sum_before[int(r[_PART])] = s_run if s_run is not None else 0
        c_run += int(r["n"])
        if r["s"] is not None:
            s_run = r["s"] if s_run is None else s_run + r["s"]
    value_type = df.schema[value].dataType
    if isinstance(value_type, T.DecimalType):
        sum_type = T.DecimalType(38, value_type.scale)
    elif isinstance(value_type, (T.FloatType, T.DoubleType)):
        sum_type = T.DoubleType()
    else:
        sum_type = T.LongType()
    if not totals:
        return ranged.withColumn(position, F.lit(None).cast("long")) \
            .withColumn(running, F.lit(None).cast(sum_type)).drop(_MID, _PART)

    w = Window.partitionBy(_PART).orderBy(_MID).rowsBetween(Window.unboundedPreceding, 0)
    local_sum = F.sum(value).over(w)
    return (
        ranged
        .withColumn(position, (by_partition(count_before, F.col(_PART), "long") + F.col(_MID)
                               - F.shiftleft(F.col(_PART), 33) + 1).cast("long"))
        .withColumn(running, (by_partition(sum_before, F.col(_PART), sum_type) + local_sum).cast(sum_type))
        .drop(_MID, _PART)
    )


def global_running_max_before(
    df: DataFrame,
    order_by: Sequence[str | Column],
    value: str,
    out: str,
    carried=None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` over all earlier rows in ``order_by`` order.

    ``carried`` is a maximum from rows before this frame (for example earlier
    micro-batches); rows with no earlier value get ``carried`` (or NULL).
    Computed like :func:`global_running_sum`: per-partition maxima reach the
    driver, never the rows.
    """
    checkpoint_dir(df.sparkSession)
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = (
        range_partitioned(df, keys, partitions).sortWithinPartitions(*keys)
        .withColumn(_MID, F.monotonically_increasing_id())
        .withColumn(_PART, F.shiftright(F.col(_MID), 33))
        .checkpoint(eager=True)
    )
    maxima = ranged.groupBy(_PART).agg(F.max(value).alias("m")).orderBy(_PART).collect()
    before = {}
    running = carried
    for r in maxima:
        before[int(r[_PART])] = running
        if r["m"] is not None:
            running = r["m"] if running is None else max(running, r["m"])
    dtype = df.schema[value].dataType
    if not maxima:
        return ranged.withColumn(out, F.lit(None).cast(dtype)).drop(_MID, _PART)
    offset = by_partition(before, F.col(_PART), dtype)
    w = Window.partitionBy(_PART).orderBy(_MID).rowsBetween(Window.unboundedPreceding, -1)
    local = F.max(value).over(w)
    best = F.when(offset.isNull(), local).when(local.isNull(), offset).otherwise(
        F.greatest(offset, local))
    return ranged.withColumn(out, best.cast(dtype)).drop(_MID, _PART)
