"""Surrogate keys: the highest key so far, gap-free numbering and key lookups.

Gap-free numbering in a global order is what ``row_number()`` over an
unpartitioned window gives, but that window pulls every row through one
task.  :func:`assign_surrogate_keys` gets the same numbers with a range
shuffle: rows are range-partitioned and sorted on the order columns,
materialised once in the checkpoint folder (range bounds are sampled, so a
second evaluation could cut differently), counted per partition, and
numbered as ``partition offset + position in partition``.  Only one count
per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_dir

_MID = "_sk_mid"
_PART = "_sk_part"


def range_partitioned(df: DataFrame, keys: list[Column], partitions: int | None) -> DataFrame:
    """Range-partition on ``keys``; without a count, adaptive execution may merge
    neighbouring small ranges, which keeps the global order."""
    if partitions is None:
        return df.repartitionByRange(*keys)
    return df.repartitionByRange(max(1, partitions), *keys)


def by_partition(values: dict[int, object], part: Column, dtype) -> Column:
    """The value of each row's partition, looked up by position in an array."""
    listed = [F.lit(values.get(p)).cast(dtype) for p in range(max(values) + 1)]
    return F.get(F.array(*listed), part.cast("int"))


def max_surrogate_key(dim: DataFrame, sk: str) -> int:
    """Highest surrogate key of a dimension, 0 when it is empty."""
    row = dim.agg(F.max(sk).alias("m")).collect()[0]
    return int(row["m"] or 0)


def assign_surrogate_keys(
    df: DataFrame,
    order_by: Sequence[str | Column],
    sk: str,
    offset: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``sk`` numbering the rows ``offset+1 …`` without gaps in ``order_by`` order.

    ``order_by`` must be unique per row for the numbering to be repeatable.
    The result is materialised in the session's checkpoint folder.
    """
    return number_rows(df, order_by, sk, offset, partitions)[0]


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    sk: str,
    offset: int = 0,
    partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """Like :func:`assign_surrogate_keys`, also returning the highest number given
    (``offset`` when there are no rows)."""
    checkpoint_dir(df.sparkSession)
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = (
        range_partitioned(df, keys, partitions)
        .sortWithinPartitions(*keys)
        .withColumn(_MID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = (
        ranged.groupBy(F.shiftright(F.col(_MID), 33).alias(_PART))
        .count().orderBy(_PART).collect()
    )
    starts: dict[int, int] = {}
    running = int(offset)
    for r in counts:
        starts[int(r[_PART])] = running
        running += int(r["count"])
    if not starts:
        return ranged.withColumn(sk, F.lit(None).cast("long")).drop(_MID), running
    part = F.shiftright(F.col(_MID), 33)
    start = by_partition(starts, part, "long")
    local = F.col(_MID) - F.shiftleft(part, 33)
    return ranged.withColumn(sk, (start + local + 1).cast("long")).drop(_MID), running


def lookup_surrogate_key(
    fact: DataFrame,
    fact_key: str,
    dim: DataFrame,
    dim_key: str,
    sk: str,
) -> DataFrame:
    """Swap a natural key for the surrogate key of its row in ``dim``.

    ``dim`` must hold at most one row per key (for example its open
    versions).  A NULL or unknown key gives a NULL surrogate key.
    """
    keys = dim.select(F.col(dim_key).alias("_lk_key"), F.col(sk))
    return (
        fact.join(keys, fact[fact_key] == keys["_lk_key"], "left")
        .drop("_lk_key")
    )
