"""Checks that stop a load before it writes anything."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import row_hash


class SnapshotError(ValueError):
    """A daily snapshot has NULL keys or conflicting rows for one key; ``day`` is the first such day."""

    def __init__(self, message: str, day=None):
        super().__init__(message)
        self.day = day


def snapshot_key_report(rows: DataFrame, key: str, day_col: str = "snapshotDate") -> DataFrame:
    """Per day: rows, NULL keys, exact repeats and keys with conflicting rows.

    Two aggregates over the day's rows: distinct rows per (day, key), then per
    day.  Partial aggregation keeps a key that holds many rows cheap.
    """
    per_key = rows.groupBy(day_col, key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_distinct(F.struct(*[F.col(c) for c in rows.columns])).alias("_distinct"),
    )
    return per_key.groupBy(day_col).agg(
        F.sum("_n").cast("long").alias("rows"),
        F.sum(F.when(F.col(key).isNull(), F.col("_n")).otherwise(0)).cast("long").alias("null_keys"),
        (F.sum("_n") - F.sum("_distinct")).cast("long").alias("repeated_rows"),
        F.count(F.when(F.col(key).isNotNull() & (F.col("_distinct") > 1), 1)).cast("long")
        .alias("conflicting_keys"),
    )


def require_valid_snapshot(rows: DataFrame, key: str, what: str) -> None:
    """Raise :class:`SnapshotError` when a snapshot has NULL or conflicting keys."""
    require_valid_snapshots({what: (rows, key)})


def require_valid_snapshots(tables: dict[str, tuple[DataFrame, str]]) -> None:
    """Check several snapshot tables in one job; raise on the first bad ones found.

    ``tables`` maps a table name to ``(rows, key column)``.  Rows of one key
    and day conflict when their digests differ, so one aggregation of
    (min digest, max digest) per table, day and key decides it —
    a single shuffle whatever the number of tables.
    """
    parts = None
    for name, (rows, key) in tables.items():
        part = rows.select(
            F.lit(name).alias("table_name"), F.col("snapshotDate").alias("day"),
            F.col(key).cast("string").alias("key"), F.xxhash64(row_hash(rows.columns)).alias("digest"))
        parts = part if parts is None else parts.unionByName(part)
    per_key = parts.groupBy("table_name", "day", "key").agg(
        F.min("digest").alias("lo"), F.max("digest").alias("hi"))
    bad = per_key.where(F.col("key").isNull() | (F.col("lo") != F.col("hi"))) \
        .groupBy("table_name", "day").agg(
            F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
            F.count(F.when(F.col("key").isNotNull(), 1)).alias("conflicting_keys")) \
        .collect()  # one row per rejected snapshot
    if bad:
        details = ", ".join(
            f"{r['table_name']} {r['day']}: NULL keys present={r['null_keys'] > 0}, "
            f"{r['conflicting_keys']} conflicting keys" for r in bad)
        raise SnapshotError(f"snapshot rejected ({details})", min((r["day"] for r in bad if r["day"]), default=None))
