"""Change detection and merges for slowly changing dimensions.

A merge compares the stored rows of a dimension with a complete snapshot of
its source, key by key, with one full outer join.  Every joined row yields
its output rows directly (one ``explode`` of zero to two structs), so the
join is evaluated once; only the rows that need a new surrogate key go
through the gap-free numbering of :mod:`starmart.operators.keys`.

Comparisons are null-safe: NULL equals NULL and differs from any value, so a
NULL in a tracked column never hides a key (every key gets exactly one
action).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import OPEN_END, null_safe_differs
from starmart.operators.keys import assign_surrogate_keys, max_surrogate_key, number_rows

INSERT, UPDATE, DELETE, NOCHANGE = "insert", "update", "delete", "nochange"
VALIDITY_COLUMNS = ("effective_date", "expiration_date", "current_flag")


@dataclass(frozen=True)
class DimensionSpec:
    """What a dimension is: its keys, the columns whose change makes a new version."""

    name: str
    key: str
    sk: str
    attributes: tuple[str, ...]
    tracked: tuple[str, ...]
    scd_type: int = 2
    open_end: dt.date = field(default=dt.date.fromisoformat(OPEN_END))

    def __post_init__(self):
        if not self.tracked:
            raise ValueError(f"{self.name}: at least one tracked column is required")
        missing = set(self.tracked) - set(self.attributes)
        if missing:
            raise ValueError(f"{self.name}: tracked columns not among attributes: {missing}")

    @property
    def snapshot_columns(self) -> list[str]:
        return [self.key, *self.attributes]

    @property
    def columns(self) -> list[str]:
        cols = [self.sk, self.key, *self.attributes]
        if self.scd_type == 2:
            cols += list(VALIDITY_COLUMNS)
        return cols


def _prefixed(df: DataFrame, prefix: str, columns: Sequence[str]) -> DataFrame:
    return df.select([F.col(c).alias(prefix + c) for c in columns])


def snapshot_diff(
    snapshot: DataFrame,
    stored: DataFrame,
    key: str,
    tracked: Sequence[str],
    stored_columns: Sequence[str] | None = None,
    snapshot_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Full outer join of a snapshot with stored rows, labelled per key.

    Columns: ``n_<c>`` for the snapshot side, ``o_<c>`` for the stored side,
    ``action`` (insert, update, delete, nochange) and ``changed_columns``
    (the differing tracked columns, comma-separated, empty unless update).
    """
    stored_columns = list(stored_columns or stored.columns)
    snapshot_columns = list(snapshot_columns or snapshot.columns)
    n = _prefixed(snapshot, "n_", snapshot_columns)
    o = _prefixed(stored, "o_", stored_columns)
    joined = n.join(o, F.col("n_" + key) == F.col("o_" + key), "full_outer")
    differs = [~F.col("n_" + c).eqNullSafe(F.col("o_" + c)) for c in tracked]
    action = (
        F.when(F.col("o_" + key).isNull(), F.lit(INSERT))
        .when(F.col("n_" + key).isNull(), F.lit(DELETE))
        .when(null_safe_differs(["n_" + c for c in tracked], ["o_" + c for c in tracked]),
              F.lit(UPDATE))
        .otherwise(F.lit(NOCHANGE))
    )
    changed = F.concat_ws(",", *[F.when(d, F.lit(c)) for d, c in zip(differs, tracked)])
    return (
        joined.withColumn("action", action)
        .withColumn("changed_columns",
                    F.when(F.col("action") == UPDATE, changed).otherwise(F.lit("")))
    )


def _struct(prefix: str, columns: Sequence[str], overrides: dict[str, Column]) -> Column:
    return F.struct(*[
        overrides[c].alias(c) if c in overrides else F.col(prefix + c).alias(c) for c in columns
    ])


def _explode_rows(diff: DataFrame, first: Column, second: Column) -> DataFrame:
    rows = F.filter(F.array(first, second), lambda r: r.isNotNull())
    return diff.select(F.explode(rows).alias("r")).select("r.*")


def scd2_merge_parts(
    open_rows: DataFrame,
    snapshot: DataFrame,
    spec: DimensionSpec,
    as_of: dt.date,
    max_sk: int,
) -> tuple[DataFrame, DataFrame]:
    """Merge a snapshot into the open versions of a type-2 dimension.

    Returns ``(open_after, closed_now)``: the open versions after the merge
    (kept ones and new ones with fresh keys) and the versions closed on
    ``as_of``.  New keys continue after ``max_sk``: all inserts first, then
    all updates, each in natural-key order.
    """
    open_after, closed_now, _ = scd2_merge_step(open_rows, snapshot, spec, as_of, max_sk)
    return open_after, closed_now


def scd2_merge_step(
    open_rows: DataFrame,
    snapshot: DataFrame,
    spec: DimensionSpec,
    as_of: dt.date,
    max_sk: int,
) -> tuple[DataFrame, DataFrame, int]:
    """:func:`scd2_merge_parts` plus the highest surrogate key after the merge."""
    cols = spec.columns
    day = F.lit(as_of).cast("date")
    open_end = F.lit(spec.open_end).cast("date")
    diff = snapshot_diff(snapshot.select(spec.snapshot_columns), open_rows.select(cols),
                         spec.key, spec.tracked)
    action = F.col("action")
    no_group = F.lit(None).cast("int")
    stored = F.when(
        action == NOCHANGE, _struct("o_", cols + ["_new_group"], {"_new_group": no_group})
    ).when(
        action.isin(UPDATE, DELETE),
        _struct("o_", cols + ["_new_group"], {
            "expiration_date": day, "current_flag": F.lit(0), "_new_group": no_group,
        }),
    )
    fresh = F.when(
        action.isin(INSERT, UPDATE),
        _struct("n_", cols + ["_new_group"], {
            spec.sk: F.lit(None).cast("long"),
            "effective_date": day,
            "expiration_date": open_end,
            "current_flag": F.lit(1),
            "_new_group": F.when(action == INSERT, F.lit(0)).otherwise(F.lit(1)),
        }),
    )
    rows = _explode_rows(diff, stored, fresh).checkpoint(eager=True)
    closed_now = rows.where(F.col("current_flag") == 0).select(cols)
    kept = rows.where((F.col("current_flag") == 1) & F.col(spec.sk).isNotNull()).select(cols)
    new, highest = number_rows(
        rows.where(F.col(spec.sk).isNull()).drop(spec.sk),
        ["_new_group", spec.key], spec.sk, offset=max_sk,
    )
    return kept.unionByName(new.select(cols)), closed_now, highest


def scd2_changes(
    open_rows: DataFrame,
    snapshot: DataFrame,
    spec: DimensionSpec,
    as_of: dt.date,
    max_sk: int,
) -> tuple[DataFrame, DataFrame, int]:
    """What :func:`scd2_merge_step` changes: the new versions, the keys of the ended ones, and the highest key.

    Unchanged rows, usually nearly all, are neither checkpointed nor written.
    """
    diff = snapshot_diff(snapshot.select(spec.snapshot_columns), open_rows.select(spec.sk, *spec.snapshot_columns),
                         spec.key, spec.tracked)
    action = F.col("action")
    changes = diff.where(action != NOCHANGE).select(
        F.col("o_" + spec.sk).alias("_ended"), (action == UPDATE).alias("_update"),
        *[F.col("n_" + c).alias(c) for c in spec.snapshot_columns]).checkpoint(eager=True)
    new, highest = number_rows(changes.where(F.col(spec.key).isNotNull()), ["_update", spec.key], spec.sk, offset=max_sk)
    return (new.withColumn("effective_date", F.lit(as_of)),
            changes.where("_ended IS NOT NULL").select(F.col("_ended").alias(spec.sk)), highest)


def scd2_merge(
    history: DataFrame,
    snapshot: DataFrame,
    spec: DimensionSpec,
    as_of: dt.date,
) -> DataFrame:
    """The whole type-2 table after merging ``snapshot`` on ``as_of``.

    Closed versions (any flag other than 1, NULL included) pass through
    untouched; open ones are compared with the snapshot on the tracked
    columns.  An unchanged key keeps its stored row (untracked columns stay
    as stored).  An ``as_of`` before the newest stored change is refused.
    """
    stats = history.agg(
        F.max(spec.sk).alias("sk"),
        F.max("effective_date").alias("eff"),
        F.max(F.when(F.col("expiration_date") != F.lit(spec.open_end),
                     F.col("expiration_date"))).alias("exp"),
    ).collect()[0]
    newest = max([d for d in (stats["eff"], stats["exp"]) if d is not None], default=None)
    if newest is not None and as_of < newest:
        raise ValueError(f"as_of {as_of} is before the newest stored change {newest}")
    max_sk = int(stats["sk"] or 0)
    closed = history.where(~F.col("current_flag").eqNullSafe(1))
    open_rows = history.where(F.col("current_flag").eqNullSafe(1))
    open_after, closed_now = scd2_merge_parts(open_rows, snapshot, spec, as_of, max_sk)
    return closed.select(spec.columns).unionByName(closed_now).unionByName(open_after)


def scd1_merge(
    stored: DataFrame,
    snapshot: DataFrame,
    spec: DimensionSpec,
    on_missing: str = "drop",
    max_sk: int | None = None,
) -> DataFrame:
    """The whole type-1 table after merging ``snapshot``.

    Unchanged keys keep the stored row, changed keys take the snapshot values
    with their old surrogate key, new keys get keys after the highest stored
    one in natural-key order.  Keys absent from the snapshot are dropped
    (``on_missing="drop"``) or kept as stored (``"keep"``).
    """
    if on_missing not in ("drop", "keep"):
        raise ValueError("on_missing must be 'drop' or 'keep'")
    cols = spec.columns
    if max_sk is None:
        max_sk = max_surrogate_key(stored, spec.sk)
    diff = snapshot_diff(snapshot.select(spec.snapshot_columns), stored.select(cols),
                         spec.key, spec.tracked)
    action = F.col("action")
    keep_stored = (action == NOCHANGE)
    if on_missing == "keep":
        keep_stored = keep_stored | (action == DELETE)
    row = (
        F.when(keep_stored, _struct("o_", cols, {}))
        .when(action == UPDATE, _struct("n_", cols, {spec.sk: F.col("o_" + spec.sk)}))
        .when(action == INSERT, _struct("n_", cols, {spec.sk: F.lit(None).cast("long")}))
    )
    rows = (
        diff.select(row.alias("r")).where(F.col("r").isNotNull()).select("r.*")
        .checkpoint(eager=True)
    )
    kept = rows.where(F.col(spec.sk).isNotNull())
    new = assign_surrogate_keys(
        rows.where(F.col(spec.sk).isNull()).drop(spec.sk), [spec.key], spec.sk, offset=max_sk,
    ).select(cols)
    return kept.select(cols).unionByName(new)


def latest_per_key(rows: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """One row per key: the last in ``order_by`` order (ascending, NULLs first).

    Done as a ``max`` over a struct, an aggregate with map-side partial
    results, so a key holding a large share of the rows does not load one
    task with all of them.
    """
    rest = [c for c in rows.columns if c not in order_by and c != key]
    packed = F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in rest])
    return (
        rows.groupBy(key).agg(F.max(packed).alias("_last"))
        .select(key, *[F.col("_last." + c).alias(c) for c in list(order_by) + rest])
        .select(rows.columns)
    )


def upsert_by_key(
    target: DataFrame,
    batch: DataFrame,
    key: str,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Insert-or-update by key: the batch row wins whole (NULLs included).

    When the batch holds a key more than once, the last row in ``order_by``
    order wins (default: all columns ascending).  Target rows whose key is
    not in the batch stay.
    """
    if order_by is None:
        order_by = [c for c in batch.columns if c != key]
    winners = latest_per_key(batch, key, list(order_by)).select(target.columns)
    untouched = target.join(winners.select(key), key, "left_anti")
    return untouched.unionByName(winners)


def update_from(
    target: DataFrame,
    values: DataFrame,
    key: str,
    columns: Sequence[str],
) -> DataFrame:
    """Overwrite ``columns`` of ``target`` from ``values`` (one row per key).

    Rows without a match stay as they are; ``values`` must have one row per key.
    """
    renamed = values.select(F.col(key).alias("_uf_key"),
                            *[F.col(c).alias("_uf_" + c) for c in columns],
                            F.lit(True).alias("_uf_hit"))
    joined = target.join(renamed, target[key] == renamed["_uf_key"], "left")
    out = [
        F.when(F.col("_uf_hit"), F.col("_uf_" + c)).otherwise(target[c]).cast(
            target.schema[c].dataType).alias(c)
        if c in columns else target[c]
        for c in target.columns
    ]
    return joined.select(out)
