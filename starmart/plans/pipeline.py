"""The daily load: land raw data, merge the five dimensions, replace the fact day.

``daily_load`` runs one landing day against a warehouse that holds the state
after all earlier days; ``backfill`` loads every landing day not yet loaded and
stops at the first failure.  It loads the first days of an empty warehouse in
one pass, which gives the same tables as one day after the other.  State lives
only in the warehouse tables (see :mod:`starmart.sources.warehouse`), so a
restart resumes at the first day that is not fully loaded, and rerunning the
last day changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import row_hash
from starmart.operators.history import scd2_history, type1_drop_states
from starmart.operators.keys import max_surrogate_key
from starmart.operators.merge import scd1_merge, scd2_changes
from starmart.plans.dimensions import SOURCE_OF, SPECS, flattened_snapshot
from starmart.plans.quality_checks import SnapshotError, require_valid_snapshot, require_valid_snapshots
from starmart.plans.star import build_fact, build_fact_history
from starmart.session import run_concurrently
from starmart.sources.catalog import register_day
from starmart.sources.schemas import LOOKUP_TABLES, SNAPSHOT_TABLES
from starmart.sources.tables import Sources, distinct_by, parse_day
from starmart.sources.warehouse import Warehouse, dealt_by_date, replace_partitions, replace_table

ROW_GROUP_BYTES = 32 * 1024 * 1024
TYPE2 = ("customer", "employee", "branch", "product")


class LoadOrderError(ValueError):
    """A day earlier than the warehouse's loaded state was requested."""


# --- raw layer ---------------------------------------------------------------
def ingest_master_snapshots(src: Sources, wh: Warehouse, day, count: bool = True) -> dict[str, int]:
    """Land the day's rows of the five snapshot tables and the five lookups whole.

    Each landed table replaces the previous copy.  With ``count``, returns
    the rows landed per table, counted on the landed copies in one job.
    """
    day = parse_day(day)

    def land(name: str) -> None:
        df = src.table(name)
        if name in SNAPSHOT_TABLES:
            df = df.where(F.col("snapshotDate") == F.lit(day))
        replace_table(df, wh.raw().path(name), ROW_GROUP_BYTES)

    run_concurrently(land, LOOKUP_TABLES + tuple(SNAPSHOT_TABLES))
    if not count:
        return {}
    raw = wh.raw()
    per_table = None
    for name in LOOKUP_TABLES + tuple(SNAPSHOT_TABLES):
        c = raw.table(name).select(F.lit(name).alias("t"))
        per_table = c if per_table is None else per_table.unionByName(c)
    rows = per_table.groupBy("t").count().collect()
    counts = {name: 0 for name in LOOKUP_TABLES + tuple(SNAPSHOT_TABLES)}
    counts.update({r["t"]: int(r["count"]) for r in rows})
    return counts


def ingest_daily_order_slice(src: Sources, wh: Warehouse, day) -> DataFrame:
    """Land the order headers dated exactly ``day`` (the filter reaches the scan)."""
    day = parse_day(day)
    orders = src.table("sale_order").where(F.col("orderDate") == F.lit(day))
    replace_table(orders, wh.raw().path("sale_order"), ROW_GROUP_BYTES)
    return wh.raw().table("sale_order")


def ingest_daily_line_slice(src: Sources, wh: Warehouse) -> DataFrame:
    """Land the lines of the landed order slice, repeated rows included."""
    replace_table(src.lines_of(wh.raw().table("sale_order")), wh.raw().path("order_detail"), ROW_GROUP_BYTES)
    return wh.raw().table("order_detail")


# --- dimensions --------------------------------------------------------------
def merge_dimension_day(dim: str, snapshot_src: Sources, wh: Warehouse, day: dt.date,
                        previous: dt.date | None, on_missing: str = "drop",
                        validate: bool = True, max_sk: int | None = None) -> int | None:
    """Merge one day's snapshot of ``dim`` into the state left after ``previous``.

    ``max_sk`` is the highest surrogate key of that state when the caller
    knows it; otherwise it is read from the stored table.  Returns the highest
    type-2 surrogate key after the merge.
    """
    spec = SPECS[dim]
    src_table = SOURCE_OF[dim]
    if validate:
        raw_rows = snapshot_src.snapshot(src_table, day)
        require_valid_snapshot(raw_rows, SNAPSHOT_TABLES[src_table], src_table)
    snap = flattened_snapshot(snapshot_src, dim, day)
    if spec.scd_type == 2:
        open_before = wh.dim_open(spec.name, previous)
        if max_sk is None:
            max_sk = max_surrogate_key(wh.dimension(spec.name, previous), spec.sk)
        new, ended, highest = scd2_changes(open_before, snap, spec, day, max_sk)
        wh.write_dim_day(spec.name, day, new, ended)
        return highest
    stored = wh.dim_type1(spec.name, previous)
    if on_missing == "keep":
        highest_given = _type1_highest_given(wh, spec, previous)
    else:
        highest_given = max_surrogate_key(stored, spec.sk)
    merged = scd1_merge(stored, snap, spec, on_missing=on_missing, max_sk=highest_given)
    wh.write_type1_day(spec.name, day, merged)
    return None


def _type1_highest_given(wh: Warehouse, spec, previous) -> int:
    if previous is None:
        return 0
    return max_surrogate_key(wh.dim_type1(spec.name, previous), spec.sk)


def replay_dimension(src: Sources, wh: Warehouse, dim: str, on_missing: str = "drop",
                     days: list[dt.date] | None = None) -> DataFrame:
    """Build ``dim`` from an empty history by merging every landing day in order.

    Every day's snapshot is validated first, in one job; the table is then
    written after each day.  Already loaded days of this dimension are
    skipped, so a restart continues where it stopped.
    """
    spec = SPECS[dim]
    table = SOURCE_OF[dim]
    days = days or src.landing_days(table)
    require_valid_snapshots({table: (src.table(table), SNAPSHOT_TABLES[table])})
    log = f"{spec.name}_log"
    done = set(wh.loaded_days(log))
    previous = None
    highest = None
    for day in days:
        if day not in done:
            highest = merge_dimension_day(dim, src, wh, day, previous, on_missing=on_missing,
                                          validate=False, max_sk=highest)
            wh.mark_loaded(day, log=log)
        else:
            highest = None
        previous = day
    return dimension_after(wh, dim, previous)


def dimension_after(wh: Warehouse, dim: str, day: dt.date | None) -> DataFrame:
    spec = SPECS[dim]
    if spec.scd_type == 2:
        return wh.dimension(spec.name, day)
    return wh.dim_type1(spec.name, day)


def open_versions(wh: Warehouse, dim: str, day: dt.date | None) -> DataFrame:
    spec = SPECS[dim]
    if spec.scd_type == 2:
        return wh.dim_open(spec.name, day)
    return wh.dim_type1(spec.name, day)


def open_keys(wh: Warehouse, day: dt.date | None) -> list[DataFrame]:
    """The open versions of all dimensions after ``day``, for :func:`build_fact`."""
    return [wh.for_lookup(spec.name, open_versions(wh, dim, day)) for dim, spec in SPECS.items()]


def all_keys(wh: Warehouse, day: dt.date) -> list[DataFrame]:
    """Every version of all dimensions after ``day``, for :func:`build_fact_history`."""
    return [wh.for_lookup(spec.name, wh.dimension(spec.name, day) if spec.scd_type == 2 else wh.type1_states(spec.name))
            for spec in SPECS.values()]


# --- orders -------------------------------------------------------------------
def orders_digests(orders: DataFrame, lines: DataFrame) -> dict[dt.date, str]:
    """A digest of each day's orders and their distinct lines, whatever the order of the rows.

    The hashes of all rows are added up in two halves, so tasks send one row per
    day and equal days give equal digests.  Days without orders have none.
    Lines meet their orders as hashes, which also show which are copies.
    """
    def hashed(df: DataFrame, kind: str, key: str) -> DataFrame:
        return df.select(key, F.lit(kind).alias("kind"), F.xxhash64(F.lit(kind), row_hash(sorted(df.columns))).alias("h"))

    own = distinct_by(hashed(lines.where(F.col("orderID").isNotNull()), "line", "orderID"), "orderID").join(
        orders.select("orderID", "orderDate"), "orderID").drop("orderID")
    rows = hashed(orders, "order", "orderDate").unionByName(own).select(
        "orderDate", "kind", F.shiftright("h", 32).alias("high"), F.col("h").bitwiseAND(0xFFFFFFFF).alias("low"))
    sums = rows.groupBy("orderDate", "kind").agg(F.concat_ws(":", F.count(F.lit(1)), F.sum("high"), F.sum("low")).alias("sums"))
    days: dict[dt.date, str] = {}
    for r in sums.orderBy("orderDate", "kind").collect():  # two rows per day
        days[r.orderDate] = f"{days.get(r.orderDate, '')}{r.kind} {r.sums} "
    return days


# --- one day -------------------------------------------------------------------
def daily_load(src: Sources, wh: Warehouse, day) -> DataFrame:
    """Load one landing day; returns that day's fact rows as written.

    Refuses a day before the newest loaded day.  Steps: validate every snapshot,
    land the master snapshots and the day's order and line slices, merge the five dimensions, then replace the fact partition of the day.
    """
    day = parse_day(day)
    loaded = wh.loaded_days()
    if loaded and day < loaded[-1]:
        raise LoadOrderError(
            f"{day} is before the newest loaded day {loaded[-1]}; reload from a fresh warehouse")
    earlier = [d for d in loaded if d < day]
    previous = earlier[-1] if earlier else None
    # Nothing is written before every snapshot of the day has passed.
    require_valid_snapshots(
        {table: (src.table(table).where(F.col("snapshotDate") == F.lit(day)), SNAPSHOT_TABLES[table])
         for table in map(SOURCE_OF.get, SPECS)})

    def land(part: str) -> None:
        if part == "masters":
            ingest_master_snapshots(src, wh, day, count=False)
        else:
            ingest_daily_order_slice(src, wh, day)
            ingest_daily_line_slice(src, wh)

    run_concurrently(land, ["masters", "orders"])
    raw = wh.raw()
    known = wh.highest_keys_after(previous) if previous else {}
    highest: dict[str, int] = {}

    digests: dict[dt.date, str] = {}

    def merge(part: str) -> None:
        if part == "orders":
            digests.update(orders_digests(raw.table("sale_order"), raw.table("order_detail")))
            return
        spec = SPECS[part]
        start = 0 if previous is None else known.get(spec.name)
        top = merge_dimension_day(part, raw, wh, day, previous, validate=False, max_sk=start)
        if top is not None:
            highest[spec.name] = top

    run_concurrently(merge, [*SPECS, "orders"], workers=6)
    fact = build_fact(raw.table("sale_order"), raw.table("order_detail"), *open_keys(wh, day))
    wh.write_fact_day(day, fact)
    wh.mark_loaded(day, highest, digests.get(day))
    register_day(wh, day)
    key = day.year * 10000 + day.month * 100 + day.day
    return wh.fact().where(F.col("date_key") == key)


# --- many days -------------------------------------------------------------------
def initial_load(src: Sources, wh: Warehouse, days: list[dt.date]) -> None:
    """Load the first ``days`` of an empty warehouse in one pass.

    The tables equal those of one daily load after the other: each dimension's
    history over all days is computed at once and its versions are written into
    the partitions of the days they began and ended on.  The log gets its entries
    last, so after a failure the load starts over.
    """
    histories: dict[str, DataFrame] = {}

    def compute(part: str) -> None:
        if part == "check":
            require_valid_snapshots(
                {table: (src.table(table).where(F.col("snapshotDate").isin(days)), SNAPSHOT_TABLES[table])
                 for table in map(SOURCE_OF.get, SPECS)})
        else:
            build = scd2_history if SPECS[part].scd_type == 2 else type1_drop_states
            histories[part] = build(flattened_snapshot(src, part), SPECS[part], days)

    def write(part: str) -> None:
        if part == "masters":
            ingest_master_snapshots(src, wh, days[-1], count=False)
        elif part == "orders":
            ingest_daily_order_slice(src, wh, days[-1])
            ingest_daily_line_slice(src, wh)
        elif part == "digests":
            digests.update(orders_digests(orders, lines))
        elif SPECS[part].scd_type == 2:
            wh.write_dim_history(SPECS[part].name, histories[part])
        else:
            replace_partitions(histories[part], wh.star_path(SPECS[part].name), "load_date")

    run_concurrently(compute, ["check", *SPECS], workers=6)  # nothing is written before all snapshots have passed
    orders, lines = src.table("sale_order").where(F.col("orderDate").isin(days)), src.table("order_detail")
    digests: dict[dt.date, str] = {}
    run_concurrently(write, [*SPECS, "masters", "orders", "digests"], workers=8)
    fact = build_fact_history(orders, lines, *all_keys(wh, days[-1]))
    replace_partitions(dealt_by_date(fact, len(days)), wh.star_path("fct_sale"), "date_key")
    highest: dict[str, int] = {}
    entries = {}
    tops = {(name, r.day): r.top for name, r in _highest_by_day(wh, days[-1])}
    for day in days:
        for dim in TYPE2:
            name = SPECS[dim].name
            highest[name] = max(highest.get(name, 0), tops.get((name, day), 0))
        entries[day] = (dict(highest), digests.get(day))
    wh.mark_all(entries)
    for day in days:
        register_day(wh, day)


def _highest_by_day(wh: Warehouse, last: dt.date):
    for dim in TYPE2:
        spec = SPECS[dim]
        for r in wh.dimension(spec.name, last).groupBy(F.col("effective_date").alias("day")).agg(F.max(spec.sk).alias("top")).collect():
            yield spec.name, r


def backfill(src: Sources, wh: Warehouse, days: list[dt.date] | None = None) -> DataFrame:
    """Load every landing day not yet loaded, in order; return the whole fact.

    A bad day raises and stops the later days; the days before it are loaded,
    and the next call resumes at the first day that is not fully loaded.
    """
    days = src.landing_days("shopper") if days is None else days
    loaded = set(wh.loaded_days())
    if not loaded and len(days) > 1:
        try:
            initial_load(src, wh, days)
        except SnapshotError as bad:
            if before := [d for d in days if bad.day and d < bad.day]:
                initial_load(src, wh, before)
            raise
        return wh.fact()
    for day in days:
        if day not in loaded:
            daily_load(src, wh, day)
    return wh.fact()
