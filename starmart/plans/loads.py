"""Runnable load jobs: each takes a session and a source folder.

Jobs that write use a warehouse root; when none is given they take a fresh
folder beside the session's checkpoints (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.history import scd2_history, type1_drop_states
from starmart.plans import pipeline
from starmart.plans.dimensions import SOURCE_OF, SPECS, flattened_snapshot
from starmart.plans.star import build_fact, build_fact_history
from starmart.session import work_dir
from starmart.sources import catalog
from starmart.sources.schemas import STAR_SCHEMAS
from starmart.sources.tables import Sources, parse_day
from starmart.sources.warehouse import Warehouse, replace_table



def _day_or_last(src: Sources, day) -> dt.date:
    """``day`` as a date, or the last landing day when none is given."""
    return parse_day(day) if day is not None else src.landing_days("shopper")[-1]


def _warehouse(spark: SparkSession, name: str, root: str | None) -> Warehouse:
    return Warehouse(spark, root or work_dir(spark, name))


# --- dimensions replayed day by day --------------------------------------------
def _replay(spark, source_dir, dim, root, on_missing="drop") -> DataFrame:
    src = Sources(spark, source_dir)
    wh = _warehouse(spark, f"dim_{dim}", root)
    return pipeline.replay_dimension(src, wh, dim, on_missing=on_missing)


def build_dim_customer(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Type-2 customer dimension replayed over every shopper snapshot."""
    return _replay(spark, source_dir, "customer", root)


def build_dim_employee(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Type-2 employee dimension with the shop name of the same day."""
    return _replay(spark, source_dir, "employee", root)


def build_dim_branch(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Type-2 shop dimension with address, city and country."""
    return _replay(spark, source_dir, "branch", root)


def build_dim_product(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Type-2 product dimension with colour, category and parent category."""
    return _replay(spark, source_dir, "product", root)


def build_dim_promotion(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Type-1 promotion dimension; promotions missing from a snapshot are dropped."""
    return _replay(spark, source_dir, "promotion", root)


def build_dim_promotion_keep(spark: SparkSession, source_dir: str,
                             root: str | None = None) -> DataFrame:
    """Type-1 promotion dimension that keeps promotions missing from later snapshots."""
    return _replay(spark, source_dir, "promotion", root, on_missing="keep")


# --- whole history in one pass -------------------------------------------------
def dimension_history(src: Sources, dim: str, days: list[dt.date] | None = None) -> DataFrame:
    """A type-2 dimension after all landing days, computed in one pass.

    Equal to the day-by-day replay (see :mod:`starmart.operators.history`).
    """
    spec = SPECS[dim]
    days = days or src.landing_days(SOURCE_OF[dim])
    return scd2_history(flattened_snapshot(src, dim), spec, days)


def promotion_states(src: Sources, days: list[dt.date]) -> DataFrame:
    """The type-1 promotion table after each landing day (``load_date`` column),
    as the daily load keeps it (promotions absent from a day's snapshot are
    dropped); computed for all days at once
    (:func:`starmart.operators.history.type1_drop_states`)."""
    return type1_drop_states(flattened_snapshot(src, "promotion"), SPECS["promotion"], days)


class StarHistory:
    """All dimensions and the fact of a backfill over every landing day, in one pass."""

    def __init__(self, src: Sources, days: list[dt.date] | None = None):
        self.src = src
        self.days = days or src.landing_days("shopper")
        self._dims: dict[str, DataFrame] = {}
        self._promo: DataFrame | None = None

    def dimension(self, dim: str) -> DataFrame:
        if dim not in self._dims:
            self._dims[dim] = dimension_history(self.src, dim, self.days)
        return self._dims[dim]

    def prepare(self, dims) -> None:
        """Build the named histories (and ``promotion``'s states) side by side."""
        def build(dim):
            if dim == "promotion":
                self.promotion_states()
            else:
                self.dimension(dim)
        pipeline.run_concurrently(build, list(dims))

    def promotion_states(self) -> DataFrame:
        if self._promo is None:
            self._promo = promotion_states(self.src, self.days)
        return self._promo

    def fact(self, keys: tuple[str, ...] = ("customer", "employee", "branch", "product",
                                            "promotion")) -> DataFrame:
        """The backfill's fact; ``keys`` limits which surrogate keys are looked up.

        A report that needs only some keys skips the other lookups; the
        skipped key columns are NULL.
        """
        orders = self.src.table("sale_order").where(F.col("orderDate").isin(self.days))
        self.prepare(keys)

        def dim(name):
            return self.dimension(name) if name in keys else None

        return build_fact_history(
            orders, self.src.table("order_detail"),
            dim("customer"), dim("employee"), dim("branch"), dim("product"),
            self.promotion_states() if "promotion" in keys else None,
        )


# --- warehouse jobs --------------------------------------------------------------
def warehouse_backfill(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Run the daily load for every landing day in order; return the whole fact."""
    src = Sources(spark, source_dir)
    wh = _warehouse(spark, "warehouse", root)
    return pipeline.backfill(src, wh)


def backfill_range(src: Sources, start, end, root: str | None = None) -> DataFrame:
    """Load the landing days from ``start`` to ``end``, both included; return the whole fact.

    ``src`` may be a folder of extracts or the shop's database.
    """
    start, end = parse_day(start), parse_day(end)
    days = [d for d in src.landing_days("shopper") if start <= d <= end]
    return pipeline.backfill(src, _warehouse(src.spark, "warehouse", root), days)


def daily_load(spark: SparkSession, source_dir: str, day=None,
               root: str | None = None) -> DataFrame:
    """Load one day on a warehouse that holds all earlier landing days.

    Without a warehouse root, the earlier days are loaded first into a fresh
    one, then ``day`` is loaded; returns the fact rows of ``day``.
    """
    src = Sources(spark, source_dir)
    day = _day_or_last(src, day)
    wh = _warehouse(spark, "warehouse", root)
    earlier = [d for d in src.landing_days("shopper") if d < day]
    pipeline.backfill(src, wh, earlier)
    return pipeline.daily_load(src, wh, day)


def rebuild_sales_fact(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the whole fact from all orders with the versions open after the last day.

    Written partitioned by ``date_key`` and read back.
    """
    src = Sources(spark, source_dir)
    star = StarHistory(src)
    star.prepare(("customer", "employee", "branch", "product", "promotion"))
    last = star.days[-1]
    current = {d: star.dimension(d).where(F.col("current_flag") == 1) for d in pipeline.TYPE2}
    promo = star.promotion_states().where(F.col("load_date") == F.lit(last))
    fact = build_fact(src.table("sale_order"), src.table("order_detail"),
                      current["customer"], current["employee"], current["branch"],
                      current["product"], promo)
    path = work_dir(spark, "fct_sale_rebuild")
    # Contiguous date ranges per task keep the file count near tasks + dates; the
    # extra keys let a very busy date spread over several tasks.
    fact.repartitionByRange("date_key", "product_sk", "customer_sk") \
        .write.mode("overwrite").partitionBy("date_key").parquet(path)
    return spark.read.schema(STAR_SCHEMAS["fct_sale"]).parquet(path).select(
        STAR_SCHEMAS["fct_sale"].fieldNames())


def ingest_master_snapshots(spark: SparkSession, source_dir: str, day=None,
                            root: str | None = None) -> DataFrame:
    """Land one day's master tables (default: the last landing day); rows landed per table."""
    src = Sources(spark, source_dir)
    day = _day_or_last(src, day)
    wh = _warehouse(spark, "raw", root)
    counts = pipeline.ingest_master_snapshots(src, wh, day)
    return spark.createDataFrame(sorted(counts.items()), "table_name string, row_count bigint")


def ingest_daily_order_slice(spark: SparkSession, source_dir: str, day=None,
                             root: str | None = None) -> DataFrame:
    """Land the order headers dated exactly ``day`` (default: the last landing day)."""
    src = Sources(spark, source_dir)
    wh = _warehouse(spark, "raw", root)
    return pipeline.ingest_daily_order_slice(src, wh, _day_or_last(src, day))


def ingest_daily_line_slice(spark: SparkSession, source_dir: str, day=None,
                            root: str | None = None) -> DataFrame:
    """Land the order lines of the orders dated ``day`` (default: the last landing day)."""
    src = Sources(spark, source_dir)
    wh = _warehouse(spark, "raw", root)
    pipeline.ingest_daily_order_slice(src, wh, _day_or_last(src, day))
    return pipeline.ingest_daily_line_slice(src, wh)


__all__ = [
    "build_dim_customer", "build_dim_employee", "build_dim_branch", "build_dim_product",
    "build_dim_promotion", "build_dim_promotion_keep", "dimension_history", "promotion_states",
    "StarHistory", "warehouse_backfill", "backfill_range", "daily_load", "rebuild_sales_fact",
    "ingest_master_snapshots", "ingest_daily_order_slice", "ingest_daily_line_slice",
    "create_warehouse_tables", "catalog_listing",
]


def create_warehouse_tables(spark: SparkSession, source_dir: str,
                            root: str | None = None) -> DataFrame:
    """Create the raw and star databases over a warehouse folder; list the tables made.

    The calendar is written for the range of order dates in the sources.  Without
    a warehouse root, the databases are of the run's own and are gone afterwards.
    """
    from starmart.plans.calendar import dim_date

    wh = _warehouse(spark, "warehouse", root)
    replace_table(dim_date(spark, source_dir), wh.star_path("dim_date"))
    return _listed(wh, root)


def catalog_listing(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Databases and tables of the raw and warehouse layers after all landing days were loaded."""
    wh = _warehouse(spark, "warehouse", root)
    pipeline.backfill(Sources(spark, source_dir), wh)
    return _listed(wh, root)


def _listed(wh: Warehouse, root: str | None) -> DataFrame:
    if root is not None:
        return catalog.catalog_listing(wh.spark, sorted({db for db, _ in catalog.create_warehouse_tables(wh)}))
    with catalog.own_databases(wh) as databases:
        return catalog.catalog_listing(wh.spark, list(databases))
