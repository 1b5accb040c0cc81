"""Reading the shop's source extracts.

Each source table is one Parquet dataset under a source folder, read with
its declared schema.  Daily snapshot tables carry a ``snapshotDate``; the
helpers here select one day's snapshot and list the landing days.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.schemas import SNAPSHOT_TABLES, SOURCE_SCHEMAS


#: Up to this many orders are sent to all tasks to find their lines; lines then stay where they are.
SENT_ORDERS = 500_000


def distinct_by(rows: DataFrame, key: str) -> DataFrame:
    """The distinct rows, all rows of a key in one partition.

    Joins, windows and sums on the key need no further shuffle.  No task looks
    for copies before the shuffle, where it would have to hold its rows.
    """
    return rows.repartition(key).distinct()


class Sources:
    """Lazy reader over a folder of source tables (``<folder>/<table>.parquet``)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        schema = SOURCE_SCHEMAS.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def snapshot(self, name: str, day: dt.date | None = None) -> DataFrame:
        """Distinct rows of a snapshot table, optionally of one ``snapshotDate``, dealt out by their key."""
        df = self.table(name)
        if day is not None:
            df = df.where(F.col("snapshotDate") == F.lit(day))
        return distinct_by(df, SNAPSHOT_TABLES[name])

    def lines_of(self, orders: DataFrame) -> DataFrame:
        """The lines of one day's orders, repeated rows included.

        The smallest and largest orderID bound the line scan first: the bound
        never changes the result, but it reaches the Parquet reader, which
        skips row groups whose orderID range cannot match, so a day's slice
        does not read every line ever written when lines are stored in roughly
        the order they were entered.
        """
        orders = orders.select("orderID")
        lo, hi, count = orders.agg(F.min("orderID"), F.max("orderID"), F.count("orderID")).collect()[0]
        if count <= SENT_ORDERS:
            orders = F.broadcast(orders)
        within = F.lit(False) if lo is None else F.col("orderID").between(lo, hi)
        return self.table("order_detail").where(within).join(orders, "orderID", "left_semi")

    def landing_days(self, name: str = "shopper") -> list[dt.date]:
        """Distinct snapshot dates of a snapshot table, ascending.

        The result has one entry per landing day, so it stays small whatever
        the table size; Spark reads only the ``snapshotDate`` column.
        """
        if name not in SNAPSHOT_TABLES:
            raise ValueError(f"{name} is not a snapshot table")
        rows = (
            self.table(name).select("snapshotDate").where(F.col("snapshotDate").isNotNull())
            .distinct().orderBy("snapshotDate").collect()
        )
        return [r[0] for r in rows]


class PatchedSources(Sources):
    """Other sources with some tables replaced by frames, such as a corrected delivery."""

    def __init__(self, src: Sources, tables: dict[str, DataFrame]):
        super().__init__(src.spark, src.folder)
        self._src = src
        self._tables = tables

    def table(self, name: str) -> DataFrame:
        return self._tables[name] if name in self._tables else self._src.table(name)


def parse_day(day) -> dt.date:
    """Accept a ``date`` or an ISO ``yyyy-mm-dd`` string; reject anything else."""
    if isinstance(day, dt.datetime):
        raise ValueError(f"expected a date, got a timestamp: {day!r}")
    if isinstance(day, dt.date):
        return day
    if isinstance(day, str):
        try:
            return dt.date.fromisoformat(day.strip())
        except ValueError as exc:
            raise ValueError(f"not a date: {day!r}") from exc
    raise ValueError(f"a day is required, got {day!r}")
