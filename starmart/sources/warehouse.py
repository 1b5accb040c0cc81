"""Folder layout and writers of the raw layer and the star schema.

::

    <root>/raw/<table>.parquet                 landed copies, replaced whole each day
    <root>/star/<dim>/versions/effective_date=<d>  versions that began on day d (type 2)
    <root>/star/<dim>/closings/expiration_date=<d>  keys of the versions that ended on day d
    <root>/star/dim_promotion/load_date=<d>    type-1 table after loading day d
    <root>/star/fct_sale/date_key=<yyyyMMdd>   sales fact, one partition per day
    <root>/control/load_log                    what was loaded or undone, and when
    <root>/control/load_audit                  each load compared with its source

A type-2 dimension stores every version once and never rewrites it.  A day
writes only its changes: new versions, and the surrogate keys of those it
ended.  A version is open after day d if it began by then and has not ended, so
the table can be read as it stood after any loaded day.  Every write replaces
exactly the partition of the day being loaded, so rerunning a day gives the same
tables as running it once.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.columns import OPEN_END
from starmart.session import run_concurrently
from starmart.sources.schemas import STAR_SCHEMAS
from starmart.sources.tables import Sources

LOG_SCHEMA = T.StructType([
    T.StructField("load_day", T.DateType(), False),
    T.StructField("loaded_at", T.TimestampType(), True),
    T.StructField("highest_keys", T.MapType(T.StringType(), T.LongType()), True),
    T.StructField("orders_digest", T.StringType(), True),
    T.StructField("undone", T.BooleanType(), True),
])


#: Up to this many dates, each task may write a file for every one.
FEW_DATES = 31
#: Up to this many stored rows of a dimension are sent to all tasks to look up its keys; sales then stay where they are.
#: So many keys take 193 MB of each executor and of the driver.
SENT_VERSIONS = 1_200_000
#: Spark's folder name for rows whose partition column is null.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _with_field(schema: T.StructType, name: str, dtype: T.DataType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(name, dtype, True)])


def replace_table(df: DataFrame, path: str, row_group_bytes: int | None = None) -> None:
    """Create or replace a Parquet table at ``path`` with the frame's rows."""
    writer = df.write.mode("overwrite")
    if row_group_bytes:
        writer = writer.option("parquet.block.size", str(row_group_bytes))
    writer.parquet(path)


def replace_partition(df: DataFrame, table_path: str, column: str, value) -> None:
    """Replace one partition ``column=value`` of a partitioned Parquet table.

    The partition is written by its own path, so an empty frame clears it
    and no other partition is touched.
    """
    text = value.isoformat() if isinstance(value, dt.date) else str(value)
    df.drop(column).write.mode("overwrite").parquet(os.path.join(table_path, f"{column}={text}"))


def replace_partitions(df: DataFrame, table_path: str, column: str) -> None:
    """Replace a whole partitioned table; every partition value becomes a folder."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(column).parquet(table_path)


def dealt_by_date(fact: DataFrame, dates: int) -> DataFrame:
    """Fact rows as they are to be written into the partitions of so many dates.

    With few dates every task writes a file for each, as daily loads do, and the
    rows need no further shuffle.  With many, neighbouring dates share a task; the
    other keys let a busy date spread over several.
    """
    return fact if dates <= FEW_DATES else fact.repartitionByRange("date_key", "product_sk", "customer_sk")


class Warehouse:
    """The raw layer and star schema under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # --- paths -----------------------------------------------------------------
    @property
    def raw_folder(self) -> str:
        return os.path.join(self.root, "raw")

    def raw(self) -> Sources:
        """The landed raw copies, readable like the source folder."""
        return Sources(self.spark, self.raw_folder)

    def star_path(self, name: str, part: str | None = None) -> str:
        p = os.path.join(self.root, "star", name)
        return os.path.join(p, part) if part else p

    def control_path(self, name: str) -> str:
        return os.path.join(self.root, "control", name)

    def append(self, rows: DataFrame, name: str, schema: str) -> None:
        """Add rows to a control table, cast to its declared types; earlier rows stay."""
        declared = T.StructType.fromDDL(schema)
        rows.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields]) \
            .coalesce(1).write.mode("append").parquet(self.control_path(name))

    # --- empty tables -----------------------------------------------------------
    def read_or_empty(self, path: str, schema: T.StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except Exception as exc:  # a table that was never written reads as empty
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], schema)
            raise

    # --- load log -------------------------------------------------------------
    def _log(self, log: str = "load_log") -> DataFrame:
        """The newest entry of each day that is loaded and not undone."""
        rows = self.read_or_empty(self.control_path(log), LOG_SCHEMA)
        newest = rows.groupBy("load_day").agg(F.max_by(F.struct("highest_keys", "orders_digest", "undone"), "loaded_at").alias("e"))
        return newest.where(~F.coalesce("e.undone", F.lit(False))).select("load_day", "e.*")

    def loaded_days(self, log: str = "load_log") -> list[dt.date]:
        return sorted(r[0] for r in self._log(log).select("load_day").collect())

    def mark_loaded(self, day: dt.date, highest_keys: dict[str, int] | None = None,
                    orders_digest: str | None = None, log: str = "load_log") -> None:
        """Record ``day`` as fully loaded, with each dimension's highest surrogate key."""
        self.mark_all({day: (highest_keys or {}, orders_digest)}, log=log)

    def mark_all(self, days: dict[dt.date, tuple[dict[str, int], str | None]], undone: bool = False, log: str = "load_log") -> None:
        """Record several days at once, as loaded or as undone."""
        entries = [F.struct(
            F.lit(day).alias("load_day"), F.current_timestamp().alias("loaded_at"),
            F.map_from_arrays(F.array(*map(F.lit, keys)).cast("array<string>"), F.array(*map(F.lit, keys.values())).cast("array<bigint>")).alias("highest_keys"),
            F.lit(digest).cast("string").alias("orders_digest"), F.lit(undone).alias("undone")) for day, (keys, digest) in days.items()]
        rows = self.spark.range(1, numPartitions=1).select(F.explode(F.array(*entries)).alias("e")).select("e.*")
        rows.write.mode("append").parquet(self.control_path(log))

    def highest_keys_after(self, day: dt.date | None, log: str = "load_log") -> dict[str, int]:
        """Highest surrogate keys recorded when ``day`` was last loaded (empty if unknown)."""
        rows = [] if day is None else self._log(log).where(F.col("load_day") == F.lit(day)).select("highest_keys").collect()
        return dict(rows[0][0] or {}) if rows else {}

    def orders_digests(self) -> dict[dt.date, str]:
        """The digest of each loaded day's orders, as they were when loaded."""
        return {r.load_day: r.orders_digest for r in self._log().collect()}

    def last_loaded_before(self, day: dt.date) -> dt.date | None:
        earlier = [d for d in self.loaded_days() if d < day]
        return earlier[-1] if earlier else None

    # --- type-2 dimensions ----------------------------------------------------
    def _versions(self, name: str, load_day: dt.date) -> tuple[DataFrame, DataFrame]:
        """Versions that began and keys that ended by ``load_day``."""
        schema = STAR_SCHEMAS[name]
        begun = self.read_or_empty(self.star_path(name, "versions"), T.StructType(
            [f for f in schema.fields if f.name not in ("expiration_date", "current_flag")]))
        ended = self.read_or_empty(self.star_path(name, "closings"), T.StructType(
            [schema.fields[0], schema["expiration_date"]]))
        return (begun.where(F.col("effective_date") <= F.lit(load_day)),
                ended.where(F.col("expiration_date") <= F.lit(load_day)))

    def dim_open(self, name: str, load_day: dt.date | None) -> DataFrame:
        """The versions of a type-2 dimension that were open after ``load_day``."""
        schema = STAR_SCHEMAS[name]
        if load_day is None:
            return self.spark.createDataFrame([], schema)
        begun, ended = self._versions(name, load_day)
        return begun.join(ended, schema.fieldNames()[0], "left_anti").withColumns({
            "expiration_date": F.lit(OPEN_END).cast("date"), "current_flag": F.lit(1)}).select(schema.fieldNames())

    def dimension(self, name: str, load_day: dt.date | None) -> DataFrame:
        """Every version of a type-2 dimension as it stood after ``load_day``."""
        schema = STAR_SCHEMAS[name]
        if load_day is None:
            return self.spark.createDataFrame([], schema)
        begun, ended = self._versions(name, load_day)
        return begun.join(ended, schema.fieldNames()[0], "left").withColumns({
            "current_flag": F.col("expiration_date").isNull().cast("int"),
            "expiration_date": F.coalesce("expiration_date", F.lit(OPEN_END).cast("date"))}).select(schema.fieldNames())

    def write_dim_day(self, name: str, day: dt.date, new_versions: DataFrame, ended: DataFrame) -> None:
        """Write what a day changed: the versions that it began, and the keys of those that it ended."""
        cols = STAR_SCHEMAS[name].fieldNames()
        run_concurrently(lambda part: replace_partition(part[0], self.star_path(name, part[1]), part[2], day), [
            (ended.select(cols[0]), "closings", "expiration_date"), (new_versions.select(cols[:-3]), "versions", "effective_date")])

    def write_dim_history(self, name: str, history: DataFrame) -> None:
        """Write all versions of a dimension at once, into the partitions that daily loads would have written."""
        cols = STAR_SCHEMAS[name].fieldNames()
        ended = history.where("current_flag = 0").select(cols[0], "expiration_date")
        run_concurrently(lambda part: replace_partitions(part[0], self.star_path(name, part[1]), part[2]), [
            (history.select(cols[:-2]), "versions", "effective_date"), (ended, "closings", "expiration_date")])

    def rewrite_versions(self, name: str, versions: DataFrame) -> None:
        """Replace the stored versions of all days that occur in ``versions``, which may come from this table."""
        staged = versions.select(STAR_SCHEMAS[name].fieldNames()[:-2]).checkpoint(eager=True)
        staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("effective_date").parquet(self.star_path(name, "versions"))

    # --- type-1 dimension -----------------------------------------------------
    def type1_states(self, name: str) -> DataFrame:
        """A type-1 dimension after each load, with its ``load_date``."""
        return self.read_or_empty(self.star_path(name), _with_field(STAR_SCHEMAS[name], "load_date", T.DateType()))

    def dim_type1(self, name: str, load_day: dt.date | None) -> DataFrame:
        schema = STAR_SCHEMAS[name]
        if load_day is None:
            return self.spark.createDataFrame([], schema)
        return self.type1_states(name).where(F.col("load_date") == F.lit(load_day)).select(schema.fieldNames())

    def write_type1_day(self, name: str, day: dt.date, rows: DataFrame) -> None:
        cols = STAR_SCHEMAS[name].fieldNames()
        replace_partition(rows.select(cols).withColumn("load_date", F.lit(day)),
                          self.star_path(name), "load_date", day)

    def latest_loaded(self) -> dt.date | None:
        days = self.loaded_days()
        return days[-1] if days else None

    # --- lookups --------------------------------------------------------------
    def for_lookup(self, name: str, rows: DataFrame) -> DataFrame:
        """``rows`` of a dimension to be joined by key; those of a small dimension are sent to all tasks.

        Only the files' row counts are read to tell its size.
        """
        versions = "effective_date" in STAR_SCHEMAS[name].fieldNames()
        stored = self.read_or_empty(self.star_path(name, "versions" if versions else None), STAR_SCHEMAS[name])
        return F.broadcast(rows) if stored.count() <= SENT_VERSIONS else rows

    # --- fact -------------------------------------------------------------------
    def fact(self) -> DataFrame:
        return self.read_or_empty(self.star_path("fct_sale"), STAR_SCHEMAS["fct_sale"]).select(
            STAR_SCHEMAS["fct_sale"].fieldNames())

    def write_fact_day(self, day: dt.date, rows: DataFrame) -> None:
        self.write_fact_key(day.year * 10000 + day.month * 100 + day.day, rows)

    def write_fact_key(self, key: int | None, rows: DataFrame) -> None:
        """Replace the fact rows of one ``date_key``; None holds the rows without a date."""
        key = NO_VALUE if key is None else key
        replace_partition(rows.select(STAR_SCHEMAS["fct_sale"].fieldNames()),
                          self.star_path("fct_sale"), "date_key", key)


def write_new_version(df: DataFrame, table_path: str) -> int:
    """Replace a table's rows by writing them as its next version; returns the version.

    Versions are folders ``version=<n>`` under ``table_path``.  The frame may
    read the table's current version: the new rows go to a new folder, so
    nothing it reads is touched, and nothing is deleted.
    """
    spark = df.sparkSession
    current = latest_version(spark, table_path)
    version = (current or 0) + 1
    df.write.mode("errorifexists").parquet(os.path.join(table_path, f"version={version}"))
    return version


def latest_version(spark: SparkSession, table_path: str) -> int | None:
    """Highest version number written under ``table_path`` (None when there is none)."""
    try:
        versions = spark.read.parquet(table_path).select("version").distinct().collect()
    except Exception as exc:  # a table that was never written has no version
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) \
                or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    return max((int(r[0]) for r in versions), default=None)


def read_latest_version(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows of a versioned table's newest version."""
    version = latest_version(spark, table_path)
    if version is None:
        raise ValueError(f"no version written under {table_path}")
    return spark.read.parquet(os.path.join(table_path, f"version={version}"))
