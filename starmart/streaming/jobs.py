"""Streaming jobs: order lines, order headers and customer snapshots as streams.

Each job reads a Parquet folder or file as a file stream with the declared
schema, keeps its progress in a checkpoint folder, and runs until every
available file is processed (``availableNow``).  Rerunning a job with the
same checkpoint continues where it stopped: nothing is lost or repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.ordering import global_running_max_before
from starmart.plans import pipeline
from starmart.plans.quality_checks import require_valid_snapshots
from starmart.session import work_dir
from starmart.sources.schemas import SOURCE_SCHEMAS
from starmart.sources.tables import Sources
from starmart.sources.warehouse import Warehouse, replace_table


def read_stream(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A file stream over a Parquet folder, or over one Parquet file.

    A batch takes all files that are there, so the whole cluster reads them.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if os.path.isfile(path):
        # A file stream watches folders or glob patterns; a one-file pattern
        # watches exactly that file.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- re-delivered order lines ----------------------------------------------------------------
def dedup_order_lines(spark: SparkSession, lines_path: str, out: str, checkpoint: str) -> DataFrame:
    """Append each orderDetailID once to ``out``; later copies are dropped by streaming state."""
    lines = read_stream(spark, lines_path, "order_detail").dropDuplicates(["orderDetailID"])
    q = (lines.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start(out))
    _run(q)
    return spark.read.schema(SOURCE_SCHEMAS["order_detail"]).parquet(out)


def stream_dedup_order_lines(spark: SparkSession, source_dir: str,
                             root: str | None = None) -> DataFrame:
    """Order lines read as a stream, one row per line in the output table."""
    root = root or work_dir(spark, "stream_dedup")
    return dedup_order_lines(spark, Sources(spark, source_dir).path("order_detail"),
                             os.path.join(root, "order_lines"), os.path.join(root, "_checkpoint"))


# --- totals that follow the stream ------------------------------------------------------------
def changed_groups(sums: DataFrame, keys: list[str], root: str) -> DataFrame:
    """Keep the streaming aggregate ``sums`` current in a stored table; return its newest rows.

    Each micro-batch writes only the groups that it changed, into its own folder,
    so a batch that runs again after a failure counts once.  A group's row is the
    one of its last batch.
    """
    spark, out = sums.sparkSession, os.path.join(root, "changed")

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, os.path.join(out, f"batch={batch_id}"))

    _run(sums.writeStream.outputMode("update").option("checkpointLocation", os.path.join(root, "_checkpoint"))
         .foreachBatch(publish).trigger(availableNow=True).start())
    stored = spark.read.schema(T.StructType([*sums.schema.fields, T.StructField("batch", T.LongType())])).parquet(out)
    values = [c for c in sums.columns if c not in keys]
    return stored.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_last")).select(*keys, "_last.*")


def order_totals(spark: SparkSession, lines_path: str, orders: DataFrame, root: str) -> DataFrame:
    """Lines, units and total of every order after all lines on the stream; copies of a line count once.

    An order without lines keeps its stored total.
    """
    lines = read_stream(spark, lines_path, "order_detail").dropDuplicates(["orderDetailID"])
    sums = lines.where("orderID IS NOT NULL").groupBy(F.col("orderID").alias("order_id")).agg(
        F.count(F.lit(1)).alias("order_lines"), F.sum("quantity").alias("units"), F.sum("subTotal").alias("total"))
    heads = orders.select(F.col("orderID").alias("order_id"), "totalAmount")
    found = heads.join(changed_groups(sums, ["order_id"], root), "order_id", "left")
    total = F.when(F.col("order_lines").isNull(), F.col("totalAmount")).otherwise(F.coalesce("total", F.lit(0)))
    return found.select("order_id", F.coalesce("order_lines", F.lit(0)).cast("long").alias("order_lines"),
                        F.coalesce("units", F.lit(0)).cast("long").alias("units"), total.cast("decimal(25,2)").alias("total_amount"))


def stream_order_totals(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Order totals kept current while the order lines arrive."""
    src = Sources(spark, source_dir)
    return order_totals(spark, src.path("order_detail"), src.table("sale_order"), root or work_dir(spark, "stream_order_totals"))


def branch_daily_revenue(spark: SparkSession, lines_path: str, orders: DataFrame, root: str) -> DataFrame:
    """Stream of lines joined to static order headers, summed per shop and order date.

    Copies of a line are dropped by streaming state first.
    """
    lines = read_stream(spark, lines_path, "order_detail").dropDuplicates(["orderDetailID"])
    heads = orders.select(F.col("orderID").alias("_o"), "branchID", "orderDate")
    joined = lines.join(heads, lines["orderID"] == heads["_o"], "inner")
    sums = joined.groupBy(F.col("branchID").alias("branch_id"), F.col("orderDate").alias("order_date")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("long").alias("units"),
        F.sum("subTotal").cast("decimal(30,2)").alias("revenue"))
    return changed_groups(sums, ["branch_id", "order_date"], root)


def stream_branch_daily_revenue(spark: SparkSession, source_dir: str,
                                root: str | None = None) -> DataFrame:
    """Running revenue per shop and order date from a stream of order lines."""
    src = Sources(spark, source_dir)
    root = root or work_dir(spark, "stream_branch_revenue")
    return branch_daily_revenue(spark, src.path("order_detail"), src.table("sale_order"), root)


# --- type-2 customers from snapshot batches ------------------------------------------------------
def customer_scd2_stream(spark: SparkSession, shopper_path: str, lookups: Sources, root: str,
                         checkpoint: str) -> DataFrame:
    """Merge each landing day arriving on the shopper stream into the customer dimension.

    Arriving rows are staged first.  Days are merged in ascending order from
    all their staged rows, so it doesn't matter how a day is cut into files or
    batches: when more rows of the newest merged day arrive, that day is merged
    again from the state before it.  Rows of earlier days are re-deliveries and
    change nothing.  The dimension is written after each day, and the merged
    days are recorded in the warehouse's load log, which a restart reads.
    """
    wh = Warehouse(spark, root)
    staged = os.path.join(root, "staged")
    for t in ("city", "country"):
        replace_table(lookups.table(t), wh.raw().path(t))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        loaded = wh.loaded_days()
        newest = loaded[-1] if loaded else None
        replace_table(batch.where(F.col("snapshotDate").isNotNull()),
                      os.path.join(staged, f"batch={batch_id}"))
        fresh = spark.read.schema(SOURCE_SCHEMAS["shopper"]).parquet(
            os.path.join(staged, f"batch={batch_id}"))
        if newest is not None:
            fresh = fresh.where(F.col("snapshotDate") >= F.lit(newest))
        days = [r[0] for r in fresh.select("snapshotDate").distinct()
                .orderBy("snapshotDate").collect()]
        if not days:
            return
        rows = spark.read.schema(SOURCE_SCHEMAS["shopper"]).parquet(staged) \
            .where(F.col("snapshotDate").between(days[0], days[-1]))
        require_valid_snapshots({"shopper": (rows, "customerID")})
        previous = wh.last_loaded_before(days[0])
        highest = wh.highest_keys_after(previous).get("dim_customer") if previous else 0
        for day in days:
            replace_table(rows.where(F.col("snapshotDate") == F.lit(day)),
                          wh.raw().path("shopper"))
            highest = pipeline.merge_dimension_day("customer", wh.raw(), wh, day, previous,
                                                   validate=False, max_sk=highest)
            wh.mark_loaded(day, {"dim_customer": highest})
            previous = day

    q = (read_stream(spark, shopper_path, "shopper").writeStream
         .option("checkpointLocation", checkpoint).foreachBatch(merge_batch)
         .trigger(availableNow=True).start())
    _run(q)
    loaded = wh.loaded_days()
    return wh.dimension("dim_customer", loaded[-1] if loaded else None)


def stream_customer_scd2(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The type-2 customer dimension maintained from a stream of daily snapshots."""
    src = Sources(spark, source_dir)
    root = root or work_dir(spark, "stream_customer_scd2")
    return customer_scd2_stream(spark, src.path("shopper"), src, root,
                                os.path.join(root, "_checkpoint"))


# --- late orders against a three-day watermark ---------------------------------------------------------
def late_order_counts(spark: SparkSession, orders_path: str, root: str, checkpoint: str,
                      delay_days: int = 3) -> DataFrame:
    """Accepted and late orders per order date, with late orders kept in a side table.

    An order is late when its date is more than ``delay_days`` before the
    greatest order date of all orders with a smaller orderID.  That maximum
    is carried from batch to batch in a one-row state table, and within a
    batch computed as a distributed running maximum in orderID order.  Orders
    arrive in ascending orderID; a batch with a smaller orderID than an earlier
    batch raises an error, because its orders can't be judged any more.  Every
    write of a batch replaces that batch's own partition, so a micro-batch
    that runs again after a failure leaves the same tables.
    """
    state_path = os.path.join(root, "watermark_state")
    counts_path = os.path.join(root, "batch_counts")
    late_path = os.path.join(root, "late_orders")

    def carried(batch_id: int):
        try:
            st = spark.read.schema("max_date date, max_id string, batch_id long").parquet(state_path) \
                .where(F.col("batch_id") < batch_id)
        except Exception as exc:  # no batch has finished yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None, None
            raise
        row = st.agg(F.max("max_date"), F.max("max_id")).first()
        return row[0], row[1]

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("orderDate").isNotNull()).select("orderID", "orderDate")
        before, last_id = carried(batch_id)
        first_id, newest_id = rows.agg(F.min("orderID"), F.max("orderID")).first()
        if last_id is not None and first_id is not None and first_id <= last_id:
            raise ValueError(f"order {first_id} arrived after order {last_id}")
        marked = global_running_max_before(rows, ["orderID"], "orderDate", "_wm_max", before)
        marked = marked.withColumn(
            "late", F.col("_wm_max").isNotNull()
            & (F.col("orderDate") < F.date_sub(F.col("_wm_max"), delay_days))).cache()
        marked.where("late").select("orderID", "orderDate").write.mode("overwrite") \
            .parquet(os.path.join(late_path, f"batch_id={batch_id}"))
        marked.groupBy("orderDate").agg(
            F.count(F.when(~F.col("late"), 1)).alias("accepted"),
            F.count(F.when(F.col("late"), 1)).alias("late"),
        ).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            os.path.join(counts_path, f"batch_id={batch_id}"))
        newest = marked.agg(F.max("orderDate")).collect()[0][0]
        if before is not None and (newest is None or newest < before):
            newest = before
        spark.createDataFrame([(newest, newest_id or last_id)], "max_date date, max_id string").write.mode("overwrite") \
            .parquet(os.path.join(state_path, f"batch_id={batch_id}"))
        marked.unpersist()

    q = (read_stream(spark, orders_path, "sale_order").writeStream
         .option("checkpointLocation", checkpoint).foreachBatch(process)
         .trigger(availableNow=True).start())
    _run(q)
    counts = spark.read.schema("orderDate date, accepted long, late long, batch_id long") \
        .parquet(counts_path)
    return counts.groupBy(F.col("orderDate").alias("order_date")).agg(
        F.sum("accepted").cast("long").alias("accepted"), F.sum("late").cast("long").alias("late"))


def stream_late_order_counts(spark: SparkSession, source_dir: str,
                             root: str | None = None) -> DataFrame:
    """Orders per order date from a header stream, split into accepted and late."""
    src = Sources(spark, source_dir)
    root = root or work_dir(spark, "stream_late_orders")
    return late_order_counts(spark, src.path("sale_order"), root, os.path.join(root, "_checkpoint"))


STREAM_DEDUP_ORDER_LINES_SQL = "SELECT DISTINCT * FROM order_detail"

STREAM_ORDER_TOTALS_SQL = """
WITH t AS (SELECT orderID, count(*) AS n, sum(quantity) AS units, sum(subTotal) AS total
           FROM (SELECT DISTINCT * FROM order_detail) GROUP BY orderID)
SELECT o.orderID AS order_id, coalesce(t.n, 0) AS order_lines, CAST(coalesce(t.units, 0) AS BIGINT) AS units,
       CAST(CASE WHEN t.orderID IS NULL THEN o.totalAmount ELSE coalesce(t.total, 0) END AS DECIMAL(25,2)) AS total_amount
FROM sale_order o LEFT JOIN t ON t.orderID = o.orderID
"""

STREAM_BRANCH_DAILY_REVENUE_SQL = """
SELECT o.branchID AS branch_id, o.orderDate AS order_date, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(l.quantity) AS BIGINT) AS units, CAST(sum(l.subTotal) AS DECIMAL(30,2)) AS revenue
FROM (SELECT DISTINCT * FROM order_detail) l JOIN sale_order o ON o.orderID = l.orderID
GROUP BY 1, 2
"""

STREAM_LATE_ORDER_COUNTS_SQL = """
WITH o AS (SELECT orderID, orderDate,
                  max(orderDate) OVER (ORDER BY orderID ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
           FROM sale_order WHERE orderDate IS NOT NULL)
SELECT orderDate AS order_date,
       CAST(count(*) FILTER (WHERE NOT (m IS NOT NULL AND orderDate < m - INTERVAL 3 DAY)) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE m IS NOT NULL AND orderDate < m - INTERVAL 3 DAY) AS BIGINT) AS late
FROM o GROUP BY 1
"""
