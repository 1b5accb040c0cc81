"""Exact deduplication with streaming state that never expires.

Texts are equal when they are identical after lower-casing A to Z.  Arriving
documents are filed as small entries (digest, document id, the file that holds
the text).  A Structured Streaming query groups the entries by digest; its
state lives on disk (RocksDB), never expires, and holds for each digest the
document that stays, where its text is, and the number of copies.  Partial
grouping before the shuffle keeps a text with millions of copies from
burdening one task.

Equal digests are only a hint: the full bytes of all copies are compared, and
texts that merely share a digest are parted again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.store import LOWER, materialised
from starmart.session import work_dir

STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Many small stores would otherwise reserve megabytes of disk each.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "4",
}


def normalised(text: Column) -> Column:
    """The text with A to Z in lower case; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), LOWER.upper(), LOWER)


def sha256_digest(text: Column) -> Column:
    return F.sha2(text, 256)


def group_entries(spark: SparkSession, entries: str, root: str) -> DataFrame:
    """Run the stream over all entry files that are new since the last run.

    Returns the newest state of each digest: ``digest``, ``keep_id``,
    ``locator`` (file of the text that stays) and ``group_size``.  ``root``
    holds the stream's state; a later call with the same folders goes on from
    there, also after a failure.
    """
    changed = f"{root}/groups"
    schema = "digest string, doc_id long, locator string"
    grouped = (
        spark.readStream.schema(schema).parquet(entries)
        .groupBy("digest")
        .agg(F.max(F.struct("doc_id", "locator")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
        .select("digest", F.col("keep.doc_id").alias("keep_id"), F.col("keep.locator").alias("locator"),
                "group_size")
    )

    def keep_changes(batch: DataFrame, batch_id: int) -> None:
        # A repeated batch overwrites its own folder, so nothing counts twice.
        batch.write.mode("overwrite").parquet(f"{changed}/batch={batch_id}")

    before = {k: spark.conf.get(k, None) for k in STATE_CONF}
    for k, v in STATE_CONF.items():
        spark.conf.set(k, v)
    try:
        query = (grouped.writeStream.outputMode("update").foreachBatch(keep_changes)
                 .option("checkpointLocation", f"{root}/state").trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    states = spark.read.schema(
        "digest string, keep_id long, locator string, group_size long, batch long").parquet(changed)
    # Counts only grow, so the newest state of a digest is the one with the highest batch.
    return states.groupBy("digest").agg(
        F.max(F.struct("batch", "keep_id", "locator", "group_size")).alias("s")
    ).select("digest", "s.keep_id", "s.locator", "s.group_size")


def exact_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256_digest) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``.

    ``docs`` needs ``doc_id`` (no nulls, no value twice) and ``text``; other
    columns are ignored.  Of equal texts the row with the largest doc_id stays.
    Null texts equal empty ones.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    root = work_dir(spark, "exact-dedup")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), normalised(F.col("text")).alias("text"))
    texts.select(digest(F.col("text")).alias("digest"), "doc_id",
                 F.input_file_name().alias("locator")).write.parquet(f"{root}/entries")
    entries = spark.read.schema("digest string, doc_id long, locator string").parquet(f"{root}/entries")
    if entries.isEmpty():
        return entries.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                              F.lit(True).alias("kept"), "digest")
    groups = materialised(group_entries(spark, f"{root}/entries", root), "exact-groups")
    members = entries.join(groups.drop("locator"), "digest")

    # Full bytes decide: the copies of a digest are equal if their least and greatest text are.
    copies = materialised(members.where("group_size > 1").select("doc_id", "digest"), "exact-copies")
    compared = copies.join(texts, "doc_id").groupBy("digest").agg(
        F.min("text").alias("least"), F.max("text").alias("greatest"))
    clashes = materialised(compared.where("least <> greatest").select("digest"), "exact-clashes")
    found = members.select("doc_id", "keep_id", "group_size", "digest")
    if not clashes.isEmpty():
        parted = copies.join(clashes, "digest").join(texts, "doc_id")
        by_text = parted.groupBy("digest", "text").agg(
            F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        found = found.join(clashes, "digest", "left_anti").unionByName(
            parted.join(by_text, ["digest", "text"]).select("doc_id", "keep_id", "group_size", "digest"))
    return found.select("doc_id", "keep_id", "group_size",
                        (F.col("doc_id") == F.col("keep_id")).alias("kept"), "digest")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which of the documents repeat another one's text, and which copy stays."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return exact_groups(docs).withColumnRenamed("digest", "text_sha256")
