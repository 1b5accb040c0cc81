"""Cutting a corpus into contiguous shards of nearly equal bytes.

Documents are put in a fixed order, the bytes before each are summed up over the
whole corpus (from totals per partition), and the order is cut at equal targets.
Equal texts lie next to each other in this order, and a cut that falls among
them moves to their nearer end if that shifts at most a hundredth of a shard.
So copies share a shard unless they are too many for that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.store import materialised
from starmart.operators.ordering import global_running_sum

SHARDS = 8
#: How far a cut may move to keep equal texts together, as a part of a shard's bytes.
CUT_SHIFT = 0.01


def shard_rows(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the shard, from 0).

    ``rows`` has ``doc_id`` (no nulls, no value twice), ``size`` (bytes, at least
    1) and ``group``, equal for rows to keep together; other columns stay.
    """
    placed = global_running_sum(rows, ["group", "doc_id"], "size", "_place", "_bytes")
    # A row lies in the shard that holds its middle byte.
    placed = placed.withColumn("_middle", F.col("_bytes") - F.col("size") / 2)
    total = rows.agg(F.sum("size")).first()[0]
    if total is None:
        return rows.withColumn("shard", F.lit(0)).withColumn("slot", F.lit(0).cast("long"))
    targets = [total * k / shards for k in range(1, shards)]
    found = placed.agg(F.max("_place"), *(
        F.min(F.when(F.col("_middle") >= t, F.struct("_place", "group"))) for t in targets)).first()
    last, firsts = found[0], found[1:]
    groups = {r["group"]: r for r in placed.where(F.col("group").isin([f["group"] for f in firsts if f])).groupBy("group").agg(
        F.min("_place").alias("first"), F.max("_place").alias("last"),
        F.min(F.col("_bytes") - F.col("size")).alias("start"), F.max("_bytes").alias("stop")).collect()}
    cuts = []
    for target, first in zip(targets, firsts):
        if first is None:
            cuts.append(last + 1)
            continue
        group, cut = groups[first["group"]], first["_place"]
        ends = [(abs(group["start"] - target), group["first"]), (abs(group["stop"] - target), group["last"] + 1)]
        shift, end = min(ends)
        cuts.append(end if shift <= CUT_SHIFT * total / shards else cut)
    starts = F.array(F.lit(1).cast("long"), *(F.lit(c).cast("long") for c in cuts))
    shard = sum((F.col("_place") >= c).cast("int") for c in cuts) if cuts else F.lit(0)
    return placed.withColumn("shard", shard).withColumn(
        "slot", F.col("_place") - F.get(starts, F.col("shard"))).drop("_place", "_bytes", "_middle")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes and an end mark), ``text_crc32``, ``shard`` and ``slot`` of each document.

    ``docs`` has ``doc_id`` and ``text``; null texts are empty; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group"))
    return shard_rows(materialised(rows, "shard-rows"), shards).drop("group")


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS) -> None:
    """Write the documents as Parquet under ``folder``, one sub-folder per shard, in slot order."""
    places = shard_documents(docs, shards).select("doc_id", "shard", "slot")
    docs.drop("shard", "slot").join(places, "doc_id").repartitionByRange("shard", "slot") \
        .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)


def byte_balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard and slot of every document when the corpus is cut into eight shards of equal bytes."""
    found = shard_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
