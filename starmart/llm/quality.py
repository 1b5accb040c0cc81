"""Quality filtering by importance resampling of hashed n-grams.

Follows Xie et al., "Data Selection for Language Models via Importance
Resampling" (2023).  Words and word pairs are hashed into buckets; one model
counts them in texts labelled good (the target), one in all texts (the raw
corpus).  A document's log weight is the log ratio of its probability under the
two models.  Adding Gumbel noise to the log weights and taking the k largest
draws k documents without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.store import materialised
from starmart.llm.tokens import text_slices
from starmart.operators.keys import number_rows

BUCKETS = 1 << 16
#: Labelled documents that the target model and the number of kept documents are fitted on.
LABELLED_SAMPLE = 20_000
SEED = 17


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word and word pair, and the text each belongs to.

    Runs of punctuation are words too.  A word that repeats the one before it
    counts as the word "again", so that the models also learn repetition.
    """
    texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    words = pc.utf8_split_whitespace(pc.replace_substring_regex(texts, r"([^\pL\pN\s]+)", r" \1 "))
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy(zero_copy_only=False))
    coded = words.flatten().dictionary_encode()
    hashes = pd.util.hash_array(np.array(coded.dictionary.to_pylist(), object), categorize=False)
    if not len(owner):
        return np.zeros(0, np.int64), owner
    own = hashes[coded.indices.to_numpy()]
    filled = np.array(texts.to_pylist(), object) != ""  # an empty text splits into one empty word
    own, owner = own[filled[owner]], owner[filled[owner]]
    joined = owner[1:] == owner[:-1]
    again = np.concatenate([[False], (own[1:] == own[:-1]) & joined])
    own = np.where(again, np.uint64(1), own)
    pairs = (own[:-1] * np.uint64(0x9E3779B97F4A7C15) + own[1:])[joined]
    mixed = np.concatenate([own, pairs]) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (mixed >> np.uint64(48)).astype(np.int64) % BUCKETS, np.concatenate([owner, owner[1:][joined]])


def labelled_sample(labels: DataFrame, size: int = LABELLED_SAMPLE) -> DataFrame:
    """``doc_id`` and ``quality`` of at most ``size`` labelled documents, drawn evenly by a hash."""
    return labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)


def fit(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Log ratio of target to raw probability for each bucket, and the target's counts.

    ``docs`` has ``text`` and ``quality`` (1: target).  Each task sends its
    counts once; the driver gets one row per bucket.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
        for batch in text_slices(batches):
            found, owner = features(batch["text"])
            good = pc.fill_null(pc.equal(batch["quality"], 1), False).to_numpy(zero_copy_only=False)
            raw += np.bincount(found, minlength=BUCKETS)
            target += np.bincount(found[good[owner]], minlength=BUCKETS)
        used = np.flatnonzero(raw)
        yield pa.record_batch({"bucket": pa.array(used), "target": pa.array(target[used]), "raw": pa.array(raw[used])})

    sums = docs.select("text", "quality").mapInArrow(count, "bucket long, target double, raw double") \
        .groupBy("bucket").agg(F.sum("target").alias("target"), F.sum("raw").alias("raw")).collect()
    target, raw = np.ones(BUCKETS), np.ones(BUCKETS)  # one is added to every count
    for r in sums:
        target[r.bucket] += r.target
        raw[r.bucket] += r.raw
    if target.sum() == BUCKETS:  # no text is labelled good: nothing to prefer
        return np.zeros(BUCKETS), target
    return np.log(target / target.sum()) - np.log(raw / raw.sum()), target


def log_weights(docs: DataFrame, ratios: np.ndarray, target: np.ndarray) -> DataFrame:
    """``doc_id``, ``quality`` and the document's ``log_weight``.

    A text labelled good is weighed by the target model without its own counts,
    so it weighs no more than an equally good text without a label.
    """
    shared = docs.sparkSession.sparkContext.broadcast((ratios, target))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios, target = shared.value
        for batch in text_slices(batches):
            found, owner = features(batch["text"])
            sums = np.bincount(owner, ratios[found], minlength=len(batch))
            counted = pc.fill_null(pc.equal(batch["quality"], 1), False).to_numpy(zero_copy_only=False)[owner]
            own, times = np.unique(owner[counted] * BUCKETS + found[counted], return_counts=True)
            sums += np.bincount(own // BUCKETS, times * np.log1p(-times / target[own % BUCKETS]), minlength=len(batch))
            total = np.bincount(owner[counted], minlength=len(batch))
            sums -= total * np.log1p(-total / target.sum())
            yield pa.record_batch({"doc_id": batch["doc_id"], "quality": batch["quality"], "log_weight": pa.array(sums)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "quality").mapInArrow(
        weigh, "doc_id long, quality int, log_weight double")


def best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The log weight that parts good from poor labelled documents best, halfway between two of them."""
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(weights, kind="stable")
    weights, good = weights[order], good[order]
    poor_below = np.concatenate([[0], np.cumsum(~good)]) / (~good).sum()
    good_below = np.concatenate([[0], np.cumsum(good)]) / good.sum()
    at = int(np.argmax(poor_below - good_below))
    return -np.inf if at == 0 else float(np.mean(weights[at - 1:at + 1]))


def resample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``log_weight``, ``sample_key`` and ``kept`` for every document.

    ``docs`` has ``doc_id`` (no nulls, no value twice) and ``text``, ``labels``
    has ``doc_id`` and ``quality`` (1 good, 0 poor); other columns are ignored.
    As many documents are kept as weigh more than the value that best parts the
    labelled ones.  Without labels of both kinds all are kept.  Null and empty
    texts have log weight 0.
    """
    sample = F.broadcast(materialised(labelled_sample(labels), "quality-labels"))  # LABELLED_SAMPLE rows at most
    marked = docs.select("doc_id", "text").join(sample, "doc_id", "left")
    weighed = materialised(log_weights(marked, *fit(marked)), "log-weights")
    known = weighed.where("quality IS NOT NULL").select("log_weight", "quality").toPandas()
    cut = best_cut(known["log_weight"].to_numpy(), known["quality"].to_numpy() == 1)
    keep = weighed.where(F.col("log_weight") >= F.lit(float(cut))).count()
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(SEED), "doc_id"), 11) + 0.5) / float(1 << 53)
    keyed = weighed.select("doc_id", "log_weight",
                           (F.col("log_weight") - F.log(-F.log(uniform))).alias("sample_key"))
    placed, _ = number_rows(keyed, [F.col("sample_key").desc(), F.col("doc_id")], "place")
    return placed.select("doc_id", "log_weight", "sample_key", (F.col("place") <= keep).alias("kept"))


def quality_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents a resampling towards texts labelled good keeps."""
    return resample(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
