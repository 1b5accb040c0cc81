"""Near-duplicate documents by SimHash, found through Golay-code keys.

Each text gets a 64-bit fingerprint; texts whose fingerprints differ in at
most two bits are linked, and linked texts form components.

Candidates come from keys instead of comparisons.  The fingerprint is cut into
three segments.  Of two errors at least one segment is free, so one segment
agrees exactly and the next has at most two errors.  The 23-bit Golay code
assigns every word to the one codeword within three bits; the codewords of a
segment and of all its one-bit neighbours (one to six of them) are its keys,
and two segments at most two bits apart share one of these keys.  A key of
exact segment and codeword therefore finds every pair, and each found pair is
verified.

A key that very many fingerprints share would give very many pairs.  Its
fingerprints instead list the 65 words within one bit of theirs: fingerprints
are at most two bits apart exactly if they share such a word, so all that share
one are linked to the smallest of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.store import materialised
from starmart.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
#: Fingerprints of one key that are compared pair by pair; beyond, they are linked through shared words.
PAIRED_FINGERPRINTS = 64

LOWER_BYTES = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: First bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the binary Golay code of 23 bits.
GOLAY = 0b101011100011


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the XXH64 hashes of all word shingles, repeats included; no words: 0.

    A to Z are lower-cased and words are split at ASCII white space.  A text
    with fewer words than a shingle has one shingle of all its words.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER_BYTES).split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[: len(words) - size]]
    hashes = np.fromiter((xxh64_intdigest(joined[a:b - 1], 42) for a, b in zip(starts, ends[size - 1:])),
                         np.uint64, len(starts)).astype(">u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 50_000):
        ones += np.unpackbits(hashes[i:i + 50_000].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit number) of each document."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": pa.array(prints, pa.int64())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        work, "doc_id long, fingerprint long")


def _remainders() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits, and for each remainder the upper bits of its error."""
    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GOLAY << (bit - 11)
        return word

    upper = np.array([remainder(x << 11) for x in range(1 << 12)])
    errors = np.zeros(1 << 11, np.int64)
    for weight in (1, 2, 3):
        for bits in combinations(range(23), weight):
            error = sum(1 << b for b in bits)
            errors[remainder(error)] = error >> 11
    return upper, errors


def codeword_keys(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the codewords near each word: (index of the word, number of the codeword)."""
    upper, errors = _remainders()
    near = np.stack([words, *(words ^ (1 << b) for b in range(width))], axis=1)
    codes = np.sort((near >> 11) ^ errors[upper[near >> 11] ^ (near & 0x7FF)], axis=1)
    fresh = np.ones(codes.shape, bool)
    fresh[:, 1:] = codes[:, 1:] != codes[:, :-1]
    return np.nonzero(fresh)[0], codes[fresh]


def golay_keys(prints: DataFrame) -> DataFrame:
    """``key`` and ``fingerprint``: any two at most two bits apart share a key."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy(zero_copy_only=False)
            parts = [(values >> at) & ((1 << width) - 1) for at, width in SEGMENTS]
            for k in range(3):
                following = (k + 1) % 3
                rows, codes = codeword_keys(parts[following], SEGMENTS[following][1])
                keys = (k << 34) | (parts[k][rows] << 12) | codes
                yield pa.record_batch({"key": pa.array(keys), "fingerprint": pa.array(values[rows])})

    return prints.select("fingerprint").mapInArrow(work, "key long, fingerprint long")


def near_pairs(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most two bits apart."""
    keys = materialised(golay_keys(prints), "golay-keys")
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = materialised(keys.join(shared, "key"), "golay-members")
    few = members.where(F.col("n") <= PAIRED_FINGERPRINTS)
    pairs = few.select("key", F.col("fingerprint").alias("a")).join(
        few.select("key", F.col("fingerprint").alias("b")), "key"
    ).where((F.col("a") > F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE)
            ).select("a", "b").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.lit(-(1 << 63) if b == 63 else 1 << b).cast("long") for b in range(64)))
    words = members.where(F.col("n") > PAIRED_FINGERPRINTS).select("fingerprint").distinct().select(
        F.col("fingerprint").alias("a"), F.explode(flips).alias("flip")
    ).select("a", F.col("a").bitwiseXOR(F.col("flip")).alias("word"))
    hubs = words.groupBy("word").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return pairs.union(words.join(hubs, "word").where("a <> b").select("a", "b").distinct())


def near_duplicate_components(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest doc_id reachable over links.

    ``docs`` needs ``doc_id`` (no nulls, no value twice) and ``text``; other
    columns are ignored.  Texts without words, null ones included, have
    fingerprint 0 and are linked like any others.
    """
    prints = materialised(fingerprints(docs, shingle_words), "fingerprints")
    distinct = materialised(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-prints")
    parts = connected_components(near_pairs(distinct)).withColumnRenamed("node", "fingerprint")
    # The component of fingerprints carries its smallest document to all its members.
    named = distinct.join(parts, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    first = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = named.join(first, "component").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint as 16 hex digits and the component of near copies it is in."""
    found = near_duplicate_components(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
