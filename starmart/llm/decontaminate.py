"""Finding benchmark passages in training documents by winnowing.

Texts become words, and every run of five words gets a hash.  In each window of
six such runs, which covers ten words, the smallest hash is kept as a
fingerprint.  Two texts that share ten consecutive words share that window's
fingerprint, so a join on fingerprints finds every shared passage of ten or
more words.  Each hit is then extended word by word, up to ten words in all:
only hits that reach ten words count.

Everything runs as Spark SQL expressions.  Words are compared by their 64-bit
hashes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.store import LOWER, materialised

#: Words of a window: shared passages at least this long are found.
SPAN = 10
#: Words of a hashed run, and runs in a window of SPAN words.
RUN = 5
WINDOW = SPAN - RUN + 1
#: Benchmark fingerprints (about 200 bytes each) that are sent to every executor; more are shuffled.
BROADCAST_FINGERPRINTS = 200_000

SEPARATORS = "".join(map(chr, [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
#: The low bits of a fingerprint hold its position, the high bits the hash.
POSITION_BITS = 31


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def word_hashes(text: Column) -> Column:
    """A hash for each word: a run of digits, letters or non-ASCII characters, A to Z lower-cased."""
    plain = F.translate(text, SEPARATORS + LOWER.upper(), " " * len(SEPARATORS) + LOWER)
    return F.transform(F.array_remove(F.split(plain, " "), ""), lambda w: F.xxhash64(w))


def run_hash(words: Column, start: Column, size: int) -> Column:
    return F.xxhash64(*(F.get(words, start + j) for j in range(size)))


def winnow(words: Column) -> Column:
    """Fingerprints of a word array: ``hash``, ``at`` and the ``near`` words, ``lead`` of them before it."""
    def packed(i: Column) -> Column:
        return F.shiftleft(F.shiftright(run_hash(words, i, RUN), POSITION_BITS), POSITION_BITS).bitwiseOR(i.cast("long"))

    runs = F.transform(F.sequence(F.lit(0), F.size(words) - RUN), packed)
    least = let(runs, lambda r: F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.size(r) - WINDOW), lambda s: F.least(*(F.get(r, s + j) for j in range(WINDOW))))))

    def print_at(packed_print: Column) -> Column:
        at = packed_print.bitwiseAND(F.lit((1 << POSITION_BITS) - 1)).cast("int")
        lead = F.least(at, F.lit(SPAN - RUN))
        return F.struct(F.shiftright(packed_print, POSITION_BITS).alias("hash"), at.alias("at"), lead.alias("lead"),
                        F.slice(words, at - lead + 1, lead + SPAN).alias("near"))

    return F.when(F.size(words) >= SPAN, F.transform(least, print_at))


def short_runs(words: Column, size: int) -> Column:
    """All runs of ``size`` words in the form of fingerprints."""
    return F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(0), F.size(words) - size),
        lambda i: F.struct(run_hash(words, i, size).alias("hash"), i.alias("at"), F.lit(-size).alias("lead"),
                           F.slice(words, i + 1, size).alias("near"))))


def _agreeing(pairs: list[Column]) -> Column:
    """How many of the comparisons hold before the first that doesn't."""
    out = F.lit(len(pairs))
    for n, same in reversed(list(enumerate(pairs))):
        out = F.when(F.coalesce(same, F.lit(False)), out).otherwise(n)
    return out


def overlaps(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Where documents repeat ten or more consecutive words of benchmark items.

    ``docs`` has ``doc_id`` (no nulls, no value twice) and ``text``, ``items``
    has ``item_id`` and ``text``; other columns are ignored.  An item of fewer
    than ten words counts where all its words occur in a row.  Null and empty
    texts have no words.  Rows of equal item_id count as one item; rows without
    item_id mark words but aren't listed.

    Returns for every document ``doc_id``, ``n_words``, ``spans`` (from, to:
    word positions, ``to`` exclusive, sorted, may overlap) and ``items``.
    """
    texts = items.select("item_id", word_hashes(F.col("text")).alias("words")).where(F.size("words") > 0)
    texts = materialised(texts.distinct(), "benchmark-words")
    short = sorted(r[0] for r in texts.where(F.size("words") < SPAN).select(F.size("words")).distinct().collect())

    prints = texts.select("item_id", F.explode(winnow(F.col("words"))).alias("b"))
    for size in short:
        prints = prints.union(texts.where(F.size("words") == size).select(
            "item_id", F.explode(short_runs(F.col("words"), size))))
    prints = materialised(prints.select("item_id", F.col("b.hash").alias("hash"), F.col("b.lead").alias("b_lead"),
                                        F.col("b.near").alias("b_near")).distinct(), "benchmark-prints")
    if prints.count() <= BROADCAST_FINGERPRINTS:
        prints = F.broadcast(prints)

    # One entry without words keeps documents without any fingerprint in the result.
    nothing = F.array(F.struct(F.xxhash64("doc_id").alias("hash"), F.lit(-1).alias("at"), F.lit(0).alias("lead"),
                               F.lit(None).cast("array<bigint>").alias("near")))

    def all_prints(words: Column) -> Column:
        found = [nothing, F.coalesce(winnow(words), F.slice(nothing, 1, 0))]
        found += [F.coalesce(short_runs(words, size), F.slice(nothing, 1, 0)) for size in short]
        return F.struct(F.size(words).alias("n_words"), F.concat(*found).alias("prints"))

    # No array is empty; the outer form keeps the optimiser from computing each one twice to test that.
    marked = docs.select("doc_id", let(word_hashes(F.coalesce("text", F.lit(""))), all_prints).alias("d")) \
        .select("doc_id", "d.n_words", F.explode_outer("d.prints").alias("p")) \
        .select("doc_id", "n_words", "p.*").join(prints, "hash", "left")

    def same(offset: int) -> Column:
        return F.get("near", F.col("lead") + offset) == F.get("b_near", F.col("b_lead") + offset)

    before = _agreeing([same(-j) for j in range(1, SPAN - RUN + 1)])
    after = _agreeing([same(j) for j in range(SPAN)])
    is_short = F.col("lead") < 0
    start = F.when(is_short, F.col("at")).otherwise(F.col("at") - before)
    stop = F.when(is_short, F.col("at") - F.col("lead")).otherwise(F.col("at") + after)
    hit = F.when(is_short, (F.col("lead") == F.col("b_lead")) & (F.col("near") == F.col("b_near"))) \
        .otherwise((F.col("b_lead") >= 0) & (after >= RUN) & (before + after >= SPAN))
    hits = marked.withColumn("hit", F.coalesce(hit & (F.col("at") >= 0), F.lit(False))) \
        .where((F.col("at") == -1) | F.col("hit"))
    return hits.groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.sort_array(F.collect_set(F.when(F.col("hit"), F.struct(start.alias("from"), stop.alias("to"))))).alias("spans"),
        F.collect_set(F.when(F.col("hit"), F.col("item_id"))).alias("items"))


def covered_words(spans: Column) -> Column:
    """Number of words in sorted spans, each counted once."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    return F.aggregate(
        spans, start,
        lambda a, s: F.struct((a["n"] + F.greatest(F.lit(0), s["to"] - F.greatest(a["end"], s["from"]))).alias("n"),
                              F.greatest(a["end"], s["to"]).alias("end")),
        lambda a: a["n"])


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and a digest of the items' ids."""
    found = overlaps(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    listed = F.concat_ws(",", F.sort_array(F.transform("items", lambda i: i.cast("string"))))
    n_hit = covered_words(F.col("spans"))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(listed, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
