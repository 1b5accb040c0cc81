"""From raw documents to packed training sequences.

Five stages in a row; each reads all documents its predecessor kept and is
written as Parquet before the next begins, so a lost executor repeats at most
the stage it worked on.  A stage function takes (spark, docs, sf_dir) and
returns the documents that stay; the last returns pieces of token ids with
their place in a training sequence.

Every row counts as a document of its own, also if its doc_id is null or occurs
more than once; the result shows the doc_id as given.

    python corpus_pipeline.py SOURCE_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontaminate import overlaps
from starmart.llm.exact_dedup import exact_groups
from starmart.llm.packing import packed_pieces
from starmart.llm.quality import resample
from starmart.llm.simhash import near_duplicate_components
from starmart.llm.store import materialised
from starmart.llm.tokens import WORD_VOCABULARY, vocabulary_path
from starmart.operators.keys import number_rows

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Holds the given doc_id while a stage works with a number for each row.
GIVEN = "_given_doc_id"


def any_ids(stage: Stage) -> Stage:
    """The stage for documents with null or repeated ids: it gets each row under a number of its own.

    The numbers follow the order of the ids, nulls first.
    """
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
            return stage(spark, docs, sf_dir)
        rows = materialised(docs.withColumnRenamed("doc_id", GIVEN).withColumn("_row", F.monotonically_increasing_id()), "rows")
        numbered = number_rows(rows, [GIVEN, "_row"], "doc_id")[0].select(*docs.columns, GIVEN)
        out = stage(spark, numbered, sf_dir)
        if GIVEN not in out.columns:
            out = out.join(numbered.select("doc_id", GIVEN), "doc_id")
        return out.select(*(F.col(GIVEN).alias(c) if c == "doc_id" else c for c in out.columns if c != GIVEN))

    return run_stage


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select("doc_id"), "doc_id", "left_semi")


@any_ids
def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that resampling towards well-labelled texts rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    if GIVEN in docs.columns:  # a label counts for all rows with its doc_id
        labels = labels.select(F.col("doc_id").alias(GIVEN), "quality").distinct().join(docs.select("doc_id", GIVEN), GIVEN)
    return _only(docs, resample(docs, labels).where("kept"))


@any_ids
def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of equal texts."""
    return _only(docs, exact_groups(docs).where("kept"))


@any_ids
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return _only(docs, near_duplicate_components(docs).where("doc_id = component_id"))


@any_ids
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    return _only(docs, overlaps(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).where("size(spans) = 0"))


@any_ids
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the remaining documents, packed into sequences of 2048 tokens."""
    return packed_pieces(docs, vocabulary_path(WORD_VOCABULARY))


STAGES = [
    ("quality classifier", select_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialised(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
