from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_the_columns_and_pack_what_stays(spark):
    folder = data_dir("sf0.001")
    docs = given = spark.read.parquet(f"{folder}/documents.parquet")
    left = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == given.columns
        left.append(docs.count())
    assert left == sorted(left, reverse=True) and 0 < left[-1] < left[0]
    assert docs.where(F.col("text").contains("!! ")).count() == 0  # shouted junk
    assert docs.select(F.lower("text")).distinct().count() == left[-1]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == left[-1]
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0


def test_null_and_repeated_ids(spark):
    folder = data_dir("sf0.001")
    given = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    # Rows made up for the test: one without an id, one that occurs twice and two texts under one id.
    made = [(None, "a lone text"), (-5, "twice the same"), (-5, "twice the same"), (-6, "one of two"), (-6, "another story")]
    docs = spark.createDataFrame(made, given.schema)
    stages = dict(corpus_pipeline.STAGES)
    left = docs
    for name in ("quality classifier", "exact dedup", "near dedup", "decontamination"):
        left = stages[name](spark, left, folder).checkpoint()
        want = made if name == "quality classifier" else set(made)  # none of them is labelled
        assert sorted(map(tuple, left.collect()), key=str) == sorted(want, key=str)
    packed = stages["packing"](spark, docs, folder).collect()
    assert sorted((r.doc_id for r in packed), key=str) == sorted((i for i, _ in made), key=str)
    assert len({(r.sequence_id, r.offset) for r in packed}) == len(made)
