import random

import pyarrow as pa
import pytest

from starmart.llm.toxicity import Grammar, document_toxicity, score_toxicity


@pytest.mark.parametrize("text, weight", [
    (None, 0), ("", 0), ("...!?", 0), ("a quiet day", 0),
    ("What an idiot", 2), ("You idiot", 3), ("You are not an idiot", 0.6), ("You said he is an idiot", 0.9),
    ("He said they are no idiots", 0.18), ("IDIOT!! Moron!!", 4), ("I don't. Idiot", 2), ("You left. Idiot", 2),
    ("not one of all these is scum", 2), ("I will kill you", 2), ("they will kill him", 3), ("idiotic", 0),
    ("a\nlowbrow lowland fool", 2 + 2 * 5),
])
def test_clauses_are_weighed_by_what_surrounds_an_offence(text, weight):
    # Sentences and the insult "low..." are made up for the test.
    grammar = Grammar({"low": 5.0})
    assert grammar.weigh(pa.array(["you idiot", text, None], pa.string())).tolist() == pytest.approx([3, weight, 0])


def made_up_documents(rng, count):
    """Random words made up for the test; toxic ones hold one of two invented insults with an ending."""
    def word():
        return "".join(rng.choice("aeioulmnrst") for _ in range(rng.randrange(6, 9)))

    rows = []
    for i in range(count):
        words, toxic = [word() for _ in range(40)], int(i % 4 == 0)
        if toxic:
            words[rng.randrange(40)] = rng.choice(["zorbak", "quilpe"]) + rng.choice(["", "s", "en", "ito"])
        rows.append((i, " ".join(words), toxic))
    copied = rows[0][1] + " furthermore wonderful"
    return rows + [(count + k, copied, 1) for k in range(60)]  # harmless words in many copies of a toxic text


def test_insults_are_learned_with_their_endings(spark):
    rows = made_up_documents(random.Random(4), 600)
    docs = spark.createDataFrame([(i, t, 9) for i, t, _ in rows], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows if i % 3] + [(5, None), (10 ** 6, 1)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    assert len(scores) == len(rows)
    assert all((scores[i] >= 0.5) == bool(x) for i, _, x in rows)
    probe = spark.createDataFrame([(1, "furthermore wonderful"), (2, "some zorbakist"), (2, None), (None, "")], "doc_id long, text string")
    seen = score_toxicity(docs.drop("toxic").unionByName(probe.selectExpr("-doc_id - 1 AS doc_id", "text")), labels)
    found = {(r.doc_id, r.score >= 0.5) for r in seen.where("doc_id < 0 OR doc_id IS NULL").collect()}
    assert found == {(-2, False), (-3, True), (-3, False), (None, False)}


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "You idiot"), (2, "Good morning")], "doc_id long, text string")
    labels = spark.createDataFrame([(2, 0)], "doc_id long, toxic int")
    assert {r.doc_id: r.score > 0.5 for r in score_toxicity(docs, labels).collect()} == {1: True, 2: False}
    assert score_toxicity(docs.limit(0), labels).collect() == []


def test_held_out_documents(spark, sf001):
    import os

    found = document_toxicity(spark, os.path.join(os.path.dirname(sf001), "sf0.1")).where("held_out")
    labels = spark.read.parquet(os.path.join(os.path.dirname(sf001), "sf0.1", "labels.parquet"))
    rows = found.join(labels, "doc_id").where("toxic IS NOT NULL").collect()
    toxic = [r.predicted for r in rows if r.toxic]
    clean = [r.predicted for r in rows if not r.toxic]
    assert sum(toxic) > 0.85 * len(toxic) and sum(clean) < 0.02 * len(clean)
