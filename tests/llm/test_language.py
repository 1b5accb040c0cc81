import math
import re
from collections import Counter

from starmart.llm.language import cuts, document_languages, forward, identify, learn_pieces, vocabulary
from starmart.llm.tokens import vocabulary_path
from tests.conftest import data_dir


def plain_sum(word, pieces, p):
    """All segmentations, one by one."""
    if not word:
        return 1.0
    out = p[pieces.get(word[0], 0)] * plain_sum(word[1:], pieces, p)
    return out + sum(p[pieces[word[:n]]] * plain_sum(word[n:], pieces, p) for n in range(2, len(word) + 1) if word[:n] in pieces)


def test_forward_sums_all_segmentations():
    pieces = {"▁": 1, "a": 2, "ab": 3, "▁ab": 4, "b": 5, "ba": 6, "aba": 7}
    p = [0.01, 0.2, 0.1, 0.15, 0.05, 0.2, 0.09, 0.2]
    for word in ("▁ababab", "▁xab", "▁", "▁abaab"):
        assert math.isclose(forward(cuts(word, pieces), len(word), p)[-1], plain_sum(word, pieces, p))


def test_scores_equal_summing_every_segmentation(spark):
    # Made up for the test: two tiny languages with shared words.
    known = {"en": "the cat and the other dog sat there", "fr": "le chat et le chien sont sur le tapis"}
    texts = ["the chat", "le dog", "sur there", "Cat, cat!", "tapis"]
    path = vocabulary_path("piece_bpe_32k.model")
    pieces = vocabulary(path)
    models = {lang: learn_pieces(Counter(text.split()), pieces) for lang, text in known.items()}
    labelled = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(known.items())], "doc_id long, text string, lang string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in identify(docs, labelled, path).collect():
        words = re.findall(r"[a-z]+", texts[r.doc_id].lower())
        likely = {lang: math.prod(plain_sum("▁" + w, pieces, p) for w in words) / 2 for lang, p in models.items()}
        best = max(likely, key=likely.get)
        assert r.lang_pred == best and math.isclose(r.score, likely[best] / sum(likely.values()), rel_tol=1e-6)


def test_held_out_documents_get_their_language(spark):
    folder = data_dir("sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    rows = document_languages(spark, folder).collect()
    held = [r for r in rows if r.held_out]
    assert len(rows) == len(truth) and len(held) > 150
    assert sum(truth[r.doc_id] == r.lang_pred for r in held) >= 0.98 * len(held)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark):
    # Made up for the test: two tiny languages, then null, empty, letterless and very long texts.
    known = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr"), (3, None, "de"), (4, "x", None)],
                                  "doc_id long, text string, lang string")
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, "12 !", 1), (4, "the dog", 1), (5, "le chat" + "chat" * 20_000, 1), (6, "語", 1)],
                                 "doc_id long, text string, lang int")
    path = vocabulary_path("piece_bpe_32k.model")
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify(docs, known, path).collect()}
    assert [got[i] for i in (1, 2, 3)] == [("und", 0.0)] * 3
    assert (got[4][0], got[5][0]) == ("en", "fr") and got[6][0] in ("en", "fr")
    assert {r.lang_pred for r in identify(docs, known.limit(0), path).collect()} == {"und"}
    assert identify(docs.limit(0), known, path).collect() == []
