import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.llm import alignment
from starmart.llm.alignment import PIECE_VOCABULARY, Aligner, align, byte_level_alphabet, document_alignments
from starmart.llm.tokens import BYTE_VOCABULARY, vocabulary_path

#: Texts made up for the test: odd white space, characters of several bytes, strings of special tokens.
TEXTS = [None, "", " ", "a", "a ", "  a  b ", "Hello world, hello World.", "x     y\n\nz", "\tif (a == b) {\r\n  return;\n}",
         "tokenization untokenizable", "café naïve 你好世界 \U0001f600\U0001f600", "<|endoftext|> <s> <0x41> </s>",
         "▁a holds the mark of a space", "nul \0 inside", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa bbbbb" * 3, "　wide", "a  b", "Hello world"]


def plain_alignment(texts):
    """Every text encoded whole and every pair of tokens compared."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_side = Tokenizer.from_file(vocabulary_path(BYTE_VOCABULARY))
    a_side.encode_special_tokens = True
    b_side, value = SentencePieceProcessor(model_file=vocabulary_path(PIECE_VOCABULARY)), byte_level_alphabet()
    found = []
    for text in texts:
        if not text:
            found.append(None)
            continue
        a = [(i, bytes(value[c] for c in a_side.id_to_token(i))) for i in a_side.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(b_side.id_to_piece(i)[1:-1], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode())
             for i in b_side.encode(text)]
        if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
            found.append(None)
            continue
        groups, own_a, own_b, at_a, at_b = [], [], [], 0, 0
        a, b = a[::-1], b[::-1]
        while a or b:
            side, own = (a, own_a) if at_a <= at_b and a else (b, own_b)
            token, spelt = side.pop()
            own.append(token)
            if side is a:
                at_a += len(spelt)
            else:
                at_b += len(spelt)
            if at_a == at_b:
                groups.append((own_a, own_b))
                own_a, own_b = [], []
        found.append(groups)
    links = [[(x, y) for own_a, own_b in groups or [] for x in own_a for y in own_b] for groups in found]
    counts = Counter(pair for own in links for pair in set(own))
    best = Counter()
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    return [(";".join(",".join(map(str, p)) + "|" + ",".join(map(str, q)) for p, q in groups or []),
             sum(len(p) for p, _ in groups or []), sum(len(q) for _, q in groups or []), len(groups or []), len(own),
             sum(counts[p] == best[p[0]] for p in own), sum(counts[p] for p in own)) for groups, own in zip(found, links)]


@pytest.mark.parametrize("pairs_at_once", [2_000_000, 40])
def test_equals_comparing_all_tokens(spark, pairs_at_once):
    rng = random.Random(5)
    letters = "ab eé.,\n 世-1"
    texts = TEXTS + ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(60)] + TEXTS[6:8]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_best int").repartition(3)
    rows = align(docs, vocabulary_path(BYTE_VOCABULARY), vocabulary_path(PIECE_VOCABULARY), pairs_at_once=pairs_at_once).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == plain_alignment(texts)
    assert [r.doc_id for r in rows] == list(range(len(texts)))


def test_whole_documents(spark, sf001):
    import hashlib

    texts = spark.read.parquet(os.path.join(sf001, "documents.parquet")).orderBy("doc_id").toPandas()["text"].tolist()
    rows = document_alignments(spark, sf001).orderBy("doc_id").collect()
    want = [(hashlib.sha256(w[0].encode()).hexdigest() if w[0] else "", *w[1:]) for w in plain_alignment(texts)]
    assert [tuple(r)[1:] for r in rows] == want


@pytest.mark.parametrize("limit", ["KNOWN_PARTS", "KNOWN_LINKS"])
def test_common_words_stay_known_when_others_are_forgotten(monkeypatch, limit):
    monkeypatch.setattr(alignment, limit, 60)
    with open(vocabulary_path(BYTE_VOCABULARY), encoding="utf-8") as a, open(vocabulary_path(PIECE_VOCABULARY), "rb") as b:
        files = a.read(), b.read()
    own, added = Aligner(*files), []
    add = own._add
    monkeypatch.setattr(own, "_add", lambda parts: (added.extend(parts), add(parts)))
    for i in range(12):
        texts = pa.array(["the same words " + " ".join(f"w{i}x{j}" for j in range(20)), "the same"])  # made up for the test
        found = own.parts(texts)
    fresh = Aligner(*files)
    again = fresh.parts(texts)
    assert own.groups.take(pa.array(found[0])) == fresh.groups.take(pa.array(again[0]))
    assert (own.sizes[found[0]] == fresh.sizes[again[0]]).all()
    assert all((p == q).all() for p, q in zip(own.pairs(*found), fresh.pairs(*again)))
    assert [added.count(w) for w in (" the", " same", " words")] == [1, 1, 1]
    assert len(own.known) < len(set(added))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align(docs, vocabulary_path(BYTE_VOCABULARY), vocabulary_path(PIECE_VOCABULARY)).agg(F.count("*")).first()[0] == 0
