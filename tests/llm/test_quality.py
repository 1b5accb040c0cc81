import math
import random
import re
import struct
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from starmart.llm.quality import best_cut, resample
from tests.conftest import data_dir


def made_up_docs(rng, n):
    """Texts made up for the test: plain prose, shouted junk and one repeated word."""
    words = [f"{a}{b}" for a in "bcdfgh" for b in ("an", "el", "ir", "ot")]
    for i in range(n):
        own = [rng.choice(words) for _ in range(rng.randrange(20, 80))]
        poor = i % 4 == 0
        text = " ".join(own) if not poor else " ".join(w.upper() + "!!" for w in own) if i % 8 else " ".join([own[0]] * 60)
        yield i, text, int(not poor)


def test_poor_held_out_documents_go_and_good_ones_stay(spark):
    rows = list(made_up_docs(random.Random(4), 1200))
    docs = spark.createDataFrame([(i, t, 9) for i, t, _ in rows] + [(-1, None, 9), (-2, "", 9)], "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 3] + [(None, 1), (9999, 1)], "doc_id long, quality int")
    got = {r.doc_id: r for r in resample(docs, labels).collect()}
    assert {i for i, r in got.items() if r.kept} == {i for i, _, q in rows if q} | {-1, -2}
    assert got[-1].log_weight == got[-2].log_weight == 0


def plain_resampling(rows, labels):
    """Log weight and place in the sample, counted word by word; a good text is weighed without its own words."""
    def buckets(text):
        words = re.sub(r"([^a-z0-9\s]+)", r" \1 ", (text or "").lower()).split()
        own = [int(h) for h in pd.util.hash_array(np.array(words, object), categorize=False)] if words else []
        own = [1 if n and own[n - 1] == h else h for n, h in enumerate(own)]
        pairs = [(a * 0x9E3779B97F4A7C15 + b) % 2 ** 64 for a, b in zip(own, own[1:])]
        return [(h * 0xC2B2AE3D27D4EB4F) % 2 ** 64 >> 48 for h in own + pairs]

    found = {i: buckets(t) for i, t in rows}
    raw = Counter(b for own in found.values() for b in own)
    good = Counter(b for i, own in found.items() if labels.get(i) == 1 for b in own)
    size, weights = 1 << 16, {}
    for i, own in found.items():
        mine = Counter(own) if labels.get(i) == 1 else Counter()
        n_good, n_raw = sum(good.values()) - sum(mine.values()) + size, sum(raw.values()) + size
        weights[i] = sum(math.log((good[b] - mine[b] + 1) / n_good) - math.log((raw[b] + 1) / n_raw) for b in own)
    known = sorted((weights[i], q) for i, q in labels.items() if i in weights)
    middles = [(a[0] + b[0]) / 2 for a, b in zip(known, known[1:])]
    poor, fine = ([w for w, q in known if q == kind] for kind in (0, 1))
    cut = max(middles, key=lambda m: sum(w < m for w in poor) / len(poor) - sum(w < m for w in fine) / len(fine))
    first = xxhash.xxh64(struct.pack("<i", 17), seed=42).intdigest()
    draw = {i: ((xxhash.xxh64(struct.pack("<q", i), seed=first).intdigest() >> 11) + 0.5) / 2 ** 53 for i in weights}
    order = sorted(weights, key=lambda i: (math.log(-math.log(draw[i])) - weights[i], i))
    return weights, set(order[:sum(w >= cut for w in weights.values())])


def test_equals_counting_word_by_word(spark):
    rows = [(i, f"{t} end", q) for i, t, q in made_up_docs(random.Random(8), 160)]
    labels = {i: q for i, _, q in rows if i % 3}
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string").repartition(3)
    got = resample(docs, spark.createDataFrame(list(labels.items()), "doc_id long, quality int")).collect()
    weights, kept = plain_resampling([(i, t) for i, t, _ in rows], labels)
    assert {r.doc_id: r.log_weight for r in got} == pytest.approx(weights)
    assert {r.doc_id for r in got if r.kept} == kept


@pytest.mark.parametrize("part", [0, 1])
def test_good_documents_without_a_label_stay_like_labelled_ones(spark, part):
    docs, labels = (spark.read.parquet(f"{data_dir('sf0.01')}/{t}.parquet") for t in ("documents", "labels"))
    hidden = F.crc32(F.col("doc_id").cast("string")) % 2 == part
    rows = resample(docs, labels.where(~hidden)).join(labels, "doc_id").select("kept", "quality", hidden.alias("hidden")).collect()
    share = {(h, q): np.mean([r.kept for r in rows if (r.hidden, r.quality) == (h, q)]) for h in (True, False) for q in (0, 1)}
    assert share[True, 1] > 0.9 and abs(share[True, 1] - share[False, 1]) < 0.05
    assert share[True, 0] < 0.2


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "!!")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert all(r.kept for r in resample(docs, none).collect())
    assert resample(docs.limit(0), none).collect() == []


def test_cut_lies_between_the_kinds():
    assert best_cut(np.array([5.0, -9, 3, -7]), np.array([True, False, True, False])) == -2
    assert best_cut(np.array([5.0]), np.array([True])) == -np.inf
