import random
import re

import numpy as np
import xxhash

from starmart.llm import simhash
from tests.test_components import plain_components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_texts(rng):
    """Texts made up for the test: a long one with small edits, short ones, odd ones."""
    base = [f"w{rng.randrange(900)}" for _ in range(400)]
    out = [None, "", "  \n", "One", "one two", "one  TWO\tthree", "É é x y z"]
    for _ in range(120):
        words = list(base)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "edit"
        out.append(" ".join(words))
    return out


def test_components_equal_all_pairs(spark):
    texts = near_texts(random.Random(1))
    docs = spark.createDataFrame([(i * 3, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, key int")
    prints = {i * 3: plain_fingerprint(t) for i, t in enumerate(texts)}
    ids = sorted(prints)
    links = [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    parts = plain_components(links)
    got = simhash.near_duplicate_components(docs).collect()
    assert {r.doc_id: r.fingerprint % 2 ** 64 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == {i: parts.get(i, i) for i in ids}


def test_words_two_bits_apart_share_a_codeword():
    rng = np.random.default_rng(5)
    words = rng.integers(0, 1 << 21, 3000)
    a, b = rng.integers(0, 21, (2, 3000))
    keys = [set(zip(*map(list, simhash.codeword_keys(w, 21)))) for w in (words, words ^ (1 << a) ^ np.where(a == b, 0, 1 << b))]
    assert {i for i, _ in keys[0] & keys[1]} == set(range(3000))
    assert max(np.bincount([i for i, _ in keys[0]])) == 6


def test_large_keys_lose_no_link(spark, monkeypatch):
    rng = random.Random(2)
    values = [rng.getrandbits(63)]
    for _ in range(400):
        values.append(values[rng.randrange(len(values))] ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)))
    values = sorted(set(values + [rng.getrandbits(63) for _ in range(200)]))
    want = plain_components([(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2])
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for limit in (3, 10_000):
        monkeypatch.setattr(simhash, "PAIRED_FINGERPRINTS", limit)
        got = simhash.connected_components(simhash.near_pairs(prints)).collect()
        assert {r.node: r.component for r in got} == want


def test_empty_table(spark):
    assert simhash.near_duplicate_components(spark.createDataFrame([], "doc_id long, text string")).collect() == []
