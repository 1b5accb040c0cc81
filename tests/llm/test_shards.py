import random
import zlib

import pytest
import xxhash

from starmart.llm.shards import shard_documents, write_shards


def made_up_texts(rng):
    """Texts made up for the test: copies, null, empty and one long text."""
    copies = ["copy " * 5] * 30 + ["other copy"] * 25
    return [None, "", "é" * 900, *copies, *(f"{i} " + "x" * rng.randrange(900) for i in range(2000))]


def frame(spark, texts):
    return spark.createDataFrame([(i * 7 - 50, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, slot string")


@pytest.mark.parametrize("shards", [1, 8])
def test_shards_are_balanced_gapless_and_keep_copies(spark, shards):
    texts = made_up_texts(random.Random(6))
    rows = shard_documents(frame(spark, texts), shards).collect()
    by_id = {i * 7 - 50: t or "" for i, t in enumerate(texts)}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == \
        {i: (len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in by_id.items()}
    sizes, homes = [0] * shards, {}
    for s in range(shards):
        own = [r for r in rows if r.shard == s]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        sizes[s] = sum(r.size for r in own)
    for r in rows:
        homes.setdefault(by_id[r.doc_id], set()).add(r.shard)
    assert max(sizes) - min(sizes) <= 0.02 * sum(sizes) / shards + 2 * 1801
    assert all(len(h) == 1 for h in homes.values())


def plain_shards(texts, shards):
    """Documents in order of their text's hash, put one by one where their middle byte falls."""
    def key(text):
        return int.from_bytes(xxhash.xxh64(text.encode(), seed=42).digest(), "big", signed=True)

    rows = sorted((key(t or ""), i * 7 - 50, len((t or "").encode()) + 1) for i, t in enumerate(texts))
    total, stops = sum(r[2] for r in rows), []
    for r in rows:
        stops.append((stops[-1] if stops else 0) + r[2])
    cuts = []
    for k in range(1, shards):
        target = total * k / shards
        cut = next((n for n, r in enumerate(rows) if stops[n] - r[2] / 2 >= target), len(rows))
        if cut < len(rows):
            same = [n for n, r in enumerate(rows) if r[0] == rows[cut][0]]
            shift, end = min((abs(stops[same[0]] - rows[same[0]][2] - target), same[0]), (abs(stops[same[-1]] - target), same[-1] + 1))
            cut = end if shift <= 0.01 * total / shards else cut
        cuts.append(cut)
    homes = {r[1]: sum(n >= c for c in cuts) for n, r in enumerate(rows)}
    return {r[1]: (homes[r[1]], n - ([0] + cuts)[homes[r[1]]]) for n, r in enumerate(rows)}


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_equals_placing_documents_one_by_one(spark, shards):
    rng = random.Random(shards)
    texts = [*made_up_texts(rng)[:400], *(["many copies"] * rng.randrange(10, 300)), "", None]
    got = {r.doc_id: (r.shard, r.slot) for r in shard_documents(frame(spark, texts), shards).collect()}
    assert got == plain_shards(texts, shards)


def test_a_text_with_too_many_copies_is_split(spark):
    texts = ["one text"] * 900 + [f"t{i}" for i in range(900)]
    rows = shard_documents(frame(spark, texts)).collect()
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(8)]
    assert max(sizes) <= 1.03 * min(sizes)


def test_empty_table_and_files(spark, tmp_path):
    assert shard_documents(frame(spark, [])).collect() == []
    docs = frame(spark, [f"text {i}" for i in range(50)])
    write_shards(docs, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).select("text").distinct().count() == 50
