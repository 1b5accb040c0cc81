import random
import re

from starmart.llm import decontaminate
from starmart.llm.decontaminate import covered_words, overlaps


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_overlap(text, items):
    words, hit, ids = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        n = min(10, len(own))
        windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if own else set()
        for i in range(len(words) - n + 1 if n else 0):
            if tuple(words[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                ids.add(item_id)
    return len(words), len(hit), ids - {None}


def make_rows(rng, with_short):
    """Texts made up for the test: few distinct words, so that passages repeat by chance too."""
    def text(n):
        return "".join(rng.choice(["the", "Cat", "ÉTÉ", "x1", "of"]) + rng.choice([" ", ", ", "-", "\n", "\x00"]) for _ in range(n))

    items = [(i, text(rng.randrange(10, 40))) for i in range(12)] + [(3, text(15)), (None, text(12)), (90, None), (91, "")]
    if with_short:
        items += [(50, "cat cat of"), (51, "The"), (52, text(9))]
    docs = [None, "", "...", "cat", text(9), text(10), text(4000)]
    for _ in range(40):
        piece = words_of(rng.choice(items)[1])
        a = rng.randrange(max(1, len(piece)))
        docs.append(text(rng.randrange(30)) + " ".join(piece[a:a + rng.randrange(1, 30)]) + " " + text(rng.randrange(30)))
    return docs, items


def check(spark, docs, items):
    got = overlaps(spark.createDataFrame([(i, t, 5) for i, t in enumerate(docs)], "doc_id long, text string, hash int"),
                   spark.createDataFrame(items, "item_id long, text string"))
    rows = got.withColumn("n_hit", covered_words(got.spans)).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, set(r["items"])) for r in rows} == \
        {i: plain_overlap(t, items) for i, t in enumerate(docs)}


def test_every_window_is_found(spark):
    check(spark, *make_rows(random.Random(1), with_short=False))


def test_short_items_and_shuffled_join(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BROADCAST_FINGERPRINTS", 0)
    check(spark, *make_rows(random.Random(2), with_short=True))


def test_empty_tables(spark):
    docs, items = make_rows(random.Random(3), with_short=False)
    check(spark, docs[:8], [])
    check(spark, [], items)
