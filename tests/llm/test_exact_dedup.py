import hashlib

from pyspark.sql import functions as F

from starmart.llm.exact_dedup import exact_groups

# Texts made up for the test: case variants, accents, null and empty texts, a very long one.
TEXTS = ["Same Text", "same text", "SAME TEXT", "École", "école", None, "", "x" * 300_000, "X" * 300_000, "lone"]


def lower(t):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")


def expected():
    groups = {}
    for i, t in enumerate(TEXTS):
        groups.setdefault(lower(t), []).append(i)
    return {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}


def frame(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "en", -1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, digest string, keep_id int")


def test_groups_equal_a_plain_grouping(spark):
    rows = exact_groups(frame(spark)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == expected()
    assert all(r.digest == hashlib.sha256(lower(TEXTS[r.doc_id]).encode()).hexdigest() for r in rows)


def test_texts_that_only_share_a_digest_are_parted(spark):
    rows = exact_groups(frame(spark), digest=lambda t: F.substring(F.sha2(t, 256), 1, 0)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == expected()


def test_empty_table(spark):
    assert exact_groups(frame(spark, [])).collect() == []
