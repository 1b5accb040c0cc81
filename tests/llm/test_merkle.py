import hashlib
import random

import pytest
from pyspark.sql import functions as F

from starmart.llm.merkle import document_proofs, folded, leaf, manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes, fan_out):
    """The top of a tree and each leaf's (left, right) digests, run by run."""
    proofs, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, above_owners = [], []
        for start in range(0, len(nodes), fan_out):
            run = nodes[start:start + fan_out]
            for k in range(len(run)):
                for leaf_number in owners[start + k]:
                    proofs[leaf_number].append(("".join(run[:k]), "".join(run[k + 1:])))
            above.append(h(*run))
            above_owners.append(sum(owners[start:start + fan_out], []))
        nodes, owners = above, above_owners
    return nodes[0], proofs


def encoded(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def made_up_rows(rng, count):
    """Rows made up for the test: null and equal ids, null and empty texts, one large group."""
    langs = ["en"] * 8 + [None, "", "de", "é", "z"]
    rows = [(rng.choice([None, i, i // 2]), rng.choice([None, "", "é", f"text {i}"]), rng.choice(langs), None, i % 5 or None, "mine")
            for i in range(count)]
    return rows + rows[:3]


@pytest.mark.parametrize("fan_out, block_rows, count", [(2, 4, 150), (2, 1024, 90), (3, 9, 100), (2, 2, 1)])
def test_manifest_equals_a_plain_tree(spark, fan_out, block_rows, count):
    rows = made_up_rows(random.Random(count), count)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    leaves = docs.withColumn("leaf", leaf(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text"))))
    got = manifest(leaves, "lang", "doc_id", fan_out, block_rows).withColumn("again", folded(F.col("leaf"), F.col("proof"))).collect()

    trees = {}
    for doc_id, text, lang, source, n_chars, _ in rows:
        trees.setdefault(lang, []).append((doc_id is not None, doc_id or 0, h(*map(encoded, (doc_id, source, lang, n_chars, text)))))
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    tops = {n: climb([t[2] for t in sorted(trees[n])], fan_out) for n in names}
    root, upper = climb([tops[n][0] for n in names], fan_out)
    want = sorted((t[2], tops[n][0], root, tops[n][1][i] + upper[k])
                  for k, n in enumerate(names) for i, t in enumerate(sorted(trees[n])))
    assert sorted((r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in got) == want
    assert all(r.again == root for r in got)
    assert "root" in got[0] and got[0].n_chars in (None, 1, 2, 3, 4)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA).withColumn("leaf", F.lit("x"))
    assert manifest(docs, "lang", "doc_id").collect() == []


def test_altered_documents_are_found(spark, sf001):
    rows = document_proofs(spark, sf001).collect()
    assert len({r.root for r in rows}) == 1
    import zlib
    assert all(r.verified == (zlib.crc32(str(r.doc_id).encode()) % 7 != 0) for r in rows)
