import random

from starmart.operators.components import connected_components


def plain_components(links):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            lo, hi = sorted((find(a), find(b)))
            root[hi] = lo
    return {x: find(x) for x in root}


def test_components_equal_a_union_find(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(1000, 1040)]
    star = [(-5, i) for i in range(2000, 2100)]
    loose = [(rng.randrange(300), rng.randrange(300)) for _ in range(150)]
    links = chain + star + loose + [(7, 7), (None, 3), (4000, 4001), (4001, 4000)]
    got = connected_components(spark.createDataFrame(links, "x long, y long"), "x", "y").collect()
    assert {r.node: r.component for r in got} == plain_components(links)
    assert len(got) == len({r.node for r in got})


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
