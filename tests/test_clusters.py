import random

from heliomood.operators.clusters import connected_components


def _brute_force(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            ra, rb = root(a), root(b)
            parent[max(ra, rb)] = min(ra, rb)
    return {x: root(x) for x in parent}


def test_chain_star_and_random_links(spark):
    rnd = random.Random(3)
    chain = [(i, i + 1) for i in range(2000)]
    rnd.shuffle(chain)
    star = [(5000, 5000 + i) for i in range(1, 300)]
    loose = [(rnd.randrange(6000, 6400), rnd.randrange(6000, 6400)) for _ in range(220)]
    links = chain + star + loose + loose[:20] + [(7, None), (None, 8), (9000, 9000)]
    df = spark.createDataFrame(links, "a long, b long")
    rows = connected_components(df).collect()
    assert {r.node: r.component for r in rows} == _brute_force(links)
    assert len(rows) == len({r.node for r in rows})


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0
