"""Connected components against a plain union-find."""

import random

from tally.operators.components import connected_components


def expected(edges):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {x: find(x) for x in root}


def run(spark, edges):
    df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len({n for n, _ in rows})
    return dict(rows)


def test_random_graph_with_odd_edges(spark):
    r = random.Random(5)
    edges = [(r.randrange(-60, 60), r.randrange(-60, 60)) for _ in range(70)] + [(None, 3), (4, None), (500, 500), (1, 2), (1, 2)]
    assert run(spark, edges) == expected(edges)


def test_long_chain_takes_few_rounds(spark):
    order = list(range(400))
    random.Random(1).shuffle(order)
    edges = list(zip(order, order[1:]))
    before = spark.sparkContext.statusTracker().getJobIdsForGroup(None)
    assert run(spark, edges) == dict.fromkeys(order, 0)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(None)) - len(before) < 200


def test_no_edges(spark):
    assert run(spark, []) == {}
