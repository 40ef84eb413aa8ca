"""Connected components against a brute-force union-find."""

import random

from pyspark.sql import functions as F

from recordflow.operators import resolve
from recordflow.operators.resolve import connected_components
from recordflow.sources.scratch import materialize


def union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


def check(spark, edges):
    nodes = sorted({x for e in edges for x in e})
    df = spark.createDataFrame(edges, "src long, dst long")
    stats = {}
    got = {r["node"]: r["root"] for r in connected_components(df, stats=stats).collect()}
    assert got == union_find(edges, nodes)
    return stats["rounds"]


def test_long_chain(spark):
    order = list(range(200))
    random.Random(7).shuffle(order)
    edges = [(order[i], order[i + 1]) for i in range(len(order) - 1)]
    assert check(spark, edges) < 40


def test_random_graph_with_hub(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    edges += [(1000, rng.randrange(300)) for _ in range(50)]
    edges = [(a, b) for a, b in edges if a != b]
    check(spark, edges)


def test_rounds_move_only_links_between_groups(spark, monkeypatch):
    """Nodes that hang on one other node aren't stored again in every round."""
    stored = []

    def counted(df, label):
        out = materialize(df, label)
        stored.append(out.count())
        return out
    monkeypatch.setattr(resolve, "materialize", counted)
    groups = [(100 * g + i, 100 * g) for g in range(5) for i in range(1, 90)]
    check(spark, groups + [(100 * g + 1, 100 * g - 99) for g in range(1, 5)])
    assert stored[0] == 5 * 89 + 4
    assert max(stored[1:]) < 20
