"""Connected components against a union-find on the same edges."""

import random

from clinmorph.operators.graph import connected_components, star_edges


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    nodes = [f"Z{i:04d}" for i in range(300)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(220)]
    edges += [(nodes[i], nodes[i + 1]) for i in range(100, 160)]  # a long chain
    edges = [(a, b) for a, b in edges if a != b]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    want = _union_find(edges)
    assert got == {k: min(n for n in want if want[n] == v) for k, v in want.items()}


def test_star_edges_link_members_of_a_group(spark):
    rows = [("S1", "B"), ("S1", "A"), ("S1", "C"), ("S2", "C"), ("S2", "D"), ("S3", "E"), ("S3", None)]
    df = spark.createDataFrame(rows, "slip string, owner string")
    comps = {r.node: r.component for r in connected_components(star_edges(df, "slip", "owner")).collect()}
    assert comps == {"A": "A", "B": "A", "C": "A", "D": "A"}


def _components(spark, edges):
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "src long, dst long")).collect()}
    return got


def test_long_shuffled_chain_and_large_hub(spark):
    rnd = random.Random(11)
    order = list(range(10_000))
    rnd.shuffle(order)
    chain = list(zip(order, order[1:]))
    hub = [(20_000, 20_001 + i) for i in range(5_000)]
    edges = chain + hub
    rnd.shuffle(edges)
    got = _components(spark, edges)
    assert got == _union_find(edges)
    assert set(got.values()) == {0, 20_000}


def test_empty_null_and_self_links(spark):
    assert _components(spark, []) == {}
    assert _components(spark, [(1, None), (2, 2), (None, None)]) == {}
