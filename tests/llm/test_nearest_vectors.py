"""Nearest vectors against comparing every query with every vector."""

import random

import pytest
from pyspark.sql import functions as F

from clinmorph.llm import nearest_vectors

SCHEMA = "vec_id long, vector array<double>, score string"


def _expected(rows, queries, k):
    out = set()
    for q, v in queries.items():
        found = sorted((-sum(int(a * b) for a, b in zip(v, x)), i) for i, x in rows if i != q)[:k]
        out |= {(q, n, i, -s) for n, (s, i) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("spread", [0, 3, 400])
def test_matches_brute_force(spark, spread, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "QUERY_BLOCK", 7)
    rnd = random.Random(spread)
    centres = [[rnd.randrange(-900, 900) for _ in range(6)] for _ in range(5)]
    rows = [(i, [float(c + rnd.randrange(-spread, spread + 1)) for c in rnd.choice(centres)]) for i in range(700)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(5)
    got = nearest_vectors.nearest(frame, F.col("vec_id") % 10 == 0, 4, pivots=6).collect()
    assert {tuple(r) for r in got} == _expected(rows, {i: v for i, v in rows if i % 10 == 0}, 4) and len(got) == 280


def test_odd_rows(spark):
    good = [(0, [1.0, 2.0]), (10, [3.0]), (3, [2.0, 2.0]), (3, [2.0, 2.0]), (4, []), (5, [-(2.0 ** 25), 2.0 ** 30])]
    bad = [(None, [1.0, 1.0]), (20, None), (6, [None, 1.0]), (7, [float("nan"), 1.0]), (8, [float("inf"), 1.0])]
    frame = spark.createDataFrame([(*r, "x") for r in good + bad + [good[0]]], SCHEMA)
    got = nearest_vectors.nearest(frame, F.col("vec_id") % 10 == 0, 9).collect()
    assert {tuple(r) for r in got if r.query_id == 0} == _expected(good, {0: [1.0, 2.0]}, 9)
    assert {r.query_id for r in got} == {0, 10}
    assert nearest_vectors.nearest(frame.limit(0), F.lit(True), 5).count() == 0
