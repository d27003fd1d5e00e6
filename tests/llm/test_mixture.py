"""Source mixing: quotas against seat-by-seat apportionment, targets against repeated sharing."""

import random
import re
from collections import defaultdict

import pytest

from clinmorph.llm.mixture import apportion, mix_sources

SCHEMA = "doc_id long, text string, source string, size string"


def _seat_by_seat(votes, seats):
    got = [0] * len(votes)
    for _ in range(seats):
        best = max(range(len(votes)), key=lambda i: (votes[i] / (2 * got[i] + 1), -i))
        got[best] += 1
    return got


def test_quotas_match_seat_by_seat(spark):
    rnd = random.Random(5)
    cases = {g: ([rnd.choice([0, 1, 7, rnd.randrange(1, 10 ** rnd.randrange(1, 6))]) for _ in range(rnd.randrange(1, 12))],
                 rnd.randrange(0, 300)) for g in range(40)}
    cases = {g: (v, n) for g, (v, n) in cases.items() if sum(v)}
    rows = [(g, i, float(v), float(n)) for g, (votes, n) in cases.items() for i, v in enumerate(votes)]
    df = spark.createDataFrame(rows, "g long, i long, votes double, seats double")
    got = defaultdict(dict)
    for r in apportion(df, "votes", "seats", "i", ("g",)).collect():
        got[r.g][r.i] = r.quota
    assert {g: [q[i] for i in range(len(q))] for g, q in got.items()} == {g: _seat_by_seat(*c) for g, c in cases.items()}


def _targets(sizes):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total, held = sum(sizes.values()), {}
    while True:
        free = {s: w for s, w in weight.items() if s not in held}
        left = total - sum(held.values())
        shares = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = {s: 3 * sizes[s] for s in free if shares[s] > 3 * sizes[s]}
        if not over:
            return shares | held
        held |= over


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(2)
    sources = ["a", "b", "Ä", None, "", "hot", "tiny"]
    rows = [(i, " ".join(["w"] * rnd.randrange(0, 900)), rnd.choice(sources[:5] + ["hot"] * 8), "x") for i in range(1500)]
    rows += [(2000, "one two\tthree four\n", "tiny", "x"), (2001, None, "tiny", "x"), (2002, "", None, "x"), (2003, " \x0b ", "void", "x")]
    return rows + [(2004, "word " * 30_000, "hot", None), (2005, "w w w", "a", None), (2005, "w w w", "a", None)]


def test_mix_meets_targets(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = mix_sources(docs, shards=8).collect()
    assert sorted((r.doc_id, r.size) for r in got) == sorted(
        (i, len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for i, t, *_ in rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size
    want = _targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    for s, t in want.items():
        assert abs(taken[s] - t) <= 64 * 2 + 0.01 * t
    again = mix_sources(docs.repartition(3), shards=8).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    only_empty = mix_sources(spark.createDataFrame([(1, None, None, None)], SCHEMA)).collect()
    assert [(r.size, r.target, r.taken) for r in only_empty] == [(0, 0.0, 0)]


def test_small_sources_meet_their_targets_with_default_settings(spark):
    sources = {"big": (20_000, 30), "limit50": (50, 10), "limit600": (600, 10), "limit2000": (2_000, 20), "small": (2_500, 10)}
    rows = [(f"{s}{i}", "w " * words, s, "x") for s, (n, words) in sources.items() for i in range(n)]
    got = mix_sources(spark.createDataFrame(rows, "doc_id string, text string, source string, size string")).groupBy("source").agg(
        {"taken": "sum", "target": "max"}).collect()
    for _, taken, target in sorted(got):
        assert abs(taken - target) <= max(64, 0.02 * target), (sorted(got))
    assert {s for s, taken, _ in got if taken == 3 * sources[s][0] * sources[s][1]} >= {"limit50", "limit600"}
