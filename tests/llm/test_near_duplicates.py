"""Near duplicates against comparing all pairs of shingle sets. Edited copies are made up for the test."""

import random
import re

import numpy as np

from clinmorph.llm.near_duplicates import group_near_duplicates, signatures


def _expected(docs):
    sets = {}
    for i, text in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    parent = {i: i for i in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                parent[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in ids}


def _edited(rnd, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rnd.randrange(len(words))
        words[at:at + rnd.randrange(0, 2)] = [f"new{rnd.randrange(10**6)}"] * rnd.randrange(0, 2)
        words = words or ["x"]
    return words


def test_groups_match_all_pairs(spark):
    rnd = random.Random(12)
    passage = [f"p{k}" for k in range(60)]
    say = lambda n: [f"w{rnd.randrange(5000)}" for _ in range(n)]
    docs = []
    for _ in range(45):
        base = say(int(2 ** rnd.uniform(0, 9)) + 1)
        if rnd.random() < 0.4:
            base = base + passage
        for _ in range(rnd.randrange(1, 12)):
            base = base if rnd.random() < 0.6 else _edited(rnd, base, 1 + len(base) // 60)  # drifting copies
            docs.append(" ".join(_edited(rnd, base, rnd.randrange(0, 2 + len(base) // 40))))
    docs += [None, "", " \t ", "One", "one", "a b", "A\nB", "a b c", *(["same text again and again"] * 30)]
    rnd.shuffle(docs)
    docs = list(enumerate(docs))
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, key string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_duplicates(frame).collect()}
    want = _expected(docs)
    assert got == want
    assert len({c for _, c in want.values()}) < len(docs) * 0.8


def test_similar_sets_share_a_signature_that_neither_spares():
    rng = np.random.default_rng(3)
    for _ in range(1500):
        size = int(2 ** rng.uniform(0, 10))
        a = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        lost = rng.integers(0, len(a) // 4 + 1)
        b = np.unique(np.concatenate([a[lost:], rng.integers(0, 2**63, rng.integers(0, len(a) // 3 + 1), dtype=np.uint64)]))
        same = len(np.intersect1d(a, b))
        if 100 * same >= 75 * (len(a) + len(b) - same):
            x, y = ({s: spare for spare, found in signatures(v) for s in found.tolist()} for v in (a, b))
            common = x.keys() & y.keys()
            assert len(common) > max(min(x[s] for s in common), min(y[s] for s in common))


def test_repeated_null_and_empty_rows(spark):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (None, "a b c d e f"), (3, "A b c d e f"), (None, None), (9, None), (None, "alone here")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, group_near_duplicates(frame).collect()), key=str)
    assert got == sorted([(5, 2, 3), (5, 2, 3), (None, 2, 3), (3, 2, 3), (None, 0, None), (9, 0, 9), (None, 1, None)], key=str)
    assert group_near_duplicates(frame.limit(0)).count() == 0
