"""Cross-entropy difference against plain counting, by separation of held-out documents, and on odd rows."""

import math
import random
from collections import Counter

import pytest

from clinmorph.llm.domain_score import CELLS, PAIR_WEIGHT, score_documents


def _loss(words, others):
    """Loss of a text under a model of the other texts."""
    single = Counter(w for t in others for w in t)
    pairs = Counter(p for t in others for p in zip([None, *t], t))
    texts = sum(bool(t) for t in others)
    total = 0.0
    for a, b in zip([None, *words], words):
        history = texts if a is None else single[a]
        together = pairs[a, b] / max(history, 1)
        total -= math.log(PAIR_WEIGHT * min(together, 1) + (1 - PAIR_WEIGHT) * (single[b] + 1) / (sum(single.values()) + CELLS))
    return total / len(words)


def test_losses_match_plain_counts(spark):
    rnd = random.Random(3)
    docs = [(i, " ".join(rnd.choice("abcdefgh") for _ in range(rnd.randrange(0, 40)))) for i in range(40)]
    target = {i for i in range(0, 40, 3)}
    got = score_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                          spark.createDataFrame([(i,) for i in target], "doc_id long")).collect()
    assert len(got) == len(docs)
    texts = {i: t.split() for i, t in docs}
    for r in got:
        own = texts[r.doc_id]
        assert (r.n_words, r.is_target) == (len(own), r.doc_id in target)
        if own:
            want = [_loss(own, [t for i, t in texts.items() if (i in target) == kind and i != r.doc_id]) for kind in (True, False)]
            assert [r.target_loss, r.background_loss] == pytest.approx(want)
            assert r.loss_difference == pytest.approx(want[0] - want[1])


def test_each_of_very_many_words_has_its_own_count(spark):
    say = lambda i: " ".join(f"w{i // 2 * 5000 + j}" for j in range(5000))  # each text twice, 1.5 million words and pairs
    docs = spark.range(600).rdd.map(lambda r: (r.id, say(r.id))).toDF("doc_id long, text string")
    got = score_documents(docs, spark.createDataFrame([(0,)], "doc_id long")).where("doc_id IN (0, 1, 2, 3)").collect()
    alone = lambda count, total: (1 - PAIR_WEIGHT) * (count + 1) / (total + CELLS)
    seen = -math.log(PAIR_WEIGHT + alone(1, 598 * 5000))
    for r in got:
        if r.doc_id in (2, 3):  # the first pair of a text follows the start of all texts
            first = -math.log(PAIR_WEIGHT / 598 + alone(1, 598 * 5000))
            assert r.background_loss == pytest.approx((first + 4999 * seen) / 5000)
            assert r.target_loss == pytest.approx(-math.log(alone(0, 5000)))
    assert len(got) == 4


def test_unlabelled_documents_separate(spark):
    rnd = random.Random(8)
    say = lambda letters: " ".join("".join(rnd.choice(letters) for _ in range(2)) for _ in range(200))
    docs = [(i, say("abcd" if i % 2 else "cdef")) for i in range(80)]
    known = [(i,) for i in range(1, 40, 2)]  # half of the odd ones
    got = score_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(known, "doc_id long")).collect()
    free = [(r.loss_difference, r.doc_id % 2) for r in got if not r.is_target]
    assert max(d for d, odd in free if odd) < min(d for d, odd in free if not odd)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, " \n", 1), (None, "a b", 1), (4, "a b", 1), (4, "a b", 1),
                                  (5, "long " * 300_000, 1)], "doc_id long, text string, target int")
    none = spark.createDataFrame([(None,)], "doc_id long")
    got = score_documents(docs, none).collect()
    assert len(got) == 7 and not any(r.is_target for r in got)
    assert sorted(r.n_words for r in got) == [0, 0, 0, 2, 2, 2, 300_000]
    assert all((r.loss_difference is None) == (r.n_words == 0) for r in got)
    assert score_documents(docs.limit(0), none).count() == 0
