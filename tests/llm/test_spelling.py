"""Spelling variants against comparing every pair of words. All words are made up for the test."""

import random
from collections import Counter

from clinmorph.llm.spelling import near_words, spelling_variants


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + 1:] == b[k + 1:] if len(a) == len(b) else a[k:] == b[k + 1:]


def _edited(rnd, word):
    at = rnd.randrange(len(word))
    return word[:at] + rnd.choice(["", "x", "é", word[at] + "a", word[at] * 2]) + word[at + 1:]


def test_variants_equal_brute_force(spark):
    rnd = random.Random(4)
    stems = ["".join(rnd.choice("abé") for _ in range(rnd.randrange(7, 11))) for _ in range(40)]
    stems += ["".join(rnd.choice("abcdefghij") for _ in range(rnd.choice([20, 45, 90]))) for _ in range(12)]
    words = Counter()
    for stem in stems:
        words[stem] += rnd.choice([2, 30, 400])
        for _ in range(8):
            once = _edited(rnd, stem)
            words[once] += rnd.choice([1, 2, 3, 30])
            words[_edited(rnd, once)] += rnd.choice([1, 2])
    words["short"] = 50
    occurrences = [(w, i) for w, n in words.items() for i in range(n)] + [(None, 0), ("", 0), ("", 1)]
    rnd.shuffle(occurrences)
    got = {r.word: r for r in spelling_variants(spark.createDataFrame(occurrences, "word string, n long")).collect()}

    kept = {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}
    near = {w: [x for x in kept if _near(w, x)] for w in kept}
    forms = {}
    for w, found in near.items():
        best = min(found, key=lambda x: (-kept[x], x), default=None)
        forms[w] = best if best and kept[best] >= 10 * kept[w] else None
    assert set(got) == set(kept) and sum(map(len, near.values())) > 300
    for w, r in got.items():
        root = w
        while forms[root]:
            root = forms[root]
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (forms[w], root, kept[w], len(near[w]), kept.get(forms[w]))
    assert any(forms[f] for f in forms.values() if f)  # some forms have forms themselves


def test_very_long_words(spark):
    rnd = random.Random(5)
    long = "".join(rnd.choice("abcdef") for _ in range(60_000))
    words = [long, long[:50_000] + long[50_001:], long[:10] + "z" + long[11:], "z" + long[:-1]]
    pairs = near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert {frozenset((words.index(p.a), words.index(p.b))) for p in pairs} == {frozenset((0, 1)), frozenset((0, 2))}
    assert len(pairs) == 4


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, root long")).collect() == []
