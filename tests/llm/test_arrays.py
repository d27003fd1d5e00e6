"""Flat text arrays against plain string handling."""

import random
import re

import numpy as np
import pyarrow as pa

from clinmorph.llm.arrays import ascending, chunks, part_hashes, shingles, words


def _lower(b):
    return bytes(c + 32 if 65 <= c <= 90 else c for c in b)


def test_words_and_shingles_match_strings():
    rnd = random.Random(4)
    texts = ["", " ", "A", "a", "ab ba", "é É", "x y", "one two three four five", "One two\tthree four\nfive six"]
    texts += ["".join(rnd.choice("abAB  \t\x0b\n") for _ in range(rnd.randrange(0, 60))) for _ in range(300)]
    seen_words, seen_shingles, checked = {}, {}, 0
    array = pa.array([t.encode() for t in texts], pa.binary()).slice(0)
    for first, ends, data in chunks(array, 100):
        hashes, starts = words(ends, data)
        runs, offsets = shingles(hashes, starts, 5)
        for k in range(len(ends) - 1):
            want = re.findall(rb"[^\x20\x09-\x0D]+", _lower(texts[first + k].encode()))
            got = hashes[starts[k]:starts[k + 1]]
            assert len(got) == len(want)
            sets = [tuple(want[i:i + 5]) for i in range(max(len(want) - 4, 1))] if want else []
            own = runs[offsets[k]:offsets[k + 1]]
            assert len(own) == len(sets)
            for seen, pairs in ((seen_words, zip(want, got)), (seen_shingles, zip(sets, own))):
                for item, h in pairs:
                    assert seen.setdefault(item, h) == h
            checked += 1
    assert checked == len(texts)
    for seen in (seen_words, seen_shingles):
        assert len(set(map(int, seen.values()))) == len(seen)


def test_sliced_and_empty_columns():
    array = pa.array([b"aa", b"b c", b"dd"], pa.binary()).slice(1)
    (first, ends, data), = chunks(array)
    assert (first, ends.tolist(), bytes(data)) == (0, [0, 3, 5], b"b cdd")
    assert list(chunks(pa.array([], pa.binary()))) == []
    assert words(np.array([0, 0]), np.zeros(0, np.uint8))[1].tolist() == [0, 0]


def test_ascending_keeps_equal_hashes_in_place():
    rnd = np.random.default_rng(3)
    for most in (1, 5, 2**40, 2**64 - 1):
        for size in (0, 1, 1000):
            values = rnd.integers(0, most, size, dtype=np.uint64, endpoint=True)
            assert ascending(values).tolist() == np.argsort(values, kind="stable").tolist()


def test_part_hashes_tell_letter_case_apart():
    data = np.frombuffer(b"abcABCabc", np.uint8)
    a, upper, b = part_hashes(data, np.array([0, 3, 6]), 3).tolist()
    assert a == b != upper
