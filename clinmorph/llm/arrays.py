"""Whole Arrow columns of text as flat numpy arrays, so that a task works on bytes, not on single strings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are taken together up to this many bytes; a longer text comes alone.
CHUNK_BYTES = 1 << 21
_RANDOM = np.random.default_rng(20240607)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z count as a-z
_BASE = int(_RANDOM.integers(1, 2**62)) * 2 + 1
_PLACES = _RANDOM.integers(1, 2**62, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_EXACT_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[32, 9, 10, 11, 12, 13]] = True
#: Separates runs of ASCII letters and digits and of all characters beyond ASCII.
PUNCTUATION = np.ones(256, bool)
PUNCTUATION[48:58] = PUNCTUATION[65:91] = PUNCTUATION[97:123] = PUNCTUATION[128:] = False


def chunks(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, offsets, bytes)`` of successive rows of a binary column without NULLs."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    wide = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    ends = np.frombuffer(ends, wide)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, "right")) - 1)
        yield first, ends[first:last + 1] - ends[first], data[ends[first]:ends[last]]
        first = last


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            table = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


def words(ends: np.ndarray, data: np.ndarray, separator: np.ndarray = SEPARATOR) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, A-Z as a-z, and each text's offsets into them.

    Words are runs of bytes other than ``separator``, which by default are
    space and ``\\t \\n \\v \\f \\r``. A word's hash is a difference of prefix sums, divided by the power at its start.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    inside = ~separator[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    cuts = ends[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts]
    stops[cuts - 1] = inside[cuts - 1]
    begins, stops = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    up, down = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up, out=sums[1:])
    hashes = mixed((sums[stops] - sums[begins]) * down[begins])
    return hashes, np.searchsorted(begins, ends)


def shingles(hashes: np.ndarray, starts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``n`` words, and each text's offsets into them.

    A text of fewer words has one shingle, all its words; one without words has none.
    """
    counts = np.diff(starts)
    made = np.where(counts > 0, np.maximum(counts - n + 1, 1), 0)
    offsets = np.concatenate([[0], np.cumsum(made)])
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    runs = sum(padded[j: j + len(hashes)] * _PLACES[j] for j in range(n)) if len(hashes) else hashes
    for k in np.flatnonzero((counts > 0) & (counts < n)):
        own = hashes[starts[k]:starts[k + 1]]
        runs[starts[k]] = (own * _PLACES[:len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    at = np.arange(offsets[-1]) + np.repeat(starts[:-1] - offsets[:-1], made)
    return mixed(runs[at]), offsets


def part_hashes(data: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` bytes from each of the ascending places ``at`` on; letter case counts."""
    out, most = np.zeros(len(at), np.uint64), CHUNK_BYTES // 2
    for first in range(0, len(data), most):
        a, b = np.searchsorted(at, (first, first + most)).tolist()
        if a < b:
            part, begin = data[first:first + most + width], at[a:b] - first
            up, down = _power_tables(len(part))
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(_EXACT_VALUES[part] * up, out=sums[1:])
            out[a:b] = mixed((sums[begin + width] - sums[begin]) * down[begin])
    return out


def ascending(values: np.ndarray) -> np.ndarray:
    """The order that sorts 64-bit hashes, equal ones by place. Their leading bits and places
    are sorted together as single numbers, which takes a fraction of the time of ``argsort``."""
    if not len(values):
        return np.zeros(0, np.int64)
    bits, least = np.uint64(len(values).bit_length()), values.min()
    unused = np.uint64(64 - int(values.max() - least).bit_length())
    both = ((values - least) << min(unused, np.uint64(63)) >> bits << bits) | np.arange(len(values), dtype=np.uint64)
    both.sort()
    order = (both & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    found = values[order]
    return order[np.argsort(found, kind="stable")] if (found[1:] < found[:-1]).any() else order
