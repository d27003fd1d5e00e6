"""Token counts against splitting each file as a whole."""

import random

import numpy as np
import pytest

from clinmorph.llm.token_files import count_tokens


def _expected(tokens, end):
    out, first = [], 0
    for place, token in enumerate(tokens):
        if token == end:
            out.append((first, place - first, True))
            first = place + 1
    if first < len(tokens):
        out.append((first, len(tokens) - first, False))
    return out


@pytest.mark.parametrize("block_bytes", [1, 6, 64, 1 << 20])
def test_counts_match_whole_files(spark, tmp_path, block_bytes):
    rnd = random.Random(block_bytes)
    files = {"a": [], "b": [9], "c": [1, 2, 3], "d": [9, 9, 9], "e": [5] * 200 + [9],
             "f": [rnd.choice([1, 2, 3, 9]) for _ in range(150)]}
    for name, tokens in files.items():
        (tmp_path / name).write_bytes(np.array(tokens, "<u2").tobytes())
    got = {name: [] for name in files}
    for r in count_tokens(spark, str(tmp_path), 9, block_bytes=block_bytes).orderBy("path", "position").collect():
        assert r.position == len(got[r.path[-1]])
        got[r.path[-1]].append((r.first_token, r.n_tokens, r.closed))
    assert got == {name: _expected(tokens, 9) for name, tokens in files.items()}


def test_damaged_file_stops_the_job(spark, tmp_path):
    (tmp_path / "odd").write_bytes(b"abc")
    with pytest.raises(Exception, match="whole number of tokens"):
        count_tokens(spark, str(tmp_path), 9).collect()


def test_folders_without_files_have_no_documents(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), 9).collect() == []
    assert count_tokens(spark, f"{tmp_path}/missing", 9).collect() == []
