"""Repeated passages against looking up every 100 bytes. Texts are made up for the test."""

import hashlib
import random

import pytest

import clinmorph.llm.repeated_passages as repeated_passages
from clinmorph.llm.repeated_passages import remove_repeated_passages


def _expected(docs):
    """``(id, text)`` in order -> spans and kept bytes."""
    seen, out = set(), []
    for i, text in docs:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            part = data[k:k + 100]
            if part in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(part)
        spans, k = [], 0
        while (k := gone.find(1, k)) >= 0:
            end = gone.find(0, k)
            end = len(gone) if end < 0 else end
            spans.append((k, end))
            k = end
        out.append((i, tuple(spans), bytes(b for b, g in zip(data, gone) if not g)))
    return out


def _documents(seed, n):
    rnd = random.Random(seed)
    say = lambda n: "".join(rnd.choice("ab é\n") for _ in range(n))
    passages = [say(rnd.choice([90, 99, 100, 101, 130, 400])) for _ in range(12)]
    docs = []
    for i in range(n):
        parts = [say(rnd.randrange(0, 150)) if rnd.random() < 0.5 else rnd.choice(passages)[rnd.randrange(0, 9):] for _ in range(rnd.randrange(0, 9))]
        docs.append((i, "".join(parts)))
    docs += [(n, docs[4][1]), (n + 1, None), (n + 2, ""), (n + 3, "x" * 700), (n + 4, say(40_000)), (n + 5, passages[4].upper())]
    return docs + [(n + 6, docs[-2][1][10:30_000]), (n + 7, docs[-2][1])]


@pytest.mark.parametrize("slab, names", [(8 << 20, 1 << 21), (3_000, 1 << 9)])
def test_repeats_equal_brute_force(spark, monkeypatch, slab, names):
    monkeypatch.setattr(repeated_passages, "SLAB_BYTES", slab)
    monkeypatch.setattr(repeated_passages, "PART_NAMES", names)
    docs = _documents(6, 150)
    rows = [(t, i, "x") for i, t in docs]
    random.Random(1).shuffle(rows)
    got = remove_repeated_passages(spark.createDataFrame(rows, "text string, doc_id long, kept string").repartition(5)).collect()
    got = sorted((r.doc_id, tuple((s.start, s.end) for s in r.repeats), bytes(r.kept)) for r in got)
    want = _expected(docs)
    assert got == want
    assert sum(len(spans) for _, spans, _ in want) > 50


def test_repeated_rows_and_missing_ids(spark):
    text = "".join(random.Random(2).choices("abcdef", k=300))
    rows = [("b", text), ("b", text), (None, text), (None, "short"), ("a", text[:200])]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert sorted((str(r.doc_id), len(r.kept)) for r in got) == [("None", 0), ("None", 5), ("a", 200), ("b", 0), ("b", 100)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).collect() == []
    with pytest.raises(ValueError):
        remove_repeated_passages(docs, length=50)


def test_report_of_documents(spark, tmp_path):
    docs = _documents(7, 20)
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {tuple(r) for r in repeated_passages.repeats_in_documents(spark, str(tmp_path)).collect()}
    assert got == {(i, len((text or "").encode()), sum(b - a for a, b in spans), len(spans), hashlib.sha256(kept).hexdigest())
                   for (i, text), (_, spans, kept) in zip(docs, _expected(docs))}
