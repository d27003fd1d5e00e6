"""Benchmark matching against a plain table of edit distances. Edited passages are made up for the test."""

import random
import re

import pytest

import clinmorph.llm.decontamination as decontamination
from clinmorph.llm.decontamination import leaked_items, match_benchmark

SYLLABLES = ["the", "an", "ti", "on", "er", "é", "in", "st", "wh", "ou"]


def _words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def _distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def _say(rnd, n):
    return " ".join("".join(rnd.choice(SYLLABLES) for _ in range(rnd.randrange(1, 4))) for _ in range(n))


@pytest.mark.parametrize("block_bytes", [4 << 20, 200])
def test_matches_equal_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rnd = random.Random(9)
    items = [(i, _say(rnd, rnd.choice([1, 2, 3, 7, 8, 15, 16, 17, 40, 70]))) for i in range(24)] + [(91, None), (92, ""), (93, "?!"), (94, "the")]
    docs = [(0, None), (1, ""), (2, "   "), (3, _say(rnd, 400)), (4, _say(rnd, 30_000) + " " + items[8][1])]
    for i in range(200):
        edited = rnd.choice(items[:24])[1].split()
        for _ in range(rnd.randrange(0, 5)):
            at = rnd.randrange(len(edited))
            edited[at:at + 1] = rnd.choice([[], ["x"], [edited[at], "y"]])
            edited = edited or ["z"]
        passage = rnd.choice([" ", ", ", "\n"]).join(edited)
        docs.append((5 + i, f"{_say(rnd, rnd.randrange(0, 9))}. {passage.title() if i % 3 else passage}, {_say(rnd, 3)}"))
    docs += [(500, items[0][1]), (500, items[0][1])]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = match_benchmark(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(got) == len(docs)
    found = 0
    for r in got:
        want = {}
        for i, t in items:
            item, text = _words(t), _words(r.text)
            if item and len(text) < 1000 and (edits := _distance(item, text)) <= len(item) // 8:
                want[i] = edits
        items_of = {m["item"]: m["edits"] for m in r.benchmark_items}
        if r.doc_id == 4:
            assert items_of[8] == 0
        else:
            assert items_of == want
        found += len(want)
    assert found > 150


def test_lightly_changed_and_short_items_are_found(spark, tmp_path):
    question = "Which river flows through the old town before it reaches the sea near the northern harbour, my friend?"
    words = question.split()
    docs = [" ".join(words[:5] + ["small"] + words[6:]), " ".join(words[:9] + words[10:]), " ".join(words[:12] + ["very"] + words[12:]),
            "He asked: who wrote HAMLET? Nobody knew.", "Who wrote Hamlets?", "Which river flows through the new village after it leaves the lake?"]
    spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, question), (2, "Who wrote Hamlet?")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert {tuple(r) for r in leaked_items(spark, str(tmp_path)).collect()} == {(0, 1, 1), (1, 1, 1), (2, 1, 1), (3, 2, 0)}


def test_unrelated_texts_match_nothing(spark):
    rnd = random.Random(10)
    items = spark.createDataFrame([(i, _say(rnd, rnd.randrange(8, 60))) for i in range(200)], "item_id long, text string")
    docs = spark.createDataFrame([(_say(rnd, 300),) for _ in range(500)], "text string")
    assert match_benchmark(docs, items).where("size(benchmark_items) > 0").count() == 0


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text", "x")], "doc_id long, text string, benchmark_items string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert match_benchmark(docs, none).first().benchmark_items == []
    assert match_benchmark(docs.limit(0), none).count() == 0
