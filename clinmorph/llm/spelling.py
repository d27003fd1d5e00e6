"""Grouping spelling variants: words that differ by one letter, and the form that each most likely stands for.

All words form two tries, one of the words and one of the words read backwards,
kept as a table of edges. One edit leaves the first or the second half of a
word as it is, so a search starts below that half, where few words share a
node. A search is a row ``(word, letters ahead, node)``: it has used its one
edit, and each step joins it with the edges once, by the next letter. Searches
that reach the end of their word at the end of another have found a neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinmorph.llm.arrays import _power_tables, mixed
from clinmorph.sources.sinks import materialize_table, new_work_dir

LEAST_LETTERS = 7
LEAST_COUNT = 2
#: A variant's form is at least this many times as frequent.
LEAST_RATIO = 10
#: Letters followed one by one after the edit. What is left of longer words is compared as a whole.
LEVELS = 8


class _Letters:
    """The letters of many words, forwards or backwards, with fingerprints of any part of a word."""

    def __init__(self, words: list[str], backwards: bool):
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.ends = np.cumsum(self.lengths)
        self.starts = self.ends - self.lengths
        self.owner = np.repeat(np.arange(len(words)), self.lengths)
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        if backwards:
            codes = codes[(self.starts + self.ends)[self.owner] - 1 - np.arange(len(codes))]
        self.text = codes.tobytes().decode("utf-32-le")
        up, self.down = _power_tables(len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(mixed(codes.astype(np.uint64) + np.uint64(1)) * up[:len(codes)], out=self.sums[1:])
        self.seed = np.uint64(2 if backwards else 1)

    def part(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[begin]) * self.down[begin] + self.seed).view(np.int64)


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of whole words, read forwards and backwards."""
    for batch in batches:
        words = batch.column("word").to_pylist()
        one, other = (_Letters(words, side) for side in (False, True))
        yield pa.RecordBatch.from_pydict({"id": one.part(one.starts, one.ends), "back": other.part(other.starts, other.ends), "word": words})


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word's trie nodes below its first half, forwards and backwards.

    A node is the fingerprint of the letters that lead to it. ``rest`` and
    ``far`` are those of the letters from here on, and from behind ``ahead``
    on; only long words have them.
    """
    for batch in batches:
        words = batch.column("word").to_pylist()
        ids = None
        for backwards in (False, True):
            w = _Letters(words, backwards)
            ids = w.part(w.starts, w.ends) if ids is None else ids
            first = w.starts + (w.lengths - w.lengths // 2 if backwards else w.lengths // 2)
            at = np.flatnonzero(np.arange(len(w.owner)) >= first[w.owner])
            begin, end = w.starts[w.owner[at]], w.ends[w.owner[at]]
            behind = np.minimum(at + 1 + LEVELS, end)
            yield pa.RecordBatch.from_pydict({
                "word": ids[w.owner[at]], "node": w.part(begin, at), "letter": [w.text[k] for k in at.tolist()],
                "child": w.part(begin, at + 1), "ahead": [w.text[a + 1:b] for a, b in zip(at.tolist(), behind.tolist())],
                "left": (end - at - 1).astype(np.int32), "rest": np.where(end - begin >= 2 * LEVELS, w.part(at, end), 0),
                "far": np.where(behind < end, w.part(behind, end), 0)})


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of ``words(word)``, each in both orders, that differ by exactly one
    inserted, deleted or replaced letter. Words are distinct, and neither NULL nor empty."""
    work = new_work_dir(words.sparkSession, "spelling")
    places = materialize_table(words.select("word").mapInArrow(
        _places, "word long, node long, letter string, child long, ahead string, left int, rest long, far long"), f"{work}/places")
    names = materialize_table(words.select("word").mapInArrow(_named, "id long, back long, word string"), f"{work}/names")
    edges = materialize_table(places.select("node", "letter", "child").distinct(), f"{work}/edges")

    # A step leads on by one letter or, at the end of a word, stays there. The edit and the first step are one
    # join, because most replaced letters are a dead end right behind. An inserted letter is a deleted one seen
    # from the other word.
    ends = names.select(F.explode(F.array("id", "back")).alias("node"), F.col("id").alias("found"))
    steps = materialize_table(edges.unionByName(ends.select(
        "node", F.lit("").alias("letter"), F.col("node").alias("child"))), f"{work}/steps")
    after = steps.select(F.col("node").alias("child"), F.col("letter").alias("next"), F.col("child").alias("reached"))
    branches = edges.withColumnRenamed("letter", "other").join(after, "child").select("node", "other", "next", "reached")
    branches = branches.unionByName(steps.select("node", F.lit("").alias("other"), F.col("letter").alias("next"), F.col("child").alias("reached")))
    state = ["word", "ahead", "left", "far"]
    states = places.withColumn("next", F.substring("ahead", 1, 1)).join(branches, ["node", "next"]).where("other <> letter").select(
        *state, F.col("reached").alias("node"))
    states = materialize_table(states, f"{work}/1")
    ended = states.where(F.col("left") <= 1).select("word", "node")
    for level in range(2, LEVELS + 1):
        going = states.where(F.col("left") >= level).withColumn("letter", F.substring("ahead", level, 1))
        states = materialize_table(going.join(edges, ["node", "letter"]).select(*state, F.col("child").alias("node")), f"{work}/{level}")
        ended = ended.unionByName(states.where(F.col("left") == level).select("word", "node"))
    tails = places.where("rest <> 0").select("node", F.col("rest").alias("far"), F.col("word").alias("found"))
    by_tail = states.where(F.col("left") > LEVELS).join(tails, ["node", "far"]).select("word", "found")

    pairs = ended.join(ends, "node").select("word", "found").unionByName(by_tail).select(
        F.least("word", "found").alias("a"), F.greatest("word", "found").alias("b")).where("a <> b").distinct()
    spelled = lambda side, text: names.select(F.col("id").alias(side), F.col("word").alias(text))
    pairs = pairs.join(spelled("a", "x"), "a").join(spelled("b", "y"), "b").where(F.levenshtein("x", "y", 1) == 1)
    return materialize_table(pairs.select(F.explode(F.array(
        F.struct(F.col("x").alias("a"), F.col("y").alias("b")), F.struct(F.col("y").alias("a"), F.col("x").alias("b")))).alias("p")).select(
        "p.*"), f"{work}/pairs")


def _last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for ``forms(word, form)``: where following the forms ends.

    Every round doubles the steps taken. Forms never go round in circles,
    because each is more frequent than the word before it.
    """
    work, step = new_work_dir(forms.sparkSession, "forms"), 0
    roots = materialize_table(forms.select("word", F.col("form").alias("root")), f"{work}/0")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step += 1
        moved = materialize_table(roots.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), f"{work}/{step}")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, word_col: str = "word", least_letters: int = LEAST_LETTERS,
                      least_count: int = LEAST_COUNT, least_ratio: int = LEAST_RATIO) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word in ``words``, which has one row per occurrence.

    Words shorter than ``least_letters`` or rarer than ``least_count`` are left
    out, as are NULL ones; letter case counts. ``n`` is how often the word
    occurs, and ``n_near`` how many other words differ from it by exactly one
    letter. Its ``form`` is the most frequent of these (of equal ones the
    first in code-point order), if that occurs at least ``least_ratio`` times
    as often, else NULL. ``root`` is where following the forms ends, the word
    itself if it has none. Other columns are not read.
    """
    counted = words.select(F.col(word_col).alias("word")).where(F.length("word") >= max(least_letters, 1)).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)
    work = new_work_dir(words.sparkSession, "words")
    counted = materialize_table(counted, f"{work}/counted")
    other = counted.select(F.col("word").alias("b"), F.col("n").alias("b_n"))
    nearest = near_words(counted).join(other, "b").groupBy(F.col("a").alias("word")).agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("order"), "b", "b_n")).alias("best"))
    found = counted.join(nearest, "word", "left").withColumn("has_form", F.col("best.b_n") >= least_ratio * F.col("n"))
    found = materialize_table(found.select(
        "word", F.when(F.col("has_form"), F.col("best.b")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("has_form"), F.col("best.b_n")).alias("form_n")), f"{work}/found")
    roots = _last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
