"""Finding benchmark items in documents, also where a few words were changed.

Texts are compared word by word, without case and ASCII punctuation. A passage
within k edits of an item leaves at least one of k + 1 pieces of the item
untouched. So each item is cut into that many pieces, hashes find exact piece
hits anywhere in a text, and only around hits is the edit distance computed,
with Myers' bit-parallel method.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinmorph.llm.arrays import _PLACES, PUNCTUATION, chunks, mixed, words
from clinmorph.llm.files import locate
from clinmorph.sources.raw import table_path
from clinmorph.sources.sinks import child_names, new_work_dir

#: One word in this many may be replaced, dropped or added. Shorter items match word for word.
WORDS_PER_EDIT = 8
#: Words of a piece that are looked up.
PIECE_WORDS = 8
#: Items are matched in blocks of about this many bytes. A task holds one block at a time.
BLOCK_BYTES = 4 << 20


def edit_distance(masks: dict[int, int], length: int, text: list[int]) -> int:
    """Fewest edits between an item of ``length`` words and any part of ``text``.

    ``masks`` has, for each word, a bit for each of its places in the item. One
    column of the distance table is held as two bit vectors of its vertical
    steps up and down, and updated for each word of the text.
    """
    every, last = (1 << length) - 1, 1 << (length - 1)
    up, down, score = every, 0, length
    best = score
    for word in text:
        same = masks.get(word, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up = down | (every & ~(diagonal | up))
        right_down = up & diagonal
        if right_up & last:
            score += 1
        elif right_down & last:
            score -= 1
            best = min(best, score)
        right_up, right_down = (right_up << 1) & every, (right_down << 1) & every
        up = right_down | (every & ~(diagonal | right_up))
        down = right_up & diagonal
    return best


def _runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` successive words."""
    n = max(len(hashes) - width + 1, 0)
    return mixed(sum((hashes[j:j + n] * _PLACES[j] for j in range(width)), np.zeros(n, np.uint64)))


class ItemBlock:
    """Items of one block, given as hashes of their words, with the hashes of their pieces by length."""

    def __init__(self, items: list[tuple[int, np.ndarray]], words_per_edit: int):
        self.items = [(i, own, len(own) // words_per_edit) for i, own in items]
        self.masks: dict[int, dict[int, int]] = {}
        pieces: dict[int, list[tuple]] = defaultdict(list)
        for n, (_, own, k) in enumerate(self.items):
            width = min(len(own) // (k + 1), PIECE_WORDS)
            runs = _runs(own, width)
            pieces[width] += [(runs[at], n, at) for at in (len(own) * j // (k + 1) for j in range(k + 1))]
        self.pieces = {}
        for width, found in pieces.items():
            hashes, *where = zip(*found)
            hashes = np.array(hashes, np.uint64)
            order, seen = np.argsort(hashes, kind="stable"), np.zeros(1 << 20, bool)
            seen[hashes >> np.uint64(44)] = True
            self.pieces[width] = hashes[order], np.array(where)[:, order], seen

    def edits(self, n: int, at: int, first: int, end: int, text: np.ndarray) -> int:
        """Fewest edits between item ``n`` and the words around place ``at`` of the text from ``first`` to ``end``."""
        _, own, k = self.items[n]
        if at >= first and at + len(own) <= end and np.array_equal(text[at:at + len(own)], own):
            return 0
        near = text[max(first, at - k):min(end, at + len(own) + k)]
        if k == 0 or np.isin(own, near).sum() < len(own) - k:
            return k + 1
        if n not in self.masks:
            masks: dict[int, int] = defaultdict(int)
            for place, word in enumerate(own.tolist()):
                masks[word] |= 1 << place
            self.masks[n] = dict(masks)
        return edit_distance(self.masks[n], len(own), near.tolist())

    def matches(self, text: np.ndarray, starts: np.ndarray) -> dict[int, dict[int, int]]:
        """For texts given as hashes of their words: row -> item number -> fewest edits, where that is within the item's budget."""
        found: dict[int, dict[int, int]] = defaultdict(dict)
        for width, (hashes, where, seen) in self.pieces.items():
            runs = _runs(text, width)
            at = np.flatnonzero(seen[runs >> np.uint64(44)])
            first, last = (np.searchsorted(hashes, runs[at], side) for side in ("left", "right"))
            hits = last - first
            which = np.repeat(first - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())
            at, (item, offset) = np.repeat(at, hits), where[:, which]
            row = np.searchsorted(starts, at, "right") - 1
            inside = at + width <= starts[row + 1]
            for r, n, begin in np.unique(np.stack([row, item, at - offset])[:, inside], axis=1).T.tolist():
                best = found[r].get(n, self.items[n][2] + 1)
                edits = self.edits(n, begin, int(starts[r]), int(starts[r + 1]), text) if best else best
                if edits < best:
                    found[r][n] = edits
        return found


def _store_blocks(benchmark: DataFrame, item_col: str, text_col: str) -> list[str]:
    """Writes the items as files of about ``BLOCK_BYTES`` and returns their paths."""
    spark = benchmark.sparkSession
    items = benchmark.where(F.col(text_col).isNotNull()).select(F.col(item_col).cast("long").alias("item"), F.col(text_col).cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    place = f"{new_work_dir(spark, 'benchmark')}/blocks"
    items.repartition(1 + size // BLOCK_BYTES).write.parquet(place)
    return [f"{place}/{name}" for name in sorted(child_names(spark, place)) if name.endswith(".parquet")]


@lru_cache(maxsize=1)
def _load_block(path: str, words_per_edit: int) -> ItemBlock:
    store, place = locate(path)
    rows = pq.read_table(place, filesystem=store)
    split = [words(np.array([0, len(t)]), np.frombuffer(t, np.uint8), PUNCTUATION)[0] for t in rows.column("text").to_pylist()]
    return ItemBlock([(i, own) for i, own in zip(rows.column("item").to_pylist(), split) if len(own)], words_per_edit)


def match_benchmark(docs: DataFrame, benchmark: DataFrame, words_per_edit: int = WORDS_PER_EDIT, text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Adds ``benchmark_items``: an array of ``(item, edits)`` for the items that occur in the text.

    An item occurs when some passage turns into it by replacing, dropping or
    adding at most one word in ``words_per_edit``; one with fewer words has to
    occur word for word. Words are runs of letters and digits, whatever their
    case. Whole texts are searched for items of any length. NULL texts and
    texts without words match nothing, on both sides. Rows are kept as they
    are, repeated ones too, and are not shuffled; a column that is already
    called ``benchmark_items`` is replaced.
    """
    blocks = _store_blocks(benchmark, item_col, item_text_col)
    docs = docs.drop("benchmark_items")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("item", pa.int64()), ("edits", pa.int64())]))
        for batch in batches:
            out: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            split = [(first, *words(ends, data, PUNCTUATION)) for first, ends, data in chunks(batch.column(batch.num_columns - 1))]
            for path in blocks:
                block = _load_block(path, words_per_edit)
                for first, text, starts in split:
                    for row, items in block.matches(text, starts).items():
                        out[first + row] += [{"item": block.items[n][0], "edits": k} for n, k in sorted(items.items())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(out, kind)],
                                             [*batch.schema.names[:-1], "benchmark_items"])

    schema = ", ".join(f"`{c}` {kind}" for c, kind in docs.dtypes)
    return docs.withColumn("__text", F.coalesce(F.col(text_col), F.lit("")).cast("binary")).mapInArrow(
        searched, f"{schema}, benchmark_items array<struct<item:bigint,edits:bigint>>")


def leaked_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each benchmark item found in each document, with the number of words changed."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text")
    found = match_benchmark(docs, spark.read.parquet(table_path(source_dir, "benchmark")))
    return found.select("doc_id", F.explode("benchmark_items").alias("m")).select(
        "doc_id", F.col("m.item").alias("item_id"), F.col("m.edits").alias("edits"))
