"""Removing passages that an earlier document, or an earlier place in the same one, already holds.

A passage repeats where two suffixes of the corpus start with the same
``length`` bytes. To find these without sorting every suffix, only places in a
difference cover are sampled: modulo 31, any distance between two places is a
difference of two of its 6 members, so two equal passages always have sampled
places at the same distance from their starts.

1. Sampled tuples of bytes are sorted and named; a name that occurs once
   belongs to no repeat, and its suffix is settled.
2. The same is done with the string of names that are left, which doubles
   the length that a name stands for.
3. Suffixes that start close before a name still shared are merged by their
   first ``length`` bytes, and neighbours in this order are compared: all but
   the earliest of equal ones start a repeat.

Documents lie in order in slabs of bounded size. A slab sends its sorted names
to the tasks that own their ranges and gets one bit for each back, so neither
texts nor places travel with them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinmorph.llm.arrays import ascending, mixed, part_hashes
from clinmorph.sources.raw import table_path
from clinmorph.sources.sinks import materialize_table, new_work_dir

PASSAGE_BYTES = 100
SLAB_BYTES = 8 << 20
SLAB_TEXTS = 1 << 17
#: Names that one task sorts at once, on average.
PART_NAMES = 1 << 21
MODULUS = 31
COVER = np.array([1, 5, 11, 24, 25, 27])
#: Bits kept of a name, by step. Names only narrow the search; first bytes decide it.
STEP_BITS = (48, 48, 64)

_SLAB = "slab long, step int, part int, body binary, size long, ends binary"


def _slabs(texts: DataFrame) -> DataFrame:
    """The texts in order of id, joined and compressed in slabs that are numbered in the same order."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    order = [F.col("id").asc_nulls_last(), F.xxhash64("text")]
    texts = texts.repartitionByRange(1 + total // SLAB_BYTES, *order).sortWithinPartitions(*order)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, held, size = TaskContext.get().partitionId() << 32, [], [], 0

        def slab() -> pa.RecordBatch:
            data = b"".join(held)
            ends = np.concatenate([[0], np.cumsum([len(t) for t in held])]).astype(np.int64)
            own = pa.concat_arrays(ids)
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([-1], pa.int32()), pa.array([0], pa.int32()), pa.array([pa.compress(data, "zstd", asbytes=True)]),
                 pa.array([len(data)]), pa.array([ends.tobytes()]), pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own)],
                ["slab", "step", "part", "body", "size", "ends", "ids"])

        for batch in batches:
            first = 0
            for row, text in enumerate(batch.column("text")):
                held.append(text.as_buffer().to_pybytes())
                size += len(held[-1])
                if size >= SLAB_BYTES or len(held) >= SLAB_TEXTS:
                    ids.append(batch.column("id")[first:row + 1])
                    yield slab()
                    number, ids, held, size, first = number + 1, [], [], 0, row + 1
            ids.append(batch.column("id")[first:])
        if held:
            yield slab()

    return texts.mapInArrow(packed, f"{_SLAB}, ids array<{texts.schema['id'].dataType.simpleString()}>")


def _pack(values: np.ndarray) -> bytes:
    """Ascending numbers as the first one and the steps between them, each in as few bytes as the largest needs."""
    steps = np.diff(values)
    width = max(1, -(-int(steps.max(initial=0)).bit_length() // 8))
    return values[:1].tobytes() + bytes([width]) + np.ascontiguousarray(steps).view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpack(packed: pa.Scalar) -> np.ndarray:
    data = np.frombuffer(packed.as_buffer(), np.uint8)
    steps = data[9:].reshape(-1, data[8])
    values = np.zeros((len(steps) + 1, 8), np.uint8)
    values[0], values[1:, :data[8]] = data[:8], steps
    return np.cumsum(values.view(np.uint64).ravel(), dtype=np.uint64)


class _Names:
    """The names at some places of a slab, and what is known of them."""

    def __init__(self, hashes: np.ndarray, step: int):
        self.bits = STEP_BITS[step]
        order = ascending(hashes)
        found = hashes[order] >> np.uint64(64 - self.bits)
        new = np.flatnonzero(np.append(True, found[1:] != found[:-1])[:len(found)])
        self.values, self.first, self.times = found[new], order[new], np.diff(np.append(new, len(found)))
        self.which = np.empty(len(found), np.int64)
        self.which[order] = np.repeat(np.arange(len(new)), self.times)

    def parts(self, slab: int, step: int, parts: int) -> Iterator[dict]:
        """The names by the ranges that the tasks own."""
        owner = (self.values >> np.uint64(self.bits - 32)) * np.uint64(parts) >> np.uint64(32)
        cuts = np.searchsorted(owner, np.arange(parts + 1, dtype=np.uint64)).tolist()
        for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b:
                yield {"slab": slab, "step": step, "part": part, "body": _pack(self.values[a:b]), "size": b - a}


class _Slab:
    """One slab's texts with the answers that it got so far."""

    def __init__(self, rows: pa.Table, length: int):
        rows = rows.sort_by([("step", "ascending"), ("part", "ascending")])
        self.row, self.length = rows.slice(0, 1).to_pylist()[0], length
        self.data = np.frombuffer(pa.decompress(self.row["body"], self.row["size"], "zstd"), np.uint8)
        self.ends = np.frombuffer(self.row["ends"], np.int64)
        steps, self.answers = rows.column("step").to_numpy(), {}
        for step in np.unique(steps[1:]).tolist():
            own = rows.filter(pa.array(steps == step))
            self.answers[step] = np.concatenate([np.unpackbits(np.frombuffer(b.as_buffer(), np.uint8), count=n) for b, n in zip(
                own.column("body"), own.column("size").to_pylist())]).astype(bool)

    def _inside(self, at: np.ndarray, width: int) -> np.ndarray:
        """The places from which on ``width`` bytes belong to one text."""
        at = at[:np.searchsorted(at, len(self.data))]
        return at[at + width <= self.ends[np.searchsorted(self.ends, at, "right")]]

    def _answer(self, step: int, names: _Names) -> np.ndarray:
        return self.answers.get(step, np.zeros(len(names.values), bool))

    def names(self, step: int) -> tuple[np.ndarray, _Names]:
        """The places and names of a step, from the answers to the steps before it."""
        width = self.length - 2 * MODULUS + 1
        if step == 0:
            at = self._inside((np.arange(0, len(self.data), MODULUS)[:, None] + COVER).ravel(), width)
            self.hashes = part_hashes(self.data, at, width)
            return at, _Names(self.hashes, 0)
        before, names = self.names(step - 1)
        shared = (self._answer(step - 1, names) | (names.times > 1))[names.which]
        if step == 1:
            before, hashes = before[shared], self.hashes[shared]
            follower = np.searchsorted(before, before + MODULUS)
            joined = np.flatnonzero(np.append(before, -1)[follower] == before + MODULUS)
            joined = joined[self._same_text(before[joined], before[follower[joined]])]
            return before[joined], _Names(mixed(hashes[joined] * np.uint64(0x9E3779B97F4A7C15) + hashes[follower[joined]]), 1)
        near = np.zeros(len(self.data) + 1, np.int32)
        np.add.at(near, np.maximum(before[shared] - MODULUS + 1, 0), 1)
        np.add.at(near, before[shared] + 1, -1)
        at = self._inside(np.flatnonzero(np.cumsum(near[:-1], dtype=np.int32)), self.length)
        return at, _Names(part_hashes(self.data, at, self.length), 2)

    def _same_text(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, a, "right") == np.searchsorted(self.ends, b, "right")

    def repeats(self) -> np.ndarray:
        """Whether each byte belongs to a repeat."""
        at, names = self.names(2)
        later = self._answer(2, names)[names.which] | (names.first[names.which] != np.arange(len(at)))
        edge = np.zeros(len(self.data) + 1, np.int32)
        edge[at[later]] += 1
        edge[at[later] + self.length] -= 1
        return np.cumsum(edge[:-1], dtype=np.int32) > 0


def _answers(step: int):
    """For the names of one range: which of each slab's names others share or, in the last step, an earlier slab has."""

    def answered(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("slab")
        lengths = rows.column("size").to_numpy()
        values = np.concatenate([_unpack(b) for b in rows.column("body")])
        order = ascending(values)
        same = values[order[1:]] == values[order[:-1]]
        marked = np.zeros(len(values), bool)
        marked[order[1:][same]] = True
        if step < 2:
            marked[order[:-1][same]] = True
        cuts = np.concatenate([[0], np.cumsum(lengths)]).tolist()
        bodies = [np.packbits(marked[a:b]).tobytes() for a, b in zip(cuts, cuts[1:])]
        return rows.select(["slab", "step", "part"]).append_column("body", pa.array(bodies)).append_column("size", rows.column("size"))

    return answered


def _sent(length: int, step: int, parts: int):
    def sent(rows: pa.Table) -> pa.Table:
        slab = _Slab(rows, length)
        kind = pa.schema([("slab", pa.int64()), ("step", pa.int32()), ("part", pa.int32()), ("body", pa.binary()), ("size", pa.int64())])
        return pa.Table.from_pylist(list(slab.names(step)[1].parts(slab.row["slab"], step, parts)), kind)

    return sent


def _cleaned(length: int, kind: pa.DataType):
    def cleaned(rows: pa.Table) -> pa.Table:
        slab = _Slab(rows, length)
        gone, ends = slab.repeats(), slab.ends
        before, after = np.append(False, gone[:-1]), np.append(gone[1:], False)
        filled = ends[:-1][np.diff(ends) > 0]
        before[filled], after[filled - 1] = False, False  # the last entry stands for the place before the first text
        if len(after):
            after[-1] = False
        starts, stops = np.flatnonzero(gone & ~before), np.flatnonzero(gone & ~after) + 1
        owner = np.searchsorted(ends, starts, "right") - 1
        spans = pa.StructArray.from_arrays([pa.array(starts - ends[owner]), pa.array(stops - ends[owner])], ["start", "end"])
        kept = np.concatenate([[0], np.cumsum(~gone)])[ends]
        texts = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(kept.astype(np.int32)), pa.py_buffer(slab.data[~gone])])
        counts = np.searchsorted(owner, np.arange(len(ends))).astype(np.int32)
        return pa.table({"id": pa.array(slab.row["ids"], kind), "repeats": pa.ListArray.from_arrays(pa.array(counts), spans), "kept": texts})

    return cleaned


def remove_repeated_passages(docs: DataFrame, length: int = PASSAGE_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, repeats, kept)`` per document: the spans of bytes that repeat earlier ones, and the bytes without them.

    A byte is in a span if any ``length`` (at least 70) bytes around it also
    start at an earlier place: in a document with a smaller id, or earlier in
    the same one. Overlapping places count, matches never cross documents, and
    they are judged on the whole texts as given, in UTF-8. A NULL text is
    empty. Rows without an id come last, and rows with equal ids in an order
    that follows from their texts, so of repeated rows one keeps its text.
    Other columns are not read. Two different passages are taken as equal if
    their 64-bit hashes are, which one pair in about 10**19 has.
    """
    if length < 70:
        raise ValueError("passages must have at least 70 bytes")
    work = new_work_dir(docs.sparkSession, "passages")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    kind = texts.limit(0).toArrow().schema.field("id").type
    slabs = materialize_table(_slabs(texts), f"{work}/slabs")
    names = (slabs.agg(F.sum("size")).first()[0] or 0) * len(COVER) // MODULUS
    answers: list[DataFrame] = []
    with_answers = lambda: reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), answers, slabs).groupBy("slab")
    for step in range(3):
        parts = 1 + names // PART_NAMES
        sent = with_answers().applyInArrow(_sent(length, step, parts), "slab long, step int, part int, body binary, size long")
        answers.append(materialize_table(sent.groupBy("part").applyInArrow(_answers(step), sent.schema), f"{work}/{step}"))
    return with_answers().applyInArrow(_cleaned(length, kind), f"id {texts.schema['id'].dataType.simpleString()}, "
                                       "repeats array<struct<start:bigint,end:bigint>>, kept binary").withColumnsRenamed({"id": id_col})


def repeats_in_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a checksum of what is left."""
    found = remove_repeated_passages(spark.read.parquet(table_path(source_dir, "documents")))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return found.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                        F.size("repeats").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
