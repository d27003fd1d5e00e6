"""Scoring documents by cross-entropy difference between two language models.

A target model is trained on chosen documents and a background model on all
others. Both interpolate word-pair and single-word probabilities. A document
that the target model predicts better than the background model resembles the
target.

Every different word and word pair of the corpus has its own count, under a
64-bit key. The texts are dealt into parts. Each part counts its keys and sends
them, cut into ranges, to where the counts of all parts are summed, and gets
back the sums of just the keys it holds. So no task or broadcast ever holds the
whole model, and a key that all texts share arrives once from each part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinmorph.llm.arrays import chunks, mixed, words
from clinmorph.sources.raw import table_path

#: Single-word counts are smoothed as if each of this many words had been seen once more.
CELLS = 1 << 20
#: Weight of the word-pair model; the rest goes to the single-word model.
PAIR_WEIGHT = 0.6
#: Bytes of text in a part, about.
PART_BYTES = 8 << 20
#: Keys that count a model's texts and words. Other even keys are word pairs, odd ones single words.
TEXTS, WORDS = 0, 2


def _pieces(texts: pa.ChunkedArray) -> list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For successive texts: the first one's row, the key of every word, the key of it with the word
    before (the text's start for the first), and the texts' offsets."""
    out = []
    for first, ends, data in chunks(texts):
        hashes, starts = words(ends, data)
        before = np.concatenate([np.zeros(min(1, len(hashes)), np.uint64), hashes[:-1]])
        before[starts[:-1][np.diff(starts) > 0]] = 0
        out.append((first, hashes | np.uint64(1), mixed(before * np.uint64(3) + hashes) & ~np.uint64(1), starts))
    return out


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in ascending order, and each key's place among them."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    places = np.empty(len(keys), np.int64)
    places[order] = np.cumsum(new) - 1
    return ordered[new], places


def _part_keys(pieces: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """All keys of a part, numbered: first ``TEXTS`` and ``WORDS``, then each piece's words and its pairs."""
    return _numbered(np.concatenate([np.array([TEXTS, WORDS], np.uint64), *[keys for _, *both, _ in pieces for keys in both]]))


def _pack(values: np.ndarray) -> bytes:
    """Bytes of equal rank side by side, since those of sorted keys and small counts are alike and compress."""
    return values.reshape(-1, 1).view(np.uint8).T.tobytes()


def _unpack(packed: pa.Scalar, kind: type) -> np.ndarray:
    planes = np.frombuffer(packed.as_buffer(), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _in_target(docs: pa.Table, others: pa.Table) -> np.ndarray:
    """Which documents of a part are among the target ids of that part."""
    chosen = others["target"].combine_chunks().drop_null()
    return pc.is_in(docs["id"], value_set=chosen).to_numpy().astype(bool)


def _count(docs: pa.Table, others: pa.Table, parts: int) -> pa.Table:
    """Counts of a part's keys in the background and in the target, a row for each range of keys."""
    pieces, target = _pieces(docs["text"]), _in_target(docs, others)
    keys, places = _part_keys(pieces)
    counts, at = np.zeros((2, len(keys)), np.int32), 2
    for first, single, _, starts in pieces:
        lengths = np.diff(starts)
        chosen = target[first:first + len(lengths)]
        model = np.repeat(chosen, lengths)
        for k in (0, 1):
            counts[k, places[0]] += ((lengths > 0) & (chosen == k)).sum()
            counts[k, places[1]] += (model == k).sum()
            counts[k] += np.bincount(places[at:at + 2 * len(single)][np.tile(model == k, 2)], minlength=len(keys)).astype(np.int32)
        at += 2 * len(single)
    cuts = np.searchsorted(keys, np.array([(k << 64) // parts for k in range(parts)], np.uint64)).tolist() + [len(keys)]
    used = [k for k in range(parts) if cuts[k] < cuts[k + 1]] if docs.num_rows else []
    return pa.table({"part": pa.array([docs["part"][0].as_py()] * len(used) if used else [], pa.int32()), "range": pa.array(used, pa.int32()),
                     "keys": pa.array([_pack(keys[cuts[k]:cuts[k + 1]]) for k in used], pa.binary()),
                     "counts": pa.array([_pack(counts[:, cuts[k]:cuts[k + 1]].ravel()) for k in used], pa.binary())})


def _sum(sent: pa.Table) -> pa.Table:
    """Sums the counts of one range of keys over all parts, and answers each part for the keys it sent."""
    sent_keys = [_unpack(keys, np.uint64) for keys in sent["keys"]]
    counts = np.concatenate([_unpack(c, np.int32).reshape(2, -1) for c in sent["counts"]], axis=1)
    keys, places = _numbered(np.concatenate(sent_keys))
    sums = np.stack([np.bincount(places, c, len(keys)).astype(np.int64) for c in counts])
    ends = np.cumsum([0, *map(len, sent_keys)])
    return pa.table({"part": sent["part"], "range": sent["range"],
                     "counts": pa.array([_pack(sums[:, places[a:b]].ravel()) for a, b in zip(ends[:-1], ends[1:])], pa.binary())})


def _own_counts(rows: np.ndarray, places: np.ndarray) -> np.ndarray:
    """How often each key occurs in its own document."""
    _, same = _numbered(rows * (int(places.max()) + 1) + places)
    return np.bincount(same)[same]


def _score(docs: pa.Table, others: pa.Table) -> pa.Table:
    """Losses of a part's documents under both models. A document's own counts are taken off
    the model that counted it, so no document is predicted from itself."""
    pieces, target = _pieces(docs["text"]), _in_target(docs, others)
    lengths, out = np.zeros(docs.num_rows, np.int64), np.full((2, docs.num_rows), np.nan)
    if docs.num_rows:
        keys, places = _part_keys(pieces)
        answers = others.filter(pc.is_valid(others["range"])).sort_by("range")["counts"]
        counts = np.concatenate([_unpack(c, np.int64).reshape(2, -1) for c in answers], axis=1)
        if counts.shape[1] != len(keys):
            raise RuntimeError("the documents changed while they were scored")
        (texts, total), at = counts[:, places[:2]].T, 2
    for first, single, pair, starts in pieces:
        n = np.diff(starts)
        lengths[first:first + len(n)] = n
        if not len(single):
            continue
        single, pair = places[at:at + len(single)], places[at + len(single):at + 2 * len(single)]
        at += 2 * len(single)
        rows, filled = np.repeat(np.arange(len(n)), n), n > 0
        opens = np.zeros(len(single), bool)
        opens[starts[:-1][filled]] = True
        own, own_pair = _own_counts(rows, single), _own_counts(rows, pair)
        member = target[first:first + len(n)][rows]
        for k in (0, 1):
            counted = member == k
            left = counts[k][single] - own * counted
            alone = (left + 1) / (total[k] - n[rows] * counted + CELLS)
            history = np.where(opens, texts[k] - counted, np.roll(left, 1))
            together = (counts[k][pair] - own_pair * counted) / np.maximum(history, 1)
            loss = -np.log(PAIR_WEIGHT * np.minimum(together, 1) + (1 - PAIR_WEIGHT) * alone)
            out[k, first:first + len(n)][filled] = np.add.reduceat(loss, starts[:-1][filled]) / n[filled]
    background, chosen = (pa.array(x, mask=lengths == 0) for x in out)
    return pa.table({"id": docs["id"], "is_target": pa.array(target), "n_words": pa.array(lengths),
                     "target_loss": chosen, "background_loss": background})


def score_documents(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, is_target, n_words, target_loss, background_loss, loss_difference)`` per document.

    ``target`` lists the ids of the target documents; all others form the
    background. Losses are nats per word over the whole text; a negative
    ``loss_difference`` (target minus background) means that the text is more
    like the target. A document's own words never count towards its own
    prediction. NULL texts and texts without words have ``n_words`` 0 and NULL
    losses. Repeated rows each count and each get their result; a NULL id is
    never in the target.
    """
    kind = dict(docs.select(F.col(id_col).alias("id")).dtypes)["id"]
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(-(-size // PART_BYTES), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    part = lambda key_hash: F.pmod(key_hash, F.lit(parts)).cast("int").alias("part")

    rows = rows.select(part(F.when(F.col("id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("id"))), "id", "text")
    chosen = target.select(F.col(id_col).try_cast(kind).alias("target")).where("target IS NOT NULL").distinct()
    chosen = chosen.select(part(F.xxhash64("target")), "target")
    count = lambda docs, others: _count(docs, others, parts)
    sent = rows.groupBy("part").cogroup(chosen.groupBy("part")).applyInArrow(
        count, "part int, range int, keys binary, counts binary")
    answers = sent.groupBy("range").applyInArrow(_sum, "part int, range int, counts binary")
    others = answers.unionByName(chosen, allowMissingColumns=True)
    scores = rows.groupBy("part").cogroup(others.groupBy("part")).applyInArrow(
        _score, f"id {kind}, is_target boolean, n_words long, target_loss double, background_loss double")
    return scores.select(F.col("id").alias(id_col), "is_target", "n_words", "target_loss", "background_loss",
                         (F.col("target_loss") - F.col("background_loss")).alias("loss_difference"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores every document by its likeness to the documents labelled as good."""
    labels = spark.read.parquet(table_path(source_dir, "labels"))
    return score_documents(spark.read.parquet(table_path(source_dir, "documents")), labels.where("quality = 1"))
