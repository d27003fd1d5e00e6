"""Language identification with a string kernel.

Two texts are as similar as the sets of short byte sequences present in them
(a blended-spectrum presence kernel, as a cosine). Kernel ridge regression
learns one score per language against the rest. The Nystrom method expresses
each text by its kernel values with a fixed number of landmark texts, and
since those are linear in the presence vector, landmarks and ridge weights
fold into one matrix: scoring a batch is one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinmorph.llm.arrays import chunks
from clinmorph.sources.raw import table_path

#: Lengths of the byte sequences.
SPECTRUM = (1, 2, 3)
#: Byte sequences are hashed to this many features.
FEATURES = 1 << 14
#: Labelled texts fitted per language at most, and landmarks over all languages.
FIT_TEXTS = 400
LANDMARKS = 256
RIDGE = 1e-2
UNDETERMINED = "und"
BATCH = 64

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[:65] = _FOLD[91:97] = _FOLD[123:128] = 32  # ASCII other than letters
_FOLD[65:91] = _FOLD[97:123]


def presence(ends: np.ndarray, data: np.ndarray) -> np.ndarray:
    """One row per text: which hashed byte sequences occur anywhere in it, as 0 and 1."""
    rows = np.repeat(np.arange(len(ends) - 1, dtype=np.int64) * FEATURES, np.diff(ends))
    found = np.zeros((len(ends) - 1) * FEATURES, np.uint8)
    codes, gram = _FOLD[data], np.zeros(len(data), np.uint32)
    for n in range(1, max(SPECTRUM) + 1):
        gram = gram[:len(data) - n + 1] * np.uint32(256) + codes[n - 1:]
        if n not in SPECTRUM or not len(gram):
            continue
        inside = rows[:len(gram)] == rows[n - 1:]  # not across texts
        cell = ((gram + np.uint32(n << 24)) * np.uint32(2654435761)) >> np.uint32(32 - 14)
        found[rows[:len(gram)][inside] + cell[inside]] = 1
    return found.reshape(-1, FEATURES)


def _few(ends: np.ndarray, data: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Presence vectors of ``BATCH`` texts at a time."""
    for a in range(0, len(ends) - 1, BATCH):
        b = min(a + BATCH, len(ends) - 1)
        yield a, b, presence(ends[a:b + 1] - ends[a], data[ends[a]:ends[b]])


def _sampled_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, ends, data in chunks(batch.column("text")):
            for a, b, found in _few(ends, data):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").slice(first + a, b - a), pa.array([np.packbits(v).tobytes() for v in found], pa.binary())],
                    ["lang", "vector"])


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        fit_texts: int = FIT_TEXTS, landmarks: int = LANDMARKS) -> tuple[list[str], np.ndarray]:
    """Languages and the folded weights, one column per language.

    Fits on about ``fit_texts`` whole texts per language, those with the
    smallest hash of their id; rows without a label or text are passed over.
    Only their presence bits travel to the driver (2 kB each).
    """
    labelled = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    counts = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(counts)
    if not languages:
        return [], np.zeros((FEATURES, 0), np.float32)
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, fit_texts / counts[k])]), F.col("lang"))
    sample = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < share * 1_000_003)
    rows = sample.select("lang", F.col("text").cast("binary").alias("text")).mapInArrow(
        _sampled_vectors, "lang string, vector binary").collect()
    if not rows:
        return [], np.zeros((FEATURES, 0), np.float32)
    rows.sort(key=lambda r: (bytes(r.vector), r.lang))
    x = np.unpackbits(np.frombuffer(b"".join(r.vector for r in rows), np.uint8)).reshape(len(rows), FEATURES).astype(np.float32)
    x /= np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))
    y = np.array([[float(r.lang == k) for k in languages] for r in rows])
    chosen = x[np.random.default_rng(0).permutation(len(x))[:landmarks]]
    near = (x @ chosen.T).astype(float)
    among = (chosen @ chosen.T).astype(float)
    ridge = RIDGE * len(x) / len(chosen)
    dual = np.linalg.lstsq(near.T @ near + ridge * among + 1e-6 * np.eye(len(chosen)), near.T @ y, rcond=None)[0]
    return languages, (chosen.T @ dual).astype(np.float32)


def predict(docs: DataFrame, languages: list[str], weights: np.ndarray, id_cols: list[Column],
            text_col: str = "text") -> DataFrame:
    """``id_cols`` with ``lang_pred`` and ``score`` (0 to 1) for every whole text.

    NULL texts and texts without any letter are ``und`` with score 0, as is
    everything when no language could be learned. Equal scores go to the
    language that sorts first. Repeated rows each get their result.
    """
    model = docs.sparkSession.sparkContext.broadcast((languages, weights))  # FEATURES x languages, a bounded size

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights = model.value
        for batch in batches:
            letters = np.array(batch.column("__letters").to_pylist(), bool)
            best, score = np.full(len(letters), -1), np.zeros(len(letters))
            for first, ends, data in chunks(batch.column("__text")) if languages else ():
                for a, b, found in _few(ends, data):
                    norm = np.sqrt(np.maximum(found.sum(axis=1, dtype=np.int64), 1))
                    y = (found.astype(np.float32) @ weights) / norm[:, None]
                    best[first + a:first + b] = y.argmax(axis=1)
                    score[first + a:first + b] = y.max(axis=1).clip(0, 1)
            known = letters & (best >= 0)
            names = np.array([*languages, UNDETERMINED], object)[np.where(known, best, -1)]
            kept = [batch.column(c) for c in batch.schema.names[:-2]]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0))],
                                             [*batch.schema.names[:-2], "lang_pred", "score"])

    rows = docs.select(*id_cols, F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("__letters"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("__text"))
    schema = ", ".join(f"`{c}` {kind}" for c, kind in rows.dtypes[:-2])
    return rows.mapInArrow(scored, f"{schema}, lang_pred string, score double")


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of the documents, by their id, that fitting never sees."""
    return F.pmod(F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))), F.lit(4)) == 2


def corpus_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicts every document's language, fitted on labelled documents that are not held out."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    languages, weights = fit(docs.where(~held_out()))
    return predict(docs, languages, weights, [F.col("doc_id"), held_out().alias("held_out")])
