"""Counting the tokens of each document in flat token files.

Such a file holds the token ids of many documents one after another, each
closed by an end-of-document id, and has no index. Blocks of a file are
searched independently. How many documents end before a block, and where the
last of them ended, follows from a prefix scan over the blocks' summaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinmorph.llm.files import locate
from clinmorph.sources.sinks import child_names

BLOCK_BYTES = 32 << 20


def _separators(path: str, first: int, count: int, end_id: int, dtype: str) -> np.ndarray:
    """Places, in tokens from the start of the file, of the separators in one block."""
    width = np.dtype(dtype).itemsize
    store, at = locate(path)
    with store.open_input_file(at) as source:
        source.seek(first * width)
        tokens = np.frombuffer(source.read(count * width), dtype)
    if len(tokens) != count:
        raise ValueError(f"{path} is shorter than when it was listed")
    return np.flatnonzero(tokens == end_id) + first


def count_tokens(spark: SparkSession, folder: str, end_id: int, dtype: str = "<u2",
                 block_bytes: int = BLOCK_BYTES, pattern: str = "*") -> DataFrame:
    """``(path, position, first_token, n_tokens, closed)`` per document of every token file in ``folder``.

    ``position`` numbers a file's documents from 0; ``n_tokens`` leaves out the
    separator, so two separators in a row enclose a document of 0 tokens.
    Tokens after the last separator are one more document, with ``closed``
    false. Empty files, and folders that are empty or missing, have no documents. A file whose size is not a multiple
    of the token width stops the job, as it is damaged or of another type.
    """
    columns = "path string, position long, first_token long, n_tokens long, closed boolean"
    if not child_names(spark, folder):
        return spark.createDataFrame([], columns)
    width = np.dtype(dtype).itemsize
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path", "length")
    whole = F.when(F.col("length") % width == 0, F.col("length") / width).otherwise(
        F.raise_error(F.concat(F.lit("not a whole number of tokens: "), "path"))).cast("long")
    step = max(1, block_bytes // width)
    blocks = files.where("length > 0").withColumn("total", whole).select(
        "path", "total", F.explode(F.sequence(F.lit(0).cast("long"), F.col("total") - 1, F.lit(step).cast("long"))).alias("first"))
    blocks = blocks.withColumn("count", F.least(F.lit(step), F.col("total") - F.col("first"))).repartition("path", "first")

    def summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                found = _separators(r["path"], r["first"], r["count"], end_id, dtype)
                yield pa.RecordBatch.from_pylist([r | {"ended": len(found), "last": int(found[-1]) if len(found) else None}], out)

    out = pa.schema([("path", pa.string()), ("total", pa.int64()), ("first", pa.int64()), ("count", pa.int64()),
                     ("ended", pa.int64()), ("last", pa.int64())])
    summaries = blocks.mapInArrow(summarised, "path string, total long, first long, count long, ended long, last long")
    before = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    placed = summaries.withColumn("position", F.coalesce(F.sum("ended").over(before), F.lit(0))).withColumn(
        "open", F.coalesce(F.max("last").over(before) + 1, F.lit(0))).drop("ended", "last")

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                stops = _separators(r["path"], r["first"], r["count"], end_id, dtype)
                begins = np.concatenate([[r["open"]], stops + 1])
                tail = r["first"] + r["count"] == r["total"] and begins[-1] < r["total"]
                stops = np.append(stops, r["total"]) if tail else stops
                begins = begins[:len(stops)]
                closed = np.ones(len(stops), bool)
                closed[len(stops) - tail:] = False
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["path"]] * len(stops), pa.string()), pa.array(r["position"] + np.arange(len(stops))),
                     pa.array(begins.astype(np.int64)), pa.array((stops - begins).astype(np.int64)), pa.array(closed)],
                    ["path", "position", "first_token", "n_tokens", "closed"])

    return placed.repartition("path", "first").mapInArrow(listed, columns)
