"""Exact search for the vectors with the highest inner products, as a Voronoi join.

Queries are grouped by their nearest pivot. For a group with pivot p and
radius r, the inner product of any of its queries with a vector x lies within
``r * |x|`` of that of p with x. A first pass over the data finds, for every
group, a score that enough vectors are sure to reach; a second one sends each
vector only to the groups where it may still reach that score. There, queries
and vectors are compared as matrices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinmorph.sources.raw import table_path

PIVOTS = 16
#: Queries compared together; a larger group is split.
QUERY_BLOCK = 2048
#: Parts of the data that a group's queries search independently.
PARTS = 16
#: Every how many-th vector is a query of the nightly search.
QUERY_STEP = 50
NEAREST = 5
SCALE = 256


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as a matrix; shorter vectors end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors, exact as far as 64 bits hold them."""
    if a.size and b.size and np.abs(a).max() * np.abs(b).max() * a.shape[1] >= 2**53:
        return a.astype(np.int64) @ b.astype(np.int64).T
    return (a @ b.T).astype(np.int64)


def _bounds(x: np.ndarray, pivots: np.ndarray, radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score that each vector can have with any query of each group, rounding allowed for."""
    middle, reach = x @ pivots.T, np.linalg.norm(x, axis=1)[:, None] * radii
    reach = reach + 1e-9 * (np.abs(middle) + reach) + 1e-6
    return middle - reach, middle + reach


def nearest(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "vector",
            pivots: int = PIVOTS) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` highest inner products of every query row.

    ``vectors`` has integer components as doubles. Candidates are all rows
    with another id than the query's; equal scores go to the smaller id.
    Rows with a NULL id, and vectors that are NULL or hold a NULL or
    non-finite component, take no part. Shorter vectors count as filled up
    with zeros. Repeated query rows are one query (of different vectors under
    one id, the smallest); repeated candidates each take a rank. With fewer
    than ``k`` candidates, all are returned.
    """
    session = vectors.sparkSession
    usable = F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    data = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          is_query.alias("is_query")).where(usable & F.col("id").isNotNull())
    queries = data.where("is_query").groupBy("id").agg(F.min("vector").alias("vector"))
    width = data.agg(F.max(F.size("vector"))).first()[0] or 0
    chosen = queries.orderBy(F.xxhash64("id")).limit(pivots).select("vector").toArrow()["vector"].combine_chunks()
    centres = _matrix(chosen, width)

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vector"), width)
            far = np.linalg.norm(x[:, None, :] - centres[None], axis=2)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(far.argmin(axis=1).astype(np.int32)), pa.array(far.min(axis=1))],
                                             [*batch.schema.names, "cell", "far"])

    empty = session.createDataFrame([], "query_id long, rank int, id long, score long").withColumnRenamed("id", id_col)
    if not len(centres):
        return empty
    grouped_queries = queries.mapInArrow(grouped, "id long, vector array<double>, cell int, far double")
    radii, blocks = np.full(len(centres), -1.0), np.ones(len(centres), np.int64)
    for r in grouped_queries.groupBy("cell").agg(F.max("far").alias("far"), F.count(F.lit(1)).alias("n")).collect():
        radii[r.cell], blocks[r.cell] = r.far, -(-r.n // QUERY_BLOCK)
    cells = np.flatnonzero(radii >= 0)

    def sure_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per group, the k + 1 ids with the highest sure scores that this task saw: one may be the query itself."""
        best: dict[int, dict[int, float]] = {int(c): {} for c in cells}
        for batch in batches:
            ids = batch.column("id").to_numpy()
            low, _ = _bounds(_matrix(batch.column("vector"), width), centres, radii)
            for c, held in best.items():
                for i in np.argsort(-low[:, c], kind="stable").tolist():
                    if len(held) > k and low[i, c] <= min(held.values()):
                        break
                    held[int(ids[i])] = max(low[i, c], held.get(int(ids[i]), -np.inf))
                    if len(held) > k + 1:
                        del held[min(held, key=held.get)]
        rows = [(c, i, s) for c, held in best.items() for i, s in held.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.int64()),
                                          pa.array([r[2] for r in rows], pa.float64())], ["cell", "id", "low"])

    sure = data.select("id", "vector").mapInArrow(sure_scores, "cell int, id long, low double").groupBy("cell", "id").agg(F.max("low").alias("low"))
    reached = np.full(len(centres), -np.inf)
    by_score = Window.partitionBy("cell").orderBy(F.desc("low"), "id")
    for r in sure.withColumn("n", F.row_number().over(by_score)).where(F.col("n") <= k + 1).groupBy("cell").agg(
            F.min("low").alias("low"), F.count(F.lit(1)).alias("n")).collect():
        reached[r.cell] = r.low if r.n == k + 1 else -np.inf

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector once for every block of queries that it may matter to."""
        for batch in batches:
            _, high = _bounds(_matrix(batch.column("vector"), width), centres, radii)
            for c in cells.tolist():
                rows = batch.take(pa.array(np.flatnonzero(high[:, c] >= reached[c])))
                for b in range(blocks[c]):
                    yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.full(len(rows), c, np.int32)), pa.array(np.full(len(rows), b, np.int64))],
                                                     ["id", "vector", "cell", "block"])

    block_count = F.element_at(F.array(*map(F.lit, blocks.tolist())), F.col("cell") + 1)
    asked = grouped_queries.select("id", "vector", "cell", F.pmod(F.xxhash64("id"), block_count).alias("block"),
                                   F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"), F.lit(0).alias("kind"))
    offered = data.select("id", "vector").mapInArrow(sent, "id long, vector array<double>, cell int, block long").withColumns(
        {"part": F.pmod(F.xxhash64("id", F.lit(1)), F.lit(PARTS)).cast("int"), "kind": F.lit(1)})
    together = asked.unionByName(offered).repartition("cell", "block", "part").sortWithinPartitions("cell", "block", "part", "kind")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Queries of a part come before its vectors, which pass by in batches; only the best so far are kept."""
        now, asked, ids = None, [], []
        best_score = best_id = np.zeros((0, 0), np.int64)

        def result() -> pa.RecordBatch:
            rows, places = np.nonzero(best_id != np.iinfo(np.int64).max)
            return pa.RecordBatch.from_arrays([pa.array(np.array(ids, np.int64)[rows]), pa.array(best_id[rows, places]), pa.array(best_score[rows, places])],
                                              ["query_id", "id", "score"])

        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("cell", "block", "part", "kind")], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                part, x = tuple(keys[a, :3].tolist()), _matrix(batch.column("vector").slice(a, b - a), width)
                own = batch.column("id").slice(a, b - a).to_numpy()
                if part != now:
                    if ids:
                        yield result()
                    now, asked, ids = part, np.zeros((0, width)), []
                    best_score = best_id = np.zeros((0, 0), np.int64)
                if keys[a, 3] == 0:
                    asked, ids = np.concatenate([asked, x]), ids + own.tolist()
                    best_score = np.full((len(ids), 0), 0, np.int64)
                    best_id = np.full((len(ids), 0), 0, np.int64)
                elif ids:
                    score, other = _products(asked, x), np.broadcast_to(own, (len(ids), len(own))).copy()
                    same = other == np.array(ids)[:, None]
                    score[same], other[same] = np.iinfo(np.int64).min, np.iinfo(np.int64).max
                    score, other = np.concatenate([best_score, score], axis=1), np.concatenate([best_id, other], axis=1)
                    order = np.lexsort((other, ~score))[:, :k]  # ~score falls as the score rises, without overflow
                    best_score, best_id = np.take_along_axis(score, order, 1), np.take_along_axis(other, order, 1)
        if ids:
            yield result()

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return together.mapInArrow(searched, "query_id long, id long, score long").withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def similar_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five closest embeddings to every 50th, over integer components."""
    rows = spark.read.parquet(table_path(source_dir, "embeddings")).select(
        "vec_id", F.transform("embedding", lambda x: F.when(
            F.isnan(x) | (F.abs(x) == float("inf")), x.cast("double")).otherwise(F.floor(x.cast("double") * SCALE).cast("double"))).alias("vector"))
    return nearest(rows, F.col("vec_id") % QUERY_STEP == 0, NEAREST)
