"""Ranked search: the documents that share the most telling words with each query text.

Rare terms weigh more, and further occurrences and longer documents add less.
The best documents are found by walking two trees at once, one over queries
and one over documents. A node holds, for every term, the largest weight below
it, so one product bounds all scores between two nodes. Where that bound stays
below the weakest result that each of these queries already has, the whole
batch is passed over; the result is the same as if every score were computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinmorph.llm.arrays import PUNCTUATION, chunks, words
from clinmorph.sources.raw import table_path
from clinmorph.sources.sinks import materialize_table, new_work_dir

RESULTS = 50
#: Queries are searched for in blocks of at most this many different terms, so what every task holds is bounded.
BLOCK_TERMS = 1 << 14
#: Documents compared at once fill a table of about this many numbers.
TABLE_CELLS = 1 << 22
#: Queries and documents under the lowest and the next nodes of their trees.
QUERY_NODES = (8, 32)
DOCUMENT_NODES = (16, 128)
#: Terms whose products are summed as doubles, which stay exact for so many.
EXACT_TERMS = 1 << 17


def _blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """``(ids, distinct terms)`` of the queries, block by block."""
    ids, terms, held = [], [], 0
    rows = queries.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")).where("text IS NOT NULL")
    for row in rows.distinct().toLocalIterator():
        own = np.unique(words(np.array([0, len(row.text)]), np.frombuffer(row.text, np.uint8), PUNCTUATION)[0])
        if ids and held + len(own) > BLOCK_TERMS:
            yield ids, terms
            ids, terms, held = [], [], 0
        if len(own):
            ids.append(row.id)
            terms.append(own)
            held += len(own)
    if ids:
        yield ids, terms


def _vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Each document's number of terms, and how often it has those of the vocabulary."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, ends, data in chunks(batch.column("text")):
                found, starts = words(ends, data, PUNCTUATION)
                place = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
                owner = np.repeat(np.arange(len(ends) - 1), np.diff(starts))
                known = vocabulary[place] == found
                pairs, times = np.unique(owner[known] * len(vocabulary) + place[known], return_counts=True)
                cuts = np.searchsorted(pairs, np.arange(len(ends)) * len(vocabulary)).tolist()
                terms, times = (pairs % len(vocabulary)).astype(np.uint32), times.astype(np.uint32)
                parts = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("id")[first:first + len(ends) - 1], pa.array(np.diff(starts)), parts(terms), parts(times)],
                                                 ["id", "size", "terms", "times"])

    return docs.mapInArrow(counted, "id long, size long, terms binary, times binary")


def _holders(vectors: DataFrame, n_terms: int) -> np.ndarray:
    """The number of documents that hold each term."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_terms, np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.uint32), minlength=n_terms)
        yield pa.RecordBatch.from_pydict({"term": np.flatnonzero(held), "held": held[held > 0]})

    out = np.zeros(n_terms, np.int64)
    for row in vectors.select("terms").mapInArrow(counted, "term long, held long").groupBy("term").agg(F.sum("held").alias("held")).collect():
        out[row.term] = row.held
    return out


def tree_order(vectors: np.ndarray, leaf: int) -> np.ndarray:
    """An order of the rows in which runs of ``leaf`` rows, and runs of such runs, are alike.

    Each set is halved by which of two unlike members its rows resemble more.
    """
    out, open_sets = [], [np.arange(len(vectors))]
    while open_sets:
        rows = open_sets.pop()
        if len(rows) <= leaf:
            out.append(rows)
            continue
        one = rows[np.argmin(vectors[rows] @ vectors[rows[0]])]
        other = rows[np.argmin(vectors[rows] @ vectors[one])]
        rows = rows[np.argsort(vectors[rows] @ (vectors[other] - vectors[one]), kind="stable")]
        middle = -(-len(rows) // (2 * leaf)) * leaf
        open_sets += [rows[middle:], rows[:middle]]
    return np.concatenate(out) if out else np.zeros(0, np.int64)


def _maxima(vectors: np.ndarray, width: int) -> np.ndarray:
    """The largest value of every coordinate in successive runs of ``width`` rows."""
    return np.maximum.reduceat(vectors, np.arange(0, len(vectors), width), axis=0)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of all rows of ``a`` with all of ``b``."""
    return sum((a[:, k:k + EXACT_TERMS] @ b[:, k:k + EXACT_TERMS].T).astype(np.int64) for k in range(0, a.shape[1], EXACT_TERMS))


class _Search:
    """The best documents so far for the queries of a block."""

    def __init__(self, queries: np.ndarray, results: int):
        self.order = tree_order(queries, QUERY_NODES[0])
        self.queries, self.results = queries[self.order], results
        self.nodes = [_maxima(self.queries, width) for width in QUERY_NODES]
        self.weakest = np.ones(len(queries), np.int64)  # a score that a new result must reach
        self.best = np.zeros((3, 0), np.int64)  # query, document, score

    def add(self, ids: np.ndarray, documents: np.ndarray) -> None:
        order = tree_order(documents, DOCUMENT_NODES[0])
        ids, documents = ids[order], documents[order]
        low, high = (_maxima(documents, width) for width in DOCUMENT_NODES)
        needed = [np.minimum.reduceat(self.weakest, np.arange(0, len(self.weakest), width)) for width in QUERY_NODES]
        batches, found = _products(high, self.nodes[1]) >= needed[1], []
        for wide in np.flatnonzero(batches.any(axis=1)).tolist():
            below = slice(wide * DOCUMENT_NODES[1] // DOCUMENT_NODES[0], (wide + 1) * DOCUMENT_NODES[1] // DOCUMENT_NODES[0])
            nodes = np.flatnonzero(np.repeat(batches[wide], QUERY_NODES[1] // QUERY_NODES[0])[:len(self.nodes[0])])
            near = _products(low[below], self.nodes[0][nodes]) >= needed[0][nodes]
            for narrow in np.flatnonzero(near.any(axis=1)).tolist():
                first = (below.start + narrow) * DOCUMENT_NODES[0]
                asked = (nodes[near[narrow]][:, None] * QUERY_NODES[0] + np.arange(QUERY_NODES[0])).ravel()
                asked = asked[asked < len(self.queries)]
                scores = _products(documents[first:first + DOCUMENT_NODES[0]], self.queries[asked])
                doc, query = np.nonzero(scores >= self.weakest[asked])
                found.append(np.stack([asked[query], ids[first + doc], scores[doc, query]]))
        if found:
            self._keep(np.concatenate([self.best, *found], axis=1))

    def _keep(self, rows: np.ndarray) -> None:
        rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        starts = np.searchsorted(rows[0], np.arange(len(self.queries)))
        place = np.arange(rows.shape[1]) - starts[rows[0]]
        last = place == self.results - 1
        self.weakest[rows[0][last]] = rows[2][last]
        self.best = rows[:, place < self.results]


def _search(vectors: DataFrame, ids: list[int], terms: list[np.ndarray], vocabulary: np.ndarray, results: int) -> DataFrame:
    size = vectors.agg(F.count(F.when(F.col("size") > 0, 1)).alias("n"), F.coalesce(F.sum("size"), F.lit(0)).alias("terms")).first()
    weights = np.array([floor(1000 * log((2 * size.n + 2) / (2 * held + 1))) for held in _holders(vectors, len(vocabulary)).tolist()])
    n_docs, all_terms = size.n, max(size.terms, 1)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = np.zeros((len(ids), len(vocabulary)))
        for k, own in enumerate(terms):
            place = np.searchsorted(vocabulary, own)
            queries[k, place] = weights[place]
        search, rows = _Search(queries, results), max(DOCUMENT_NODES[0], TABLE_CELLS // len(vocabulary))
        for batch in batches:
            for first in range(0, batch.num_rows, rows):
                part = batch.slice(first, rows)
                flat = lambda c: np.frombuffer(b"".join(part.column(c).to_pylist()), np.uint32).astype(np.int64)
                owner = np.repeat(np.arange(part.num_rows), [len(t) // 4 for t in part.column("terms").to_pylist()])
                length = 50 + 50 * part.column("size").to_numpy() * n_docs // all_terms
                times, documents = flat("times"), np.zeros((part.num_rows, len(vocabulary)))
                documents[owner, flat("terms")] = 1_000_000_000 * times // (1000 * times + 20 * length[owner])
                search.add(part.column("id").to_numpy(), documents)
        query, doc, score = search.best
        query = search.order[query]
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array([ids[q] for q in query.tolist()], pa.int64()), pa.array(doc), pa.array(score)],
                                         ["query", "item", "id", "score"])

    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = vectors.where("id IS NOT NULL").mapInArrow(searched, "query long, item long, id long, score long")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= results)


def search_documents(docs: DataFrame, queries: DataFrame, results: int = RESULTS, id_col: str = "doc_id", text_col: str = "text",
                     query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """``(query id, rank, id, score)``: the ``results`` best documents for each query text.

    Every document is searched, over its whole text. A query that shares terms
    with fewer documents has fewer results; a NULL text has no terms. Equal
    scores are ranked by id. Repeated documents are ranked one after the
    other, repeated queries are one query, and a document without an id counts
    in the statistics but is never a result. Other columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    work, found = new_work_dir(spark, "search"), None
    for number, (ids, terms) in enumerate(_blocks(queries, query_id_col, query_text_col)):
        vocabulary = np.unique(np.concatenate(terms))
        vectors = materialize_table(_vectors(texts, vocabulary), f"{work}/{number}")
        block = _search(vectors, ids, terms, vocabulary, results).select(
            F.col("item").alias(query_id_col), F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_col), "score")
        found = block if found is None else found.unionByName(block)
    return found if found is not None else spark.createDataFrame([], f"`{query_id_col}` long, rank int, `{id_col}` long, score long")


def documents_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that are most like each benchmark item."""
    return search_documents(spark.read.parquet(table_path(source_dir, "documents")), spark.read.parquet(table_path(source_dir, "benchmark")))
