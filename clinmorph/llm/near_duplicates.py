"""Documents whose sets of word n-grams are similar, found exactly with PartEnum signatures.

The n-grams are hashed to bins, a fixed number per band of set sizes. Two sets
of n and more n-grams with a Jaccard similarity of at least s differ in at
most ``n * (1 - s) / s`` of them, and there are more non-empty bins than that.
So similar sets agree on the whole content of some bins, and each (bin,
content) is a signature. Since similar sets share not one but many signatures,
every set can do without its most widespread ones: common passages then bring
no unrelated documents together.

Sets that still share a signature are compared step by step. First each set
meets a few others, which joins large groups of copies into one. Then all sets
that are still apart are compared, so a group of copies is never expanded into
its pairs, yet no link between groups is missed. A sketch of each set, the
parities of its elements in ``SKETCH_BITS`` bins, differs from another's in at
most as many bits as the sets differ in elements, so most pairs that are not
similar are ruled out without their sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinmorph.llm.arrays import chunks, mixed, shingles, words
from clinmorph.operators.graph import connected_components
from clinmorph.sources.raw import table_path
from clinmorph.sources.sinks import materialize_table, new_work_dir

SHINGLE_WORDS = 5
#: Least similarity, as a percentage.
SIMILARITY = 75
#: Shingles whose signatures meet in one task.
PART_SHINGLES = 4_000_000
#: Others that each set meets first, and then, if it is still apart from sets around it.
MEETINGS = (2, 8)
#: Bits of a set's sketch.
SKETCH_BITS = 1024
#: A set's smallest signatures that travel with it to every other one.
FIRST_SIGNATURES = 32
#: Signatures that a task packs together.
PACKED_SIGNATURES = 500_000


def _sets(texts: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(row, sorted distinct shingle hashes)`` of every text."""
    for first, ends, data in chunks(texts):
        runs, offsets = shingles(*words(ends, data), n)
        for k in range(len(ends) - 1):
            yield first + k, np.unique(runs[offsets[k]:offsets[k + 1]])


def _set_key(shingle_set: np.ndarray) -> int:
    """One number for a whole set: equal sets have equal keys."""
    return int((mixed(shingle_set).sum(dtype=np.uint64) ^ np.uint64(len(shingle_set))).astype(np.int64))


def most_differences(size: int, similarity: int) -> int:
    """Elements that a set of ``size`` and a similar one can differ in."""
    return size * (100 - similarity) // similarity


def bins(band: int, similarity: int) -> int:
    """Bins for sets of 2**band to 2**(band + 1) elements: enough that more are filled than may differ."""
    largest = 2 << band
    return max(min(largest, 32), int(largest * 1.2 * (100 - similarity) / similarity))


def signatures(shingle_set: np.ndarray, similarity: int = SIMILARITY) -> list[tuple[int, np.ndarray]]:
    """``(spare, signatures)`` for the set's own size band, and for the next if similar sets can lie there.

    ``spare`` is how many of its most widespread signatures the set can do
    without. A set with too few filled bins signs its empty ones as well and
    can spare none.
    """
    size, out = len(shingle_set), []
    band = size.bit_length() - 1
    for b in (band, band + 1) if size * 100 >= (2 << band) * similarity else (band,):
        n = bins(b, similarity)
        bin_of = (mixed(shingle_set + np.uint64(b + 1)) % np.uint64(n)).astype(np.int64)
        content = np.zeros(n, np.uint64)
        np.add.at(content, bin_of, mixed(shingle_set ^ np.uint64(0x5BD1E995)))
        filled = np.bincount(bin_of, minlength=n) > 0
        spare = int(filled.sum()) - most_differences(size, similarity) - 1
        where = np.flatnonzero(filled) if spare >= 0 else np.arange(n)
        out.append((max(spare, 0), mixed(content[where] + mixed(where.astype(np.uint64) + np.uint64((b + 1) << 40)))))
    return out


def _signature_parts(docs: DataFrame, parts: int, n: int, similarity: int) -> DataFrame:
    """Signatures of every different set, packed per batch and part. Copies met by the same task are signed once."""

    def packed(keys: list[int], spares: list[int], found: list[np.ndarray]) -> pa.RecordBatch:
        owner = np.repeat(np.arange(len(keys)), [len(f) for f in found])
        found = np.concatenate(found)
        part = (found % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        owner, found, part = owner[order], found[order], part[order]
        cuts = np.searchsorted(part, np.arange(parts + 1))
        keys, spares = np.array(keys, np.int64), np.array(spares, np.int32)
        rows = []
        for p in np.flatnonzero(np.diff(cuts)).tolist():
            who, lengths = np.unique(owner[cuts[p]:cuts[p + 1]], return_counts=True)
            rows.append({"part": p, "keys": keys[who].tobytes(), "spares": spares[who].tobytes(),
                         "lengths": lengths.astype(np.int32).tobytes(), "found": found[cuts[p]:cuts[p + 1]].tobytes()})
        return pa.RecordBatch.from_pylist(rows, pa.schema([("part", pa.int32())] + [(c, pa.binary()) for c in ("keys", "spares", "lengths", "found")]))

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        keys, spares, found, held = [], [], [], 0
        for batch in batches:
            for _, own in _sets(batch.column("text"), n):
                key = _set_key(own)
                if len(own) and key not in seen:
                    seen.add(key)
                    for slot, (spare, values) in enumerate(signatures(own, similarity)):
                        keys.append(key)
                        spares.append(2 * spare + slot)
                        found.append(values)
                        held += len(values)
                if held >= PACKED_SIGNATURES:
                    yield packed(keys, spares, found)
                    keys, spares, found, held = [], [], [], 0
        if found:
            yield packed(keys, spares, found)

    return docs.select("text").mapInArrow(signed, "part int, keys binary, spares binary, lengths binary, found binary")


def _shared(rows: pa.Table) -> pa.Table:
    """Of one part, the signatures that several different sets have, with the number of these sets."""
    flat = lambda c, kind: np.concatenate([np.frombuffer(v.as_buffer(), kind) for v in rows.column(c)])
    lengths = flat("lengths", np.int32)
    key, spare, found = np.repeat(flat("keys", np.int64), lengths), np.repeat(flat("spares", np.int32), lengths), flat("found", np.uint64)
    order = np.lexsort((key, found))
    key, spare, found = key[order], spare[order], found[order]
    new = np.ones(len(key), bool)
    new[1:] = (found[1:] != found[:-1]) | (key[1:] != key[:-1])
    key, spare, found = key[new], spare[new], found[new]
    starts = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
    sharing = np.diff(np.append(starts, len(found)))
    sharing = np.repeat(sharing, sharing)
    kept = sharing > 1
    return pa.table({"signature": found[kept].view(np.int64), "key": key[kept], "slot": spare[kept] % 2,
                     "spare": spare[kept] // 2, "sharing": sharing[kept].astype(np.int64)})


def sketch(shingle_set: np.ndarray) -> bytes:
    """Parity of the number of elements in each of ``SKETCH_BITS`` bins."""
    odd = np.bincount((mixed(shingle_set + np.uint64(77)) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _may_be_similar(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, similarity: int) -> np.ndarray:
    """False only for sets that sizes or sketches (rows of 64-bit words) prove to differ in too many elements."""
    differ = np.maximum(np.bitwise_count(a ^ b).sum(axis=-1, dtype=np.int64), np.abs(size_a - size_b))
    return differ * (100 + similarity) <= (100 - similarity) * (size_a + size_b)


def _words(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint64).reshape(-1, SKETCH_BITS // 64)


def _plausible(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs ``(a, b)`` that sizes and sketches do not rule out."""
    one = lambda side: sets.select(F.col("key").alias(side), F.col("size").alias(f"size_{side}"), F.col("sketch").alias(f"sketch_{side}"))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            may = _may_be_similar(_words(batch.column("sketch_a")), _words(batch.column("sketch_b")),
                                  batch.column("size_a").to_numpy(), batch.column("size_b").to_numpy(), similarity)
            yield batch.select(["a", "b"]).filter(pa.array(may))

    return pairs.join(one("a"), "a").join(one("b"), "b").mapInArrow(kept, "a long, b long")


def _apart(placed: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Pairs that share a signature, belong to different components and may be similar.

    The sets of one signature meet in one task, as sketches; only what these cannot rule out leaves it. A pair that
    shares many signatures need not leave at each: it stays back where both sets name a smaller signature that they
    share. At the smallest that they share there is none, so every pair leaves at least once.
    """
    order = Window.partitionBy("key").orderBy("signature")
    firsts = placed.select("key", "signature", F.row_number().over(order).alias("place")).where(
        F.col("place") <= FIRST_SIGNATURES).groupBy("key").agg(F.collect_list("signature").alias("firsts"))
    rows = placed.join(sets.select("key", "size", "sketch").join(firsts, "key"), "key").select(
        "signature", "key", "component", "size", "sketch", "firsts")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch]).combine_chunks()
            signature = table.column("signature").to_numpy()
            cut = int(np.searchsorted(signature == signature[-1], True))  # the last signature may go on
            yield from pairs(table.slice(0, cut))
            rest = table.slice(cut)
        if rest is not None:
            yield from pairs(rest)

    def pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if not len(table):
            return
        signature, key, component, size = (table.column(c).to_numpy() for c in ("signature", "key", "component", "size"))
        words, found = _words(table.column("sketch")), []
        lists = table.column("firsts").combine_chunks()
        firsts = np.full((len(key), FIRST_SIGNATURES), np.iinfo(np.int64).max)
        firsts[np.arange(FIRST_SIGNATURES) < lists.value_lengths().to_numpy()[:, None]] = lists.flatten().to_numpy()
        cuts = [0, *(np.flatnonzero(signature[1:] != signature[:-1]) + 1).tolist(), len(key)]
        for first, end in zip(cuts, cuts[1:]):
            for i in range(first, end - 1):
                later = np.arange(i + 1, end)[component[i + 1:end] != component[i]]
                later = later[_may_be_similar(words[later], words[i], size[later], size[i], similarity)]
                if len(later):
                    later = later[~np.isin(firsts[later], firsts[i][firsts[i] < signature[i]]).any(axis=1)]
                found.append(np.stack([np.minimum(key[later], key[i]), np.maximum(key[later], key[i])], axis=1))
        found = np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 0].copy()), pa.array(found[:, 1].copy())], ["a", "b"])

    return rows.repartition("signature").sortWithinPartitions("signature").mapInArrow(compared, "a long, b long").distinct()


def _linked(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets are similar."""
    left = sets.select(F.col("key").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("key").alias("b"), F.col("shingles").alias("right"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y in zip(batch.column("left"), batch.column("right")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]))
                same = int((both[1:] == both[:-1]).sum())
                kept.append(100 * same >= similarity * (len(x) + len(y) - same))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(compared, "a long, b long")


def group_near_duplicates(docs: DataFrame, n: int = SHINGLE_WORDS, similarity: int = SIMILARITY, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id)`` per document.

    A document's set has its distinct runs of ``n`` words (A-Z as a-z), or all
    its words as one run if it has fewer. Documents whose sets have a Jaccard
    similarity of at least ``similarity`` percent are linked, and
    ``component_id`` is the smallest id that links reach, a document's own
    included. NULL texts and texts without words have no shingles and no
    links. Repeated rows are copies of each other; a row with a NULL id gets
    its copies' component but never names one, and a text that only such rows
    hold links nothing.
    """
    work = new_work_dir(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(own), _set_key(own)) for _, own in _sets(batch.column("text"), n)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *[pa.array(x, pa.int64()) for x in (zip(*found) if found else ((), ()))]],
                                             ["id", "size", "key"])

    sizes = materialize_table(texts.mapInArrow(measured, "id long, size long, key long"), f"{work}/sizes")
    parts = max(64, -(-(sizes.agg(F.sum("size")).first()[0] or 0) // PART_SHINGLES))
    shared = _signature_parts(texts, parts, n, similarity).groupBy("part").applyInArrow(
        _shared, "signature long, key long, slot int, spare int, sharing long")
    widest = Window.partitionBy("key", "slot").orderBy(F.desc("sharing"), "signature")
    members = shared.withColumn("place", F.row_number().over(widest)).where("place > spare").select("signature", "key")
    members = materialize_table(members, f"{work}/members")

    # Sets to compare are made again from the texts of one document each. A bit map of fixed
    # size passes over most other texts early; the join decides.
    owners = members.select("key").distinct().join(sizes.where("size > 0").groupBy("key").agg(F.min("id").alias("id")), "key")
    owners = materialize_table(owners.where("id IS NOT NULL"), f"{work}/owners")
    wanted = F.pmod(F.xxhash64("id"), F.lit(1 << 24))
    places = owners.select(F.shiftright(wanted, 15).alias("block"), F.pmod(wanted, F.lit(1 << 15)).alias("bit")).groupBy("block").agg(
        F.bitmap_construct_agg("bit").alias("bits"))
    bits = np.zeros((512, 4096), np.uint8)
    for r in places.collect():  # at most 512 rows of 4 kB
        bits[r.block] = np.frombuffer(r.bits, np.uint8)
    bits = docs.sparkSession.sparkContext.broadcast(bits.ravel())

    def rebuilt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("place").to_numpy()
            batch = batch.filter(pa.array(bits.value[place >> 3] >> (place & 7) & 1 == 1))
            ids, made = batch.column("id"), [(row, own) for row, own in _sets(batch.column("text"), n) if len(own)]
            yield pa.RecordBatch.from_arrays([ids.take(pa.array([row for row, _ in made], pa.int64())), pa.array([_set_key(own) for _, own in made], pa.int64()),
                                              pa.array([len(own) for _, own in made], pa.int64()), pa.array([sketch(own) for _, own in made], pa.binary()),
                                              pa.array([own.tobytes() for _, own in made], pa.binary())], ["id", "key", "size", "sketch", "shingles"])

    sets = texts.where("id IS NOT NULL").withColumn("place", wanted).select("id", "place", "text").mapInArrow(rebuilt, "id long, key long, size long, sketch binary, shingles binary")
    sets = materialize_table(sets.join(owners.hint("merge"), ["id", "key"]).dropDuplicates(["key"]), f"{work}/sets")

    placed, links = members.withColumn("component", F.col("key")), None
    for step, meetings in enumerate(MEETINGS):
        centre = placed.groupBy("signature").agg(F.min_by(F.struct("key", "component"), F.xxhash64("key", "signature")).alias("centre"))
        turn = Window.partitionBy("key").orderBy("signature")
        pairs = placed.join(centre, "signature").where(F.col("component") != F.col("centre.component")).withColumn(
            "turn", F.row_number().over(turn)).where(F.col("turn") <= meetings).select(
            F.least("key", "centre.key").alias("a"), F.greatest("key", "centre.key").alias("b")).distinct()
        found = materialize_table(_linked(_plausible(pairs, sets, similarity), sets, similarity), f"{work}/links-{step}")
        links = found if links is None else links.unionByName(found)
        groups = connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
        placed = placed.drop("component").join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn(
            "component", F.coalesce("component", "key"))
        apart = placed.groupBy("signature").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
        placed = materialize_table(placed.join(apart.select("signature"), "signature"), f"{work}/apart-{step}")
    links = links.unionByName(materialize_table(_linked(_apart(placed, sets, similarity), sets, similarity), f"{work}/links"))

    smallest = materialize_table(sizes.where("size > 0").groupBy("key").agg(F.min("id").alias("first")), f"{work}/first")
    edges = links.join(smallest.select(F.col("key").alias("a"), F.col("first").alias("src")), "a").join(
        smallest.select(F.col("key").alias("b"), F.col("first").alias("dst")), "b")
    components = connected_components(edges.select("src", "dst")).withColumnRenamed("node", "first")
    named = smallest.join(components, "first", "left").select("key", F.coalesce("component", "first").alias("component_id"))
    return sizes.join(named, "key", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups all documents by near-duplicate links."""
    return group_near_duplicates(spark.read.parquet(table_path(source_dir, "documents")))
