"""Mixing text sources to target weights by apportioning equal blocks of words.

The mix is as long as the corpus. It is cut into equal blocks, and the
Sainte-Lague method (each next block goes to the highest quotient
``target / (2 * blocks so far + 1)``) gives every source, and then every hash
shard of a source, a whole number of blocks. A shard fills its quota from its
own documents in a seeded order, repeating them when the quota is longer than
the shard. Shards are independent, so a source that holds most documents is
spread over as many tasks as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinmorph.sources.raw import table_path
from clinmorph.sources.sinks import materialize_table, new_work_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code-point order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
#: A document is repeated at most this often.
MAX_REPEATS = 3
BLOCK_WORDS = 64
#: A source has as many hash shards as leave each at least this many blocks, but at most ``SHARDS``, a power of two.
SHARD_BLOCKS = 64
SHARDS = 1024
SEED = 20


def apportion(shares: DataFrame, votes: str, seats: str, order: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``quota``: the ``seats`` of each group ``by``, apportioned by Sainte-Lague.

    ``seats`` is a column that is constant in a group; equal quotients go by
    ``order``. With n rows in a group, scaling the votes to ``seats - n / 2``
    and rounding awards only seats that are certain, and scaling to
    ``seats + n / 2`` names all that are possible. Only the seats between
    these bounds (at most 3n) are ranked, however many seats there are.
    """
    group = Window.partitionBy(*by)
    bounds = shares.withColumn("__n", F.count(F.lit(1)).over(group)).withColumn("__votes", F.sum(votes).over(group))
    scaled = lambda sign: F.coalesce(F.floor(F.greatest(F.lit(0.0), F.try_divide(
        (F.col(seats) + sign * F.col("__n") / 2) * F.col(votes), F.col("__votes"))) * (1 + sign * 1e-13) + 0.5), F.lit(0))
    bounds = bounds.withColumn("__sure", scaled(-1)).withColumn("__most", F.greatest(scaled(1), "__sure"))
    bounds = bounds.withColumn("__left", F.col(seats) - F.sum("__sure").over(group))
    rank = Window.partitionBy(*by).orderBy(F.desc("__quotient"), F.col(order).asc_nulls_last(), "__seat")
    # The seat before the first open one stands for the row itself, so rows without open seats stay.
    ranked = bounds.withColumn("__seat", F.explode(F.sequence(F.col("__sure") - 1, F.col("__most"))))
    ranked = ranked.withColumn("__quotient", F.when(
        F.col("__seat") >= F.col("__sure"), F.col(votes) / (2 * F.col("__seat") + 1)))
    ranked = ranked.withColumn("__won", F.col("__quotient").isNotNull() & (F.row_number().over(rank) <= F.col("__left")))
    return ranked.groupBy(*shares.columns).agg(
        (F.max("__sure") + F.count(F.when(F.col("__won"), 1))).alias("quota"))


def source_targets(sources: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Adds ``target`` words to ``(source, source_size)``, one row per source.

    Targets share the sum of all sizes by weight; none exceeds ``max_repeats``
    times its source's size, and the excess is shared again by weight. With
    sources sorted by the level at which they reach their limit, that final
    level is the highest of the levels that result when the first 0, 1, 2, ...
    of them are held at their limits.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    pick = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    sources = sources.withColumn("__weight", pick).withColumn("__limit", F.lit(max_repeats) * F.col("source_size"))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("__limit") / F.col("__weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    held = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    level = (F.sum("source_size").over(everything) - held("__limit")) / (F.sum("__weight").over(everything) - held("__weight"))
    return sources.withColumn("__level", level).withColumn(
        "target", F.least(F.col("__limit").cast("double"), F.col("__weight") * F.max("__level").over(everything))).drop(
        "__weight", "__limit", "__level")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, max_repeats: int = MAX_REPEATS,
                block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = SEED, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``(id, source, size, source_size, target, taken)`` per document.

    ``size`` counts the document's words and ``taken`` the words that the mix
    takes from it, repeats included: at most ``max_repeats * size``, and for
    the document at the end of a shard's quota possibly only its first words.
    A NULL text has size 0; a NULL source is a source of its own; repeated
    rows count as documents of their own. Other columns are not read. The
    same seed gives the same mix. Texts are read once: sizes are stored.
    """
    spark = docs.sparkSession
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sized = materialize_table(sized, new_work_dir(spark, "mixture")).withColumn(
        "key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).withColumn(
        "place", F.xxhash64(F.lit(seed), "id")).withColumn("shard", F.pmod(F.col("place"), F.lit(shards)))
    cells = sized.groupBy("key", "shard").agg(F.first("source").alias("source"), F.sum("size").alias("cell_size"))
    sources = source_targets(cells.groupBy("key").agg(
        F.first("source").alias("source"), F.sum("cell_size").alias("source_size")), weights, max_repeats)
    sources = sources.withColumn("blocks", F.round(F.sum("source_size").over(Window.partitionBy()) / block_words))
    quotas = apportion(sources, "target", "blocks", "source").drop("blocks", "source").withColumnRenamed("quota", "blocks")
    # Every cell belongs to one of the source's own shards, which are fewer for a small source.
    fitting = F.greatest(F.lit(1), F.floor(F.col("source_size") / (SHARD_BLOCKS * block_words)))
    own_shards = F.least(F.lit(shards), F.pow(F.lit(2), F.floor(F.log2(fitting)))).cast("long")
    cells = materialize_table(cells.drop("source").join(quotas, "key").withColumn("cell", F.col("shard")).withColumn(
        "shard", F.col("cell") % own_shards), new_work_dir(spark, "mixture-cells"))
    per_shard = cells.groupBy("key", "shard", "source_size", "target", "blocks").agg(F.sum("cell_size").alias("shard_size"))
    quotas = apportion(per_shard, "shard_size", "blocks", "shard", ("key",)).join(cells.select("key", "shard", "cell"), ["key", "shard"])
    sized = sized.withColumnRenamed("shard", "cell")
    in_shard = Window.partitionBy("key", "shard").orderBy("place", "id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    most = max_repeats * F.col("shard_size")
    filled = F.when(F.col("target") < max_repeats * F.col("source_size"), F.least(F.col("quota") * block_words, most)).otherwise(most)
    placed = sized.join(quotas, ["key", "cell"]).withColumn("end", F.sum("size").over(in_shard)).withColumn("filled", filled.cast("long"))
    rounds = F.coalesce(F.floor(F.try_divide("filled", "shard_size")), F.lit(0))
    rest = F.col("filled") - rounds * F.col("shard_size")
    part = F.greatest(F.lit(0), F.least(F.col("end"), rest) - (F.col("end") - F.col("size")))
    return placed.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
                         (rounds * F.col("size") + part).cast("long").alias("taken"))


def corpus_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mix of all documents: how many words it takes from each."""
    return mix_sources(spark.read.parquet(table_path(source_dir, "documents")))
