"""Connected components of an undirected graph held as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinmorph.sources.sinks import materialize_table, new_work_dir


def star_edges(memberships: DataFrame, group: str, member: str) -> DataFrame:
    """Links the members of each group without listing all pairs: every member
    is joined to the group's smallest member (a star), which keeps the same
    connected components with one edge per member."""
    pairs = memberships.where(F.col(group).isNotNull() & F.col(member).isNotNull()).select(group, member).distinct()
    centre = pairs.groupBy(group).agg(F.min(member).alias("__centre"))
    edges = pairs.join(centre, group).where(F.col(member) != F.col("__centre"))
    return edges.select(F.col(member).alias("src"), F.col("__centre").alias("dst"))


def _large_star(links: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.min("dst").alias("__near")).select(
        "src", F.least("src", "__near").alias("__root"))
    return both.where(F.col("dst") > F.col("src")).join(smallest, "src").select(
        F.col("dst").alias("src"), F.col("__root").alias("dst")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("src").agg(F.min("dst").alias("__root"))
    moved = links.join(smallest, "src").where(F.col("dst") != F.col("__root")).select(
        F.col("dst").alias("src"), F.col("__root").alias("dst"))
    return smallest.select("src", F.col("__root").alias("dst")).unionByName(moved).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(src, dst)``; the component
    is the smallest node of its connected set.

    Alternates large-star and small-star steps until the links form stars
    around the smallest nodes, which takes about log(n) rounds for a chain of
    n nodes. Each round is written and read back, so plans and size estimates
    stay small and a lost executor repeats one round only. Edges with a NULL
    end and self-links name no link and are ignored.
    """
    spark = edges.sparkSession
    work = new_work_dir(spark, "components")
    links = materialize_table(
        edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"), (
            F.col("src") != F.col("dst")).alias("__link")).where("__link").drop("__link").distinct(), f"{work}/0")
    before, step = None, 0
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if state == before:
            break
        before, step = state, step + 1
        links = materialize_table(_small_star(_large_star(links)), f"{work}/{step}")
    members = links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    roots = links.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return members.unionByName(roots)
