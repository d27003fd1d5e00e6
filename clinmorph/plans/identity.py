"""Identity linkage across billing records."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinmorph.operators.graph import connected_components, star_edges
from clinmorph.sources.sinks import materialize_table, new_work_dir


def slip_identity_clusters(facility_charges: DataFrame) -> DataFrame:
    """Patient identifiers linked, directly or through chains, by shared facility charge slips.

    One row per identifier in a linked group of two or more, with the group's
    smallest identifier as ``cluster_id`` and the group size.
    """
    edges = star_edges(facility_charges, "charge_slip_number", "int_pat_id")
    components = connected_components(edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component").where(F.col("cluster_size") >= 2).select(
        F.col("node").alias("pat_id"), F.col("component").alias("cluster_id"), "cluster_size")


def current_patients(patient_merge: DataFrame, patient: DataFrame) -> DataFrame:
    """Where the records of merged identifiers belong now: ``pat_id``, ``current_pat_id``, ``merges``.

    Follows each retired identifier that is absent from ``patient`` to the
    first survivor present there, over any number of merges. Every round
    doubles the merges followed, so a chain of n merges takes about log(n)
    rounds; each is written and read back. Chains that end elsewhere or
    circle lead to no patient and have no row. Should an identifier be retired
    twice, its smallest survivor counts.
    """
    spark = patient.sparkSession
    work = new_work_dir(spark, "merges")
    present = patient.select(F.col("pat_id").alias("__present")).distinct()
    step = patient_merge.where("retired_pat_id IS NOT NULL AND surviving_pat_id IS NOT NULL").groupBy(
        F.col("retired_pat_id").alias("pat_id")).agg(F.min("surviving_pat_id").alias("current_pat_id"))
    step = step.join(present, F.col("pat_id") == F.col("__present"), "left_anti")
    paths = materialize_table(
        step.join(present, F.col("current_pat_id") == F.col("__present"), "left").select(
            "pat_id", "current_pat_id", F.lit(1).cast("long").alias("merges"),
            F.col("__present").isNotNull().alias("arrived")), f"{work}/0")
    links, followed, number = paths.count(), 1, 0
    # A path longer than the number of merges runs in a circle.
    while followed <= links and paths.where("NOT arrived").limit(1).count():
        onward = paths.select(F.col("pat_id").alias("__at"), F.col("current_pat_id").alias("__next"),
                              F.col("merges").alias("__more"), F.col("arrived").alias("__arrived"))
        moved = paths.where("NOT arrived").join(onward, F.col("current_pat_id") == F.col("__at")).select(
            "pat_id", F.col("__next").alias("current_pat_id"), (F.col("merges") + F.col("__more")).alias("merges"),
            F.col("__arrived").alias("arrived"))
        followed, number = followed * 2, number + 1
        paths = materialize_table(paths.where("arrived").unionByName(moved), f"{work}/{number}")
    return paths.where("arrived").drop("arrived")


#: Tables that name a patient directly.
PATIENT_TABLES = ("patient_race", "visit", "problem")


def reattached_tables(raw: dict[str, DataFrame], current: DataFrame, location: str) -> dict[str, DataFrame]:
    """Writes copies of the tables that name patients, merged identifiers replaced by the current ones."""
    found, out = current.select(F.col("pat_id").alias("__merged"), "current_pat_id"), {}
    for name in PATIENT_TABLES:
        rows = raw[name]
        copy = rows.join(found, rows["pat_id"] == found["__merged"], "left").select(
            *[F.coalesce("current_pat_id", rows[c]).alias(c) if c == "pat_id" else rows[c] for c in rows.columns])
        out[name] = materialize_table(copy, os.path.join(location, f"{name}.parquet"))
    return out


def merged_patient_report(raw: dict[str, DataFrame], current: DataFrame) -> DataFrame:
    """Per identifier that ``patient`` lacks: the patient it belongs to now, if any, and its rows in each table."""
    names = {"race": "patient_race", "visit": "visit", "problem": "problem"}
    parts = [raw[table].where("pat_id IS NOT NULL").groupBy("pat_id").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "table", F.lit(name)) for name, table in names.items()]
    counts = reduce(DataFrame.unionByName, parts).groupBy("pat_id").agg(
        *[F.coalesce(F.sum(F.when(F.col("table") == name, F.col("n"))), F.lit(0)).cast("long").alias(f"{name}_rows")
          for name in names])
    absent = counts.join(raw["patient"].select("pat_id"), "pat_id", "left_anti")
    return absent.join(current, "pat_id", "left").select(
        "pat_id", "current_pat_id", "merges", *[f"{name}_rows" for name in names])
