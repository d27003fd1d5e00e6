"""Loads on top of earlier loads.

A warehouse that receives its extract in parts keeps, in a private folder, the
raw rows and the crosswalks of every load, and in a research folder the ten
research tables. Each load adds its part and brings the research tables up to
date. Between two loads, patients can withdraw.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinmorph.operators.versions import latest_version, update_table
from clinmorph.plans.codemaps import require_single_valued
from clinmorph.plans.load import CdmLoad
from clinmorph.sources.schemas import CDM_TABLES, CROSSWALK
from clinmorph.sources.sinks import child_names, materialize_table, new_work_dir, write_table

#: Generated row numbers, which say nothing about a row's content.
ROW_NUMBERS = {"diagnosis": "diagnosisid", "vital": "vitalid", "procedures": "proceduresid",
               "prescribing": "prescribingid", "lab_result": "lab_result_cm_id", "condition": "conditionid"}


def _rows_so_far(spark: SparkSession, private_dir: str, table: str, number: int) -> DataFrame:
    """Raw rows of all loads up to this one. A code map is sent whole, so the latest counts."""
    location = os.path.join(private_dir, "raw", table)
    rows = spark.read.parquet(location)
    return rows.where(rows["load"] == number if table == "code_map" else rows["load"] <= number).drop("load")


def _steps(spark: SparkSession, location: str, number: int) -> list[int]:
    """Numbers of the loads and withdrawals stored in a folder, in order; fails if one is later than ``number``."""
    found = sorted(int(n.split("=", 1)[1]) for n in child_names(spark, location) if n.startswith("load="))
    if found and found[-1] > number:
        raise ValueError(f"load {number} is older than a stored load")
    return found


def _withdrawn(spark: SparkSession, private_dir: str) -> DataFrame | None:
    """Source identifiers of all patients who have withdrawn so far."""
    location = os.path.join(private_dir, "withdrawn")
    return spark.read.parquet(location).select("pat_id").distinct() if child_names(spark, location) else None


def add_load(spark: SparkSession, raw: dict[str, DataFrame], number: int, research_dir: str, private_dir: str,
             secret: str, site_id: str, external_maps: dict[str, DataFrame] | None = None) -> DataFrame:
    """Adds load ``number`` (1, 2, ...) and returns how each research table changed.

    ``raw`` holds the rows that this load brings. Patients, visits and
    providers of earlier loads keep their research IDs and date offsets.
    Tables are computed over the rows of all loads, so later rows can also
    change or withdraw earlier results, such as procedures of a charge slip
    that turns out to be shared. Patients who have withdrawn stay out, but
    their charges still count when slips are judged. The code maps are checked before a research
    table is touched. A load that stopped part way is completed by repeating
    it; repeating the latest load changes nothing.

    One row per research table: ``first_rows`` before the load, ``added_rows``
    and ``removed_rows`` (a changed row is one of each), ``row_count`` after.
    """
    if os.path.abspath(research_dir) == os.path.abspath(private_dir):
        raise ValueError("raw rows and crosswalks must be stored apart from the research tables")
    keys = os.path.join(private_dir, "crosswalks")
    loads = _steps(spark, keys, number)
    for table, rows in raw.items():
        write_table(rows, os.path.join(private_dir, "raw", table, f"load={number}"))
    earlier = [n for n in loads if n < number]
    load = CdmLoad(spark, private_dir, secret, site_id, crosswalk_dir=os.path.join(keys, f"load={number}"),
                   raw={table: _rows_so_far(spark, private_dir, table, number) for table in raw},
                   external_maps=external_maps,
                   earlier_crosswalks=os.path.join(keys, f"load={max(earlier)}") if earlier else None,
                   withdrawn=_withdrawn(spark, private_dir))
    require_single_valued(load.maps.table, ("enc_type",))
    for name in CROSSWALK:
        getattr(load, name)()
    changes = [(name, *update_table(os.path.join(research_dir, name), load.table(name, numbered=False), secret,
                                    ROW_NUMBERS.get(name)).values()) for name in CDM_TABLES]
    return spark.createDataFrame(
        changes, "table_name string, first_rows bigint, added_rows bigint, removed_rows bigint, row_count bigint")


def withdraw_patients(spark: SparkSession, patients: DataFrame, number: int, research_dir: str,
                      private_dir: str) -> DataFrame:
    """Takes the patients in ``patients(pat_id)`` out of the crosswalks and research tables, for good.

    The withdrawal takes the place of a load, with the next ``number``. It
    removes every research row of these patients and of their visits; all
    other rows keep their IDs and row numbers. The list is kept, so that later
    loads leave these patients out. Unknown and repeated patients change
    nothing. A withdrawal that stopped part way is completed by repeating it.

    The state before stays in the folders of earlier loads and earlier table
    versions, for whoever runs the store to delete. So do the raw rows, which
    are needed to judge the charge slips of other patients.

    One row per research table, and for the crosswalks of patients and
    encounters: ``removed_rows`` and ``row_count``, the rows left.
    """
    keys = os.path.join(private_dir, "crosswalks")
    earlier = [n for n in _steps(spark, keys, number) if n < number]
    if not earlier:
        raise ValueError("there is no load to withdraw from")
    gone = materialize_table(patients.select("pat_id").where("pat_id IS NOT NULL").distinct(),
                             os.path.join(private_dir, "withdrawn", f"load={number}"))
    visits = spark.read.parquet(os.path.join(private_dir, "raw", "visit")).join(gone, "pat_id", "left_semi").select(
        F.col("pat_enc_csn_id").alias("encounterid_ide")).distinct()
    leaving = {"patient_crosswalk": gone.withColumnRenamed("pat_id", "patid_ide"), "encounter_crosswalk": visits}
    removed_ids, report = {}, []
    for name in CROSSWALK:
        before = spark.read.parquet(os.path.join(keys, f"load={earlier[-1]}", name))
        source_key, research_id = before.columns[:2]
        rows = before
        if name in leaving:
            # Stored, so that Spark knows how few they are and need not shuffle whole tables for them.
            gone_keys = materialize_table(before.join(leaving[name], source_key, "left_semi").select(source_key, research_id),
                                          os.path.join(new_work_dir(spark, "withdrawal"), name))
            rows = before.join(gone_keys.select(source_key), source_key, "left_anti")
            removed_ids[research_id] = gone_keys.select(research_id)
        left = materialize_table(rows, os.path.join(keys, f"load={number}", name)).count()
        if name in leaving:
            report.append((name, before.count() - left, left))
    for name in CDM_TABLES:
        current, following = latest_version(spark, os.path.join(research_dir, name))
        stored = spark.read.parquet(current)
        rows = stored
        for research_id, ids in removed_ids.items():
            if research_id in stored.columns:
                rows = rows.join(ids, research_id, "left_anti")
        before, left = stored.count(), rows.count()
        if left < before:
            write_table(rows.select(*stored.columns), following)
        report.append((name, before - left, left))
    return spark.createDataFrame(report, "table_name string, removed_rows bigint, row_count bigint")


def research_table(spark: SparkSession, research_dir: str, name: str) -> DataFrame:
    """The current state of a research table that ``add_load`` keeps."""
    return spark.read.parquet(latest_version(spark, os.path.join(research_dir, name))[0])
