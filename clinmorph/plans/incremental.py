"""Incremental loads: extending crosswalks and merging re-sent rows.

Crosswalks are append-only: an extension never changes an existing row, and
re-applying a batch adds nothing because its keys are already present. The
lab component current-state table is a keyed maximum over a total order of
row versions, so merging is associative, commutative and idempotent: the
result does not depend on batch boundaries, arrival order or replays.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinmorph.functions import rules
from clinmorph.functions.expressions import keyed_number
from clinmorph.operators.keys import date_offsets, row_ids
from clinmorph.operators.versions import latest_version
from clinmorph.plans import crosswalks
from clinmorph.sources.schemas import CROSSWALK, RAW
from clinmorph.sources.sinks import checkpoint_root


def extend_patient_crosswalk(existing: DataFrame | None, patient: DataFrame, secret: str) -> DataFrame:
    """New crosswalk rows for patients absent from ``existing``.

    The first batch is numbered as ``patient_crosswalk`` numbers it. Later
    patients take keyed random IDs in the same range: round ``k`` proposes
    ``low + N('patid#k', pat_id) mod (high - low)``; a proposal taken by an
    existing patient or by another new patient of the same round (all but
    the smallest key) moves to the next round. Collisions are rare (the range
    holds 10**10 values), so this ends in one or two rounds, and the result
    depends only on the inputs and the secret. It fails only when the range
    cannot hold all patients.
    """
    if existing is None:
        return crosswalks.patient_crosswalk(patient, secret)
    keys = patient.select(F.col("pat_id").alias("patid_ide")).where(F.col("patid_ide").isNotNull()).distinct()
    pending = keys.join(existing.select("patid_ide"), "patid_ide", "left_anti")
    taken = existing.select("patid")
    accepted: DataFrame | None = None
    checkpoint_root(patient.sparkSession)
    span = rules.PATID_HIGH - rules.PATID_LOW
    if existing.count() + pending.count() > span:
        raise ValueError("more patients than research IDs")
    for k in count():
        proposal = pending.withColumn(
            "patid", (F.lit(rules.PATID_LOW) + F.pmod(keyed_number(secret, f"patid#{k}", ["patid_ide"]),
                                                      F.lit(span))).cast("long"))
        free = proposal.join(taken, "patid", "left_anti")
        winners = free.groupBy("patid").agg(F.min("patid_ide").alias("patid_ide")).checkpoint()
        accepted = winners if accepted is None else accepted.unionByName(winners)
        taken = taken.unionByName(winners.select("patid"))
        pending = pending.join(winners.select("patid_ide"), "patid_ide", "left_anti").checkpoint()
        if pending.limit(1).count() == 0:
            out = date_offsets(accepted, "patid_ide", secret)
            return out.select(*CROSSWALK["patient_crosswalk"].fieldNames())


def _numbered_after(existing: DataFrame | None, keys: DataFrame, key: str, id_col: str, secret: str) -> DataFrame:
    """Numbers the keys absent from ``existing``, after its largest ID; NULL is a key."""
    start, maximum = rules.ID_RANGES[id_col]
    if existing is not None:
        known = existing.select(F.col(key).alias("__known"))
        keys = keys.join(known, F.col(key).eqNullSafe(F.col("__known")), "left_anti")
        top = existing.agg(F.max(id_col)).first()[0]
        start = start if top is None else top + 1
    return row_ids(keys, id_col, secret, start, maximum, key_cols=[key], unique=True).select(key, id_col)


def extend_encounter_crosswalk(existing: DataFrame | None, visit: DataFrame, secret: str) -> DataFrame:
    """New crosswalk rows for visits absent from ``existing``, numbered after its largest ID."""
    keys = visit.select(F.col("pat_enc_csn_id").alias("encounterid_ide")).where(F.col("encounterid_ide").isNotNull())
    return _numbered_after(existing, keys, "encounterid_ide", "encounterid", secret)


def extend_provider_crosswalk(existing: DataFrame | None, visit: DataFrame, secret: str) -> DataFrame:
    """New crosswalk rows for provider texts absent from ``existing``, the missing provider included."""
    keys = visit.select(F.col("visit_provider_id").alias("providerid_ide")).distinct()
    return _numbered_after(existing, keys, "providerid_ide", "providerid", secret)


def append_rows(new_rows: DataFrame, location: str) -> DataFrame:
    """Appends rows to a stored table and returns the whole stored table."""
    new_rows.write.mode("append").parquet(location)
    return new_rows.sparkSession.read.parquet(location)


# --- current state of lab components ---------------------------------------------

LAB_KEY = ["order_proc_id", "component_id"]
# Tie-break order of row versions with the same key: latest update first, then
# the greatest status, number and text, then the other columns in table order.
LAB_VERSION_ORDER = ["update_date", "result_status_c", "ord_num_value", "ord_value", "result_date",
                     "comp_obs_inst_tm", "reference_unit", "reference_low", "reference_high", "result_flag_c"]


def merge_current_state(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Latest version per (order, component) of ``current`` and ``batch`` together.

    Versions compare by ``LAB_VERSION_ORDER`` with NULL lowest in each column;
    a per-key maximum with map-side partial aggregation, so a key re-sent a
    million times reaches the shuffle as one row per task.
    """
    rows = batch if current is None else current.unionByName(batch)
    best = rows.groupBy(*LAB_KEY).agg(F.max(F.struct(*LAB_VERSION_ORDER)).alias("v"))
    return best.select(*LAB_KEY, *[F.col(f"v.{c}").alias(c) for c in LAB_VERSION_ORDER]).select(
        *RAW["lab_component"].fieldNames())


def apply_lab_batch(state_dir: str, batch: DataFrame) -> DataFrame:
    """Merges a batch into the stored current-state table as a new version folder.

    Only versions whose write ended are read; one that stopped part way is passed over.
    """
    spark = batch.sparkSession
    newest, location = latest_version(spark, state_dir)
    current = spark.read.parquet(newest) if newest else None
    merge_current_state(current, batch).write.mode("overwrite").parquet(location)
    return spark.read.parquet(location)
