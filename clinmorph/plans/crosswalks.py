"""Crosswalks from source keys to research keys.

They hold the only link between research IDs and source identities, so they
are written apart from the research tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinmorph.functions import rules
from clinmorph.operators.keys import date_offsets, pseudonym_ids, row_ids


def patient_crosswalk(patient: DataFrame, secret: str) -> DataFrame:
    """One row per patient: source ``patid_ide``, research ``patid`` and ``date_shift``.

    ``patient.pat_id`` is a unique key of the extract, so no de-duplication
    shuffle is needed.
    """
    keys = patient.select(F.col("pat_id").alias("patid_ide")).where(F.col("patid_ide").isNotNull())
    with_ids = pseudonym_ids(keys, "patid_ide", secret, out="patid")
    with_shift = date_offsets(with_ids, "patid_ide", secret)
    return with_shift.select("patid_ide", "patid", "date_shift")


def encounter_crosswalk(visit: DataFrame, secret: str) -> DataFrame:
    """One row per visit, numbered densely from the first encounter ID."""
    start, maximum = rules.ID_RANGES["encounterid"]
    keys = visit.select(F.col("pat_enc_csn_id").alias("encounterid_ide")).where(
        F.col("encounterid_ide").isNotNull())
    numbered = row_ids(keys, "encounterid", secret, start, maximum, key_cols=["encounterid_ide"], unique=True)
    return numbered.select("encounterid_ide", "encounterid")


def provider_crosswalk(visit: DataFrame, secret: str) -> DataFrame:
    """One row per distinct provider text, the missing provider included."""
    start, maximum = rules.ID_RANGES["providerid"]
    keys = visit.select(F.col("visit_provider_id").alias("providerid_ide")).distinct()
    numbered = row_ids(keys, "providerid", secret, start, maximum, key_cols=["providerid_ide"], unique=True)
    return numbered.select("providerid_ide", "providerid")
