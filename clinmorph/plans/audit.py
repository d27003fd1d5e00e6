"""Checks that a finished load hides source identities.

Each check counts violating rows; a correct load gives 0 everywhere. Dates are
checked against the expected shifted dates of the same patient or encounter,
so an unshifted, wrongly shifted or lost date is caught.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinmorph.functions import rules
from clinmorph.functions.expressions import shift_date


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.lit(name).alias("check_name"), F.count(F.lit(1)).alias("violations"))


def _sum_checks(name: str, parts: list[DataFrame]) -> DataFrame:
    """One check row whose violations are the total of several counts."""
    counted = reduce(DataFrame.unionByName, [p.agg(F.count(F.lit(1)).alias("n")) for p in parts])
    return counted.agg(F.lit(name).alias("check_name"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias(
        "violations"))


def source_keys_in_output(tables: dict[str, DataFrame], raw: dict[str, DataFrame]) -> DataFrame:
    """Research text cells equal to a source patient, provider or slip key."""
    keys = (raw["patient"].select(F.col("pat_id").alias("v"))
            .unionByName(raw["visit"].select(F.col("visit_provider_id").alias("v")))
            .unionByName(raw["charge_txn"].select(F.col("charge_slip_number").alias("v")))
            .where(F.col("v").isNotNull()).distinct())
    cells = []
    for df in tables.values():
        text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if text:
            values = df.select(F.explode(F.array(*[F.col(c) for c in text])).alias("v")).where(F.col("v").isNotNull())
            cells.append(values.groupBy("v").agg(F.count(F.lit(1)).alias("n")))
    per_value = reduce(DataFrame.unionByName, cells)
    hits = per_value.join(keys, "v")
    return hits.agg(F.lit("source_key_in_output").alias("check_name"),
                    F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations"))


def crosswalk_not_one_to_one(xws: dict[str, DataFrame]) -> DataFrame:
    pairs = {"patient_crosswalk": ("patid_ide", "patid"), "encounter_crosswalk": ("encounterid_ide", "encounterid"),
             "provider_crosswalk": ("providerid_ide", "providerid")}
    parts = []
    for name, (src, dst) in pairs.items():
        df = xws[name]
        for key in (src, dst):
            dup = df.groupBy(key).agg(F.count(F.lit(1)).alias("c")).where(F.col("c") > 1)
            parts.append(df.join(dup.select(key), df[key].eqNullSafe(dup[key]), "left_semi"))
    return _sum_checks("crosswalk_not_one_to_one", parts)


def patients_missing(raw: dict[str, DataFrame], pxw: DataFrame) -> DataFrame:
    missing = raw["patient"].where(F.col("pat_id").isNotNull()).join(
        pxw.select(F.col("patid_ide").alias("pat_id")), "pat_id", "left_anti")
    return _count(missing, "patient_missing_from_crosswalk")


def _unexpected(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Rows of ``actual`` whose values in the columns of ``expected`` are in none of its rows, NULL equal to NULL."""
    columns = expected.columns
    renamed = expected.toDF(*[f"__{c}" for c in columns])
    return actual.select(*columns).join(
        renamed, reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in columns]), "left_anti")


def dates_not_shifted(tables: dict[str, DataFrame], raw: dict[str, DataFrame], xws: dict[str, DataFrame]) -> DataFrame:
    """Research rows whose dates, missing ones included, are not those of a source row plus the patient's offset.

    Offsets come from the patient crosswalk and the visit's own patient, not from tables that the load derived.
    """
    pxw, exw = xws["patient_crosswalk"], xws["encounter_crosswalk"]
    shifted = lambda **dates: [shift_date(c, "date_shift").alias(name) for name, c in dates.items()]
    patients = raw["patient"].join(pxw, F.col("pat_id") == F.col("patid_ide"))
    visits = raw["visit"].select("pat_enc_csn_id", "pat_id", "contact_date").join(
        exw, F.col("pat_enc_csn_id") == F.col("encounterid_ide")).join(pxw, F.col("pat_id") == F.col("patid_ide"))
    owners = visits.select("pat_enc_csn_id", "encounterid", "date_shift")
    started = F.coalesce("order_start_time", "start_date", "order_inst", "ordering_date")
    ordered = raw["lab_order"].select("order_proc_id", "pat_enc_csn_id", "ordering_date").join(owners, "pat_enc_csn_id")
    problems = raw["problem"].join(pxw, F.col("pat_id") == F.col("patid_ide")).join(exw, F.col("problem_ept_csn") == F.col("encounterid_ide"))
    expected = {
        "demographic": patients.select("patid", *shifted(birth_date="birth_date")),
        "death": patients.select("patid", *shifted(death_date="death_date")),
        "encounter": visits.select("encounterid", *shifted(admit_date="contact_date", discharge_date="contact_date")),
        "prescribing": raw["med_order"].join(owners, "pat_enc_csn_id").select(
            "encounterid", *shifted(order_date="ordering_date", start_date=started, end_date="order_end_time")),
        "lab_result": raw["lab_component"].select("order_proc_id", "comp_obs_inst_tm", "result_date").join(ordered, "order_proc_id").select(
            "encounterid", *shifted(lab_order_date="ordering_date", specimen_date=F.coalesce("comp_obs_inst_tm", "result_date"),
                                    result_date="result_date")),
        "condition": problems.select("patid", "encounterid", *shifted(report_date="noted_date", resolve_date="resolved_date")),
    }
    return _sum_checks("date_not_shifted", [_unexpected(tables[name], rows) for name, rows in expected.items()])


ID_COLUMNS = {
    "diagnosis": "diagnosisid", "vital": "vitalid", "procedures": "proceduresid", "prescribing": "prescribingid",
    "lab_result": "lab_result_cm_id", "condition": "conditionid", "encounter": "encounterid",
}


def ids_out_of_range(tables: dict[str, DataFrame], xws: dict[str, DataFrame]) -> DataFrame:
    def outside(df: DataFrame, col: str, lo: int, hi: int) -> DataFrame:
        return df.where(F.col(col).isNull() | (F.col(col) < lo) | (F.col(col) > hi))

    parts = [outside(tables[t], c, *rules.ID_RANGES[c]) for t, c in ID_COLUMNS.items()]
    parts.append(outside(tables["encounter"], "providerid", *rules.ID_RANGES["providerid"]))
    parts.append(outside(xws["provider_crosswalk"], "providerid", *rules.ID_RANGES["providerid"]))
    parts.append(outside(xws["encounter_crosswalk"], "encounterid", *rules.ID_RANGES["encounterid"]))
    for name, df in list(tables.items()) + [("patient_crosswalk", xws["patient_crosswalk"])]:
        if "patid" in df.columns:
            parts.append(outside(df, "patid", rules.PATID_LOW, rules.PATID_HIGH - 1))
    return _sum_checks("id_out_of_range", parts)


def deid_audit(tables: dict[str, DataFrame], xws: dict[str, DataFrame], raw: dict[str, DataFrame]) -> DataFrame:
    """Violation counts of every de-identification check."""
    checks = [
        source_keys_in_output(tables, raw),
        crosswalk_not_one_to_one(xws),
        patients_missing(raw, xws["patient_crosswalk"]),
        dates_not_shifted(tables, raw, xws),
        ids_out_of_range(tables, xws),
    ]
    return reduce(DataFrame.unionByName, checks)
