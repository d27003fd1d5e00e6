"""Jobs that build the ten research tables from the raw extract.

Every job takes DataFrames and returns a DataFrame conformed to its research
schema. Facts reach the research keys through the *encounter hub*: encounter
rows kept, when the encounter table is built, with their source visit key and
the patient's date offset. Fact tables then need one equi-join each.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinmorph.functions import expressions as X
from clinmorph.functions import rules
from clinmorph.operators.keys import row_ids
from clinmorph.operators.relational import (
    activity_spans,
    conflicting_keys,
    conform_columns,
    exclude_keys,
    lookup_null_safe,
    require_match,
    union_feeds,
)
from clinmorph.plans.codemaps import CodeMaps
from clinmorph.sources.schemas import CDM, PROCEDURE_FEED


def _numbered(df: DataFrame, table: str, id_col: str, secret: str, numbered: bool = True,
              constants: Mapping[str, object] | None = None, ids: tuple[int, int] | None = None) -> DataFrame:
    """Conforms a fact table and numbers its rows densely in ``ids``, by default the table's ID range.

    ``constants`` and the columns that ``df`` lacks are filled in after
    numbering, so they are neither shuffled nor sorted. With ``numbered=False``
    the ID column is NULL, which saves the numbering shuffles for analyses
    that only need the rows.
    """
    schema, constants = CDM[table], dict(constants or {})
    if not numbered:
        return conform_columns(df, schema, constants)
    varying = [f for f in schema.fields if f.name in df.columns and f.name not in constants]
    content = [F.col(f.name) if f in varying else F.lit(constants.get(f.name)).cast(f.dataType)
               for f in schema.fields if f.name != id_col]
    start, maximum = ids or rules.ID_RANGES[id_col]
    rows = row_ids(conform_columns(df, T.StructType(varying)), id_col, secret, start, maximum, content=content)
    return conform_columns(rows, schema, constants)


def _label(maps: CodeMaps, domain: str, alias: str) -> DataFrame:
    d = maps.domain(domain)
    return d.select(F.col("code").alias(f"{alias}_code"), F.col("name").alias(f"{alias}_name"))


# --- patient tables -------------------------------------------------------------

def demographic(patient: DataFrame, patient_race: DataFrame, maps: CodeMaps, pxw: DataFrame) -> DataFrame:
    """One row per patient and race line whose sex, ethnicity and race codes are all in the dictionaries."""
    p = patient.select("pat_id", "birth_date", X.as_code_text("sex_c").alias("sex_key"),
                       X.as_code_text("ethnic_group_c").alias("eth_key"))
    r = patient_race.select("pat_id", X.as_code_text("patient_race_c").alias("race_key"))
    joined = (
        p.join(r, "pat_id")
        .join(_label(maps, "sex", "sex"), F.col("sex_key") == F.col("sex_code"))
        .join(_label(maps, "ethnic_group", "eth"), F.col("eth_key") == F.col("eth_code"))
        .join(_label(maps, "race", "race"), F.col("race_key") == F.col("race_code"))
        .join(pxw, F.col("pat_id") == F.col("patid_ide"))
    )
    out = joined.select(
        "patid",
        X.shift_date("birth_date", "date_shift").alias("birth_date"),
        X.hhmm("birth_date").alias("birth_time"),
        X.recode("sex_name", rules.SEX, rules.SEX_DEFAULT).alias("sex"),
        X.recode("eth_name", rules.HISPANIC, rules.HISPANIC_DEFAULT).alias("hispanic"),
        X.recode("race_name", rules.RACE, rules.RACE_DEFAULT).alias("race"),
    )
    return conform_columns(out, CDM["demographic"], {"biobank_flag": "N"})


def death(patient: DataFrame, pxw: DataFrame) -> DataFrame:
    """One row per patient with a death date, shifted by the patient's offset."""
    dead = patient.where(F.col("death_date").isNotNull()).select("pat_id", "death_date")
    joined = dead.join(pxw, F.col("pat_id") == F.col("patid_ide"))
    out = joined.select("patid", X.shift_date("death_date", "date_shift").alias("death_date"))
    return conform_columns(out, CDM["death"], {
        "death_date_impute": "N", "death_source": "L", "death_match_confidence": "E"})


# --- encounters ------------------------------------------------------------------

HUB_COLUMNS = ["pat_enc_csn_id", "encounterid", "patid", "enc_type", "admit_date", "admit_time", "providerid",
               "date_shift"]
ENCOUNTER_CONSTANTS = {"discharge_disposition": "NI", "discharge_status": "NI", "drg_type": "NI",
                       "admitting_source": "NI"}
MEASURES = ["ht", "wt", "diastolic", "systolic", "original_bmi"]
ENCOUNTER_WITH_KEYS = T.StructType(
    CDM["encounter"].fields + [T.StructField("pat_enc_csn_id", T.LongType()), T.StructField("date_shift", T.IntegerType())]
    + [CDM["vital"][c] for c in MEASURES])


def encounter_with_keys(visit: DataFrame, maps: CodeMaps, pxw: DataFrame, exw: DataFrame, prw: DataFrame,
                        site_id: str) -> DataFrame:
    """Encounter rows plus the source visit key, the patient's date offset and the visit's measurements.

    The research ``encounter`` table, the encounter hub and the vital signs
    come from this one result, so visits are joined to the crosswalks
    once. It holds a source key and must be stored apart from research tables.
    """
    v = visit.where(F.col("visit_provider_id").isNotNull()).select(
        "pat_enc_csn_id", "pat_id", "contact_date", "checkin_time", "visit_provider_id", "enc_type_c",
        X.height_inches("height").alias("ht"), X.ounces_to_pounds("weight").alias("wt"),
        F.col("bp_diastolic").alias("diastolic"), F.col("bp_systolic").alias("systolic"), F.col("bmi").alias("original_bmi"))
    joined = (
        v.join(pxw.select("patid_ide", "patid", "date_shift"), F.col("pat_id") == F.col("patid_ide"))
        .join(prw, F.col("visit_provider_id") == F.col("providerid_ide"))
        .join(exw, F.col("pat_enc_csn_id") == F.col("encounterid_ide"))
    )
    enc_types = maps.domain("enc_type").select("code", "cdm_code")
    typed = lookup_null_safe(joined, enc_types, X.as_code_text("enc_type_c"), "code", "cdm_code", "enc_type")
    out = typed.select(
        "encounterid", "patid",
        X.shift_date("contact_date", "date_shift").alias("admit_date"),
        F.coalesce(X.hhmm("checkin_time"), F.lit("00:00")).alias("admit_time"),
        X.shift_date("contact_date", "date_shift").alias("discharge_date"),
        X.hhmm("contact_date").alias("discharge_time"),
        "providerid", "enc_type", "pat_enc_csn_id", "date_shift", *MEASURES,
    )
    return conform_columns(out, ENCOUNTER_WITH_KEYS, {"facilityid": site_id, **ENCOUNTER_CONSTANTS})


def encounter(visit: DataFrame, maps: CodeMaps, pxw: DataFrame, exw: DataFrame, prw: DataFrame,
              site_id: str) -> DataFrame:
    """One row per visit with a known patient and a provider."""
    return research_encounter(encounter_with_keys(visit, maps, pxw, exw, prw, site_id))


def research_encounter(with_keys: DataFrame) -> DataFrame:
    """The research encounter table: ``encounter_with_keys`` without source keys."""
    return with_keys.select(*CDM["encounter"].fieldNames())


def encounter_hub(with_keys: DataFrame) -> DataFrame:
    """Encounter attributes keyed by the source visit key, with the patient's offset."""
    return with_keys.select(*HUB_COLUMNS)


def attach_encounter(facts: DataFrame, hub: DataFrame, visit_key: str = "pat_enc_csn_id") -> DataFrame:
    """Swaps a source visit key for research keys; facts of unloaded visits drop."""
    h = hub if visit_key == "pat_enc_csn_id" else hub.withColumnRenamed("pat_enc_csn_id", visit_key)
    return facts.join(h, visit_key).drop(visit_key)


def enrollment(encounter_table: DataFrame) -> DataFrame:
    """Patients whose last discharge is more than 30 days after their first admission."""
    spans = activity_spans(encounter_table, "patid", "admit_date", "discharge_date", rules.MIN_ENROLLMENT_DAYS,
                           "enr_start_date", "enr_end_date")
    return conform_columns(spans, CDM["enrollment"], {"chart": "Y", "enr_basis": "A"})


# --- facts of encounters -------------------------------------------------------

def diagnosis(visit_dx: DataFrame, hub: DataFrame, secret: str, numbered: bool = True) -> DataFrame:
    """Every diagnosis line of a loaded encounter; repeats and NULL codes stay."""
    facts = attach_encounter(visit_dx.select("pat_enc_csn_id", F.col("icd9_code").alias("dx")), hub)
    return _numbered(facts.drop("admit_time", "date_shift"), "diagnosis", "diagnosisid", secret, numbered,
                     {"dx_type": "09", "dx_source": "OT", "pdx": "X"})


def tobacco_history(social_history: DataFrame, maps: CodeMaps) -> DataFrame:
    """Social history rows with their research smoking, tobacco and type codes."""
    names = maps.domain("tobacco_user").select(F.col("code").alias("tob_code"), F.col("name").alias("status_name"))
    named = social_history.join(names, X.as_code_text("tobacco_user_c") == F.col("tob_code"), "left")
    codes = X.tobacco_codes("status_name", "cigarettes_yn", "pipes_yn", "cigars_yn", "snuff_yn", "chew_yn")
    return named.select("pat_enc_csn_id", *[v.alias(k) for k, v in codes.items()])


def vital(with_keys: DataFrame, social_history: DataFrame, maps: CodeMaps, secret: str, numbered: bool = True) -> DataFrame:
    """One row per loaded encounter and tobacco history row (one row when it has none)."""
    loaded = with_keys.select("pat_enc_csn_id", "patid", "encounterid", "admit_date", "admit_time", *MEASURES)
    with_history = loaded.join(tobacco_history(social_history, maps), "pat_enc_csn_id", "left")
    no_history = X.tobacco_codes(F.lit(None).cast("string"), *[F.lit(None).cast("string")] * 5)
    out = with_history.select(
        "patid", "encounterid",
        F.col("admit_date").alias("measure_date"), F.col("admit_time").alias("measure_time"),
        *MEASURES,
        *[F.coalesce(F.col(k), v).alias(k) if k != "smoking" else
          F.when(F.col("tobacco_type").isNull(), v).otherwise(F.col(k)).alias(k)
          for k, v in no_history.items()],
    )
    return _numbered(out, "vital", "vitalid", secret, numbered, {"vital_source": "HC", "bp_position": "NI"})


# --- procedures ------------------------------------------------------------------

PROCEDURE_CONSTANTS = {"px_source": "BI", "raw_px": None, "raw_px_type": None}


def charge_slip_conflicts(charge_txn: DataFrame) -> DataFrame:
    """Facility slips billed to more than one owner, a missing owner counting as one."""
    hb = charge_txn.where(F.col("feed") == F.lit("HB"))
    return conflicting_keys(hb, "charge_slip_number", "int_pat_id")


def _procedure_rows(facts: DataFrame, hub: DataFrame) -> DataFrame:
    joined = attach_encounter(facts, hub)
    out = joined.select("patid", "encounterid", "enc_type", "admit_date", "providerid",
                        F.col("admit_date").alias("px_date"), F.col("cpt_code").alias("px"), "px_type")
    return conform_columns(out, PROCEDURE_FEED, PROCEDURE_CONSTANTS)


def procedures_facility(charge_txn: DataFrame, hub: DataFrame, conflicts: DataFrame | None = None) -> DataFrame:
    """Distinct valid facility charge lines per visit, code and service date."""
    hb = charge_txn.where(F.col("feed") == F.lit("HB"))
    if conflicts is None:
        conflicts = charge_slip_conflicts(charge_txn)
    clean = exclude_keys(hb.where(F.col("cpt_code").isNotNull()), conflicts, "charge_slip_number")
    distinct = clean.select("pat_enc_csn_id", "cpt_code", "orig_service_date").distinct()
    typed = distinct.withColumn("px_type", X.procedure_code_type("cpt_code")).where(
        F.col("px_type") != F.lit(rules.PROCEDURE_CODE_ERROR))
    return _procedure_rows(typed.drop("orig_service_date"), hub)


def procedures_professional(charge_txn: DataFrame, hub: DataFrame) -> DataFrame:
    """Every valid professional charge of a loaded encounter, without de-duplication."""
    pb = charge_txn.where((F.col("feed") == F.lit("PB")) & (F.col("tx_type_c") == F.lit(rules.CHARGE_TX_TYPE)))
    typed = pb.select("pat_enc_csn_id", "cpt_code", X.procedure_code_type("cpt_code").alias("px_type")).where(
        F.col("px_type") != F.lit(rules.PROCEDURE_CODE_ERROR))
    return _procedure_rows(typed, hub)


def procedures(facility: DataFrame, professional: DataFrame, secret: str, numbered: bool = True) -> DataFrame:
    """Both feeds together, numbered once across them."""
    return _numbered(union_feeds(facility, professional), "procedures", "proceduresid", secret, numbered,
                     PROCEDURE_CONSTANTS)


# --- prescriptions -------------------------------------------------------------

def prescribing(med_order: DataFrame, med_order_link: DataFrame, maps: CodeMaps, hub: DataFrame,
                secret: str, numbered: bool = True) -> DataFrame:
    """Linked medication orders of loaded encounters, one row per drug concept."""
    linked = require_match(med_order, med_order_link.select("order_med_id"), "order_med_id")
    facts = attach_encounter(linked, hub)
    drugs = maps.domain("medication").select(F.col("code").alias("med_code"), F.col("cdm_code").alias("rxnorm_cui"))
    freqs = maps.domain("frequency").select(F.col("code").alias("freq_code"), F.col("cdm_code").alias("freq_cdm"))
    mapped = (
        facts.join(drugs, X.as_code_text("medication_id") == F.col("med_code"), "left")
        .join(freqs, X.as_code_text("hv_discr_freq_id") == F.col("freq_code"), "left")
    )
    start = F.coalesce("order_start_time", "start_date", "order_inst", "ordering_date")
    out = mapped.select(
        "patid", "encounterid", "providerid",
        X.shift_date("ordering_date", "date_shift").alias("order_date"),
        X.hhmm("ordering_date").alias("order_time"),
        X.shift_date(start, "date_shift").alias("start_date"),
        X.shift_date("order_end_time", "date_shift").alias("end_date"),
        F.col("med_dis_disp_qty").alias("rx_quantity"), F.col("refills").alias("rx_refills"),
        F.coalesce("freq_cdm", F.lit("NI")).alias("rx_frequency"), "rxnorm_cui",
    )
    return _numbered(out, "prescribing", "prescribingid", secret, numbered, {"rx_basis": "NI"})


# --- lab results ---------------------------------------------------------------

def lab_candidates(lab_component: DataFrame, lab_order: DataFrame, maps: CodeMaps, hub: DataFrame) -> DataFrame:
    """Final results of lab and conversion orders for mapped tests, with their order's encounter.

    Orders meet their encounters first, so the far larger components are shuffled once, by order.
    """
    final = lab_component.where(F.col("result_status_c") == F.lit(rules.FINAL_RESULT_STATUS))
    orders = lab_order.where(F.col("order_type_c").isin(*rules.LAB_ORDER_TYPES)).select(
        "order_proc_id", "pat_enc_csn_id", F.col("ordering_date").alias("lab_ordering_date"))
    tests = maps.domain("lab_test").select(F.col("code").alias("test_code"), F.col("name").alias("lab_name"),
                                           F.col("cdm_code").alias("lab_loinc"))
    return (
        final.join(attach_encounter(orders, hub), "order_proc_id")
        .join(tests, X.as_code_text("component_id") == F.col("test_code"))
    )


def lab_result_columns(df: DataFrame) -> list:
    """Research lab result columns of joined lab rows that carry ``date_shift``."""
    specimen = F.coalesce("comp_obs_inst_tm", "result_date")
    return [
        "patid", "encounterid", "lab_name", "lab_loinc",
        X.shift_date("lab_ordering_date", "date_shift").alias("lab_order_date"),
        X.shift_date(specimen, "date_shift").alias("specimen_date"),
        X.hhmm(specimen).alias("specimen_time"),
        X.shift_date("result_date", "date_shift").alias("result_date"),
        X.hhmm("result_date").alias("result_time"),
        X.result_qual("ord_num_value", "ord_value").alias("result_qual"),
        X.result_num("ord_num_value").alias("result_num"),
        X.normalize_unit("reference_unit").alias("result_unit"),
        X.range_low_value("reference_low").alias("norm_range_low"),
        X.range_low_modifier("reference_low").alias("norm_modifier_low"),
        X.range_high_value("reference_high").alias("norm_range_high"),
        X.range_high_modifier("reference_high").alias("norm_modifier_high"),
        X.abnormal_indicator("result_flag_c").alias("abn_ind"),
    ]


LAB_CONSTANTS = {"specimen_source": "NI", "priority": "NI", "result_loc": "NI", "lab_px": None, "lab_px_type": "LC",
                 "result_modifier": "NI"}


def lab_result_rows(lab_component: DataFrame, lab_order: DataFrame, maps: CodeMaps, hub: DataFrame) -> DataFrame:
    """Loadable lab rows in research columns, before numbering."""
    joined = lab_candidates(lab_component, lab_order, maps, hub).where(X.result_usable("ord_num_value", "ord_value"))
    body_schema = type(CDM["lab_result"])([f for f in CDM["lab_result"].fields if f.name != "lab_result_cm_id"])
    return conform_columns(joined.select(*lab_result_columns(joined)), body_schema, LAB_CONSTANTS)


def lab_result(lab_component: DataFrame, lab_order: DataFrame, maps: CodeMaps, hub: DataFrame,
               secret: str, numbered: bool = True, ids: tuple[int, int] | None = None) -> DataFrame:
    """Final, interpretable results of mapped lab tests on loaded encounters."""
    rows = lab_result_rows(lab_component, lab_order, maps, hub)
    return _numbered(rows, "lab_result", "lab_result_cm_id", secret, numbered, LAB_CONSTANTS, ids)


# --- conditions ------------------------------------------------------------------

def condition(problem: DataFrame, pxw: DataFrame, exw: DataFrame, secret: str, numbered: bool = True) -> DataFrame:
    """Live problem-list entries of known patients and visits."""
    live = problem.where(F.col("problem_status_c").isNotNull()
                         & (F.col("problem_status_c") != F.lit(rules.DELETED_PROBLEM_STATUS)))
    joined = (
        live.join(pxw, F.col("pat_id") == F.col("patid_ide"))
        .join(exw, F.col("problem_ept_csn") == F.col("encounterid_ide"))
    )
    out = joined.select(
        "patid", "encounterid",
        X.shift_date("noted_date", "date_shift").alias("report_date"),
        X.shift_date("resolved_date", "date_shift").alias("resolve_date"),
        X.condition_status("problem_status_c").alias("condition_status"),
        F.col("icd9_code").alias("condition"),
    )
    return _numbered(out, "condition", "conditionid", secret, numbered, {"condition_type": "09", "condition_source": "HC"})
