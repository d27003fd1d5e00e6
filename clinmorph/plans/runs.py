"""Runnable jobs: each takes a Spark session and the folder of a raw extract.

These are the entry points a scheduler or notebook calls. The secret and site
come from the session configuration (``spark.clinmorph.secret`` and
``spark.clinmorph.site_id``), the secret else from the environment variable
``CLINMORPH_SECRET``. There is no default secret: whoever knows it can compute
the research keys of known patients.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinmorph.plans import analytics, audit, feeds, harmonize, identity, incremental, linkage, models, quality, release
from clinmorph.plans import load as load_mod
from clinmorph.plans.load import CdmLoad
from clinmorph.sources.raw import external_lookup_scan, load_raw, source_scan, table_path
from clinmorph.sources.schemas import CDM_TABLES, CROSSWALK, PATIENT_MERGE, RAW_TABLES
from clinmorph.sources.sinks import checkpoint_root, file_stamp, materialize_table, new_work_dir
from clinmorph.streaming import jobs as stream_jobs
from clinmorph.streaming.runner import stream_table

DEFAULT_SITE_ID = "SITE1"


def run_secret(spark: SparkSession) -> str:
    secret = spark.conf.get("spark.clinmorph.secret", None) or os.environ.get("CLINMORPH_SECRET")
    if not secret:
        raise ValueError("research keys need a secret: set spark.clinmorph.secret or CLINMORPH_SECRET")
    return secret


def run_site(spark: SparkSession) -> str:
    return spark.conf.get("spark.clinmorph.site_id", None) or DEFAULT_SITE_ID


_LOADS: dict[tuple, CdmLoad] = {}


def _fingerprint(spark: SparkSession, source_dir: str) -> tuple:
    """Sizes and modification times of the raw files, so a changed extract gets a new load."""
    return tuple((table, file_stamp(spark, table_path(source_dir, table))) for table in RAW_TABLES)


def new_load(spark: SparkSession, source_dir: str) -> CdmLoad:
    """The load of this extract and these parameters, shared by the jobs of one process.

    Its stored crosswalks, encounter table and hub are written once and reused
    by every later job on the same extract, as long as the raw files are
    unchanged.
    """
    key = (id(spark.sparkContext), os.path.abspath(source_dir), run_secret(spark), run_site(spark),
           _fingerprint(spark, source_dir))
    if key not in _LOADS:
        _LOADS[key] = CdmLoad(spark, source_dir, run_secret(spark), run_site(spark))
    return _LOADS[key]


# --- crosswalks ------------------------------------------------------------------

def patient_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    return new_load(spark, source_dir).patient_crosswalk()


def encounter_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    return new_load(spark, source_dir).encounter_crosswalk()


def provider_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    return new_load(spark, source_dir).provider_crosswalk()


# --- research tables ---------------------------------------------------------------

def demographic(spark: SparkSession, source_dir: str) -> DataFrame:
    return new_load(spark, source_dir).stored_table("demographic")


def encounter(spark: SparkSession, source_dir: str) -> DataFrame:
    return new_load(spark, source_dir).stored_table("encounter")


def enrollment(spark: SparkSession, source_dir: str) -> DataFrame:
    return new_load(spark, source_dir).stored_table("enrollment")


def diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    return new_load(spark, source_dir).stored_table("diagnosis")


def vital(spark: SparkSession, source_dir: str) -> DataFrame:
    return new_load(spark, source_dir).stored_table("vital")


def death(spark: SparkSession, source_dir: str) -> DataFrame:
    return new_load(spark, source_dir).stored_table("death")


def procedures(spark: SparkSession, source_dir: str) -> DataFrame:
    return new_load(spark, source_dir).stored_table("procedures")


def procedures_facility(spark: SparkSession, source_dir: str) -> DataFrame:
    return new_load(spark, source_dir).procedures_facility()


def procedures_professional(spark: SparkSession, source_dir: str) -> DataFrame:
    return new_load(spark, source_dir).procedures_professional()


def charge_slip_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return new_load(spark, source_dir).charge_slip_conflicts()


def prescribing(spark: SparkSession, source_dir: str) -> DataFrame:
    return new_load(spark, source_dir).stored_table("prescribing")


def lab_result(spark: SparkSession, source_dir: str) -> DataFrame:
    return new_load(spark, source_dir).stored_table("lab_result")


def condition(spark: SparkSession, source_dir: str) -> DataFrame:
    return new_load(spark, source_dir).stored_table("condition")


def build_cdm(spark: SparkSession, source_dir: str) -> DataFrame:
    work = new_work_dir(spark, "build")
    return load_mod.build_cdm(spark, source_dir, os.path.join(work, "research"), os.path.join(work, "crosswalks"),
                              run_secret(spark), run_site(spark), work_dir=os.path.join(work, "work"))


# --- harmonisation rules over distinct source values -------------------------------

def body_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    return harmonize.body_measures(source_scan(spark, source_dir, "visit"))


def tobacco_status(spark: SparkSession, source_dir: str) -> DataFrame:
    load = new_load(spark, source_dir)
    return harmonize.tobacco_status(load.raw["social_history"], load.maps)


def recode_dictionaries(spark: SparkSession, source_dir: str) -> DataFrame:
    return harmonize.recode_dictionaries(source_scan(spark, source_dir, "code_map"))


def procedure_code_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return harmonize.procedure_code_type(source_scan(spark, source_dir, "charge_txn"))


def lab_result_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return harmonize.lab_result_values(source_scan(spark, source_dir, "lab_component"))


def lab_units(spark: SparkSession, source_dir: str) -> DataFrame:
    return harmonize.lab_units(source_scan(spark, source_dir, "lab_component"))


def lab_range_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    return harmonize.lab_range_bounds(source_scan(spark, source_dir, "lab_component"))


# --- data quality --------------------------------------------------------------------

def load_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.load_sources(spark, source_dir, new_work_dir(spark, "staging"))


def lookup_map_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.lookup_map_check(new_load(spark, source_dir).maps.table)


def source_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.source_duplicates(load_raw(spark, source_dir))


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orphan_references(load_raw(spark, source_dir))


def unmapped_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    load = new_load(spark, source_dir)
    return quality.unmapped_codes(load.raw, load.maps)


def invalid_procedure_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.invalid_procedure_codes(source_scan(spark, source_dir, "charge_txn"))


def unparsable_heights(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unparsable_heights(source_scan(spark, source_dir, "visit"))


def vital_plausibility(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.vital_plausibility(source_scan(spark, source_dir, "visit"))


def events_after_death(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.events_after_death(source_scan(spark, source_dir, "patient"),
                                      source_scan(spark, source_dir, "visit"))


def feed_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    return feeds.feed_breaks(feeds.daily_rows(load_raw(spark, source_dir, tuple(feeds.FEED_DATES))))


def implausible_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.implausible_dates(load_raw(spark, source_dir))


def lab_turnaround(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.lab_turnaround(source_scan(spark, source_dir, "lab_component"),
                                  source_scan(spark, source_dir, "lab_order"))


def lab_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts per reason; the quarantined rows themselves are kept in a side table."""
    load = new_load(spark, source_dir)
    rows = quality.lab_quarantine_rows(load.raw["lab_component"], load.raw["lab_order"], load.maps, load.hub())
    kept = materialize_table(rows, os.path.join(load.work_dir, "lab_quarantine"))
    return quality.lab_quarantine(kept)


def slip_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    charges = source_scan(spark, source_dir, "charge_txn").where("feed = 'HB'")
    return identity.slip_identity_clusters(charges)


def reattach_merged_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient identifiers that the patient table lacks and where their rows go; writes the re-attached tables."""
    raw = load_raw(spark, source_dir, ("patient", *identity.PATIENT_TABLES))
    merges = external_lookup_scan(spark, table_path(source_dir, "patient_merge"), "parquet", PATIENT_MERGE)
    work = new_work_dir(spark, "reattach")
    current = identity.current_patients(merges, raw["patient"])
    identity.reattached_tables(raw, current, work)
    return identity.merged_patient_report(raw, current)


def duplicate_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of patients to review before the load gives one person two research IDs."""
    raw = load_raw(spark, source_dir, ("patient", "patient_race", "visit", "visit_dx", "problem"))
    merges = external_lookup_scan(spark, table_path(source_dir, "patient_merge"), "parquet", PATIENT_MERGE)
    return linkage.duplicate_patients(linkage.patient_facts(raw, merges))


# --- release of the research tables ------------------------------------------------

def research_table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    load = new_load(spark, source_dir)
    return release.research_table_profile({name: load.numbered_rows(name) for name in CDM_TABLES})


def demographic_release(spark: SparkSession, source_dir: str) -> DataFrame:
    return release.demographic_release(new_load(spark, source_dir).rows("demographic"))


def diagnosis_counts_release(spark: SparkSession, source_dir: str) -> DataFrame:
    load = new_load(spark, source_dir)
    return release.diagnosis_counts_release(load.rows("diagnosis"), load.rows("demographic"))


def study_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """A study's copy of the research tables under ``spark.clinmorph.study_secret`` or ``CLINMORPH_STUDY_SECRET``."""
    secret = spark.conf.get("spark.clinmorph.study_secret", None) or os.environ.get("CLINMORPH_STUDY_SECRET")
    if not secret or secret == run_secret(spark):
        raise ValueError("a study needs a secret of its own: set spark.clinmorph.study_secret or CLINMORPH_STUDY_SECRET")
    load, work = new_load(spark, source_dir), new_work_dir(spark, "study_extract")
    tables = {name: load.stored_table(name) for name in CDM_TABLES}
    return release.study_extract(tables, analytics.dx_prefix_cohort(tables["diagnosis"]), secret,
                                 os.path.join(work, "extract"), os.path.join(work, "mapping"))


def disclosure_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group sizes per source patient; kept apart like the crosswalk."""
    load = new_load(spark, source_dir)
    found = release.disclosure_risk(load.raw["patient"], load.stored_table("demographic"), load.patient_crosswalk())
    return materialize_table(found, os.path.join(load.crosswalk_dir, "disclosure_risk"))


def crosswalk_rotation(spark: SparkSession, source_dir: str) -> DataFrame:
    """New research patient IDs under ``spark.clinmorph.new_secret`` or ``CLINMORPH_NEW_SECRET``."""
    secret = spark.conf.get("spark.clinmorph.new_secret", None) or os.environ.get("CLINMORPH_NEW_SECRET")
    if not secret or secret == run_secret(spark):
        raise ValueError("new patient IDs need a new secret: set spark.clinmorph.new_secret or CLINMORPH_NEW_SECRET")
    load, work = new_load(spark, source_dir), new_work_dir(spark, "rotation")
    return release.rotate_patient_ids(
        {name: load.numbered_rows(name) for name in CDM_TABLES}, {name: getattr(load, name)() for name in CROSSWALK},
        secret, os.path.join(work, "research"), os.path.join(work, "crosswalks"))


# --- analyses of the research tables -----------------------------------------------

def encounter_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.encounter_volume(new_load(spark, source_dir).encounter())


def demographic_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.demographic_summary(new_load(spark, source_dir).rows("demographic"))


def top_diagnoses(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_diagnoses(new_load(spark, source_dir).rows("diagnosis"))


def lab_loinc_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.lab_loinc_summary(new_load(spark, source_dir).rows("lab_result"))


def vital_summary_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.vital_summary_by_year(new_load(spark, source_dir).rows("vital"))


def prescribing_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.prescribing_coverage(new_load(spark, source_dir).rows("prescribing"))


def procedure_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.procedure_volume(new_load(spark, source_dir).rows("procedures"))


def condition_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.condition_duration(new_load(spark, source_dir).rows("condition"))


def lab_unit_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.lab_unit_variants(new_load(spark, source_dir).rows("lab_result"))


def approx_distinct_patients_by_dx(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_distinct_patients_by_dx(new_load(spark, source_dir).rows("diagnosis"))


def lab_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.lab_value_quantiles(new_load(spark, source_dir).rows("lab_result"))


def frequent_cpt_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.frequent_cpt_codes(new_load(spark, source_dir).rows("procedures"))


def patient_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    load = new_load(spark, source_dir)
    tables = {name: load.rows(name) for name in CDM_TABLES}
    return analytics.patient_profile(tables)


def dx_prefix_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.dx_prefix_cohort(new_load(spark, source_dir).rows("diagnosis"))


def matched_controls(spark: SparkSession, source_dir: str) -> DataFrame:
    load = new_load(spark, source_dir)
    cohort = analytics.dx_prefix_cohort(load.rows("diagnosis"))
    return analytics.matched_controls(cohort, load.stored_table("demographic"), load.encounter())


def cohort_lab_followup(spark: SparkSession, source_dir: str) -> DataFrame:
    load = new_load(spark, source_dir)
    cohort = analytics.dx_prefix_cohort(load.rows("diagnosis"))
    labs = load.stored_rows("lab_result")
    return analytics.cohort_lab_followup(cohort, labs, analytics.most_common_loinc(labs))


def cohort_reidentify(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maps a diagnosis cohort back to source patient keys; kept apart like the crosswalk."""
    load = new_load(spark, source_dir)
    cohort = analytics.dx_prefix_cohort(load.rows("diagnosis"))
    found = cohort.select("patid").join(load.patient_crosswalk(), "patid").select(
        "patid", F.col("patid_ide").alias("pat_id"))
    return materialize_table(found, os.path.join(load.crosswalk_dir, "cohort_reidentify"))


def lab_before_prescription(spark: SparkSession, source_dir: str) -> DataFrame:
    load = new_load(spark, source_dir)
    return analytics.lab_before_prescription(load.stored_table("prescribing"), load.rows("lab_result"))


def condition_treatments(spark: SparkSession, source_dir: str) -> DataFrame:
    load = new_load(spark, source_dir)
    return analytics.condition_treatments(load.rows("condition"), load.rows("prescribing"))


def survival_by_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    load = new_load(spark, source_dir)
    return analytics.survival_by_diagnosis(load.rows("diagnosis"), load.encounter(), load.rows("death"))


def lab_unit_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.lab_unit_factors(new_load(spark, source_dir).rows("lab_result"))


def lab_value_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.lab_value_trend(new_load(spark, source_dir).rows("lab_result"))


def provider_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    load = new_load(spark, source_dir)
    return analytics.provider_panel(load.encounter(), load.rows("diagnosis"),
                                    load.rows("procedures"))


def encounter_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.encounter_intervals(new_load(spark, source_dir).encounter())


def readmission_30d(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.readmission_30d(new_load(spark, source_dir).encounter())


def enrollment_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.enrollment_episodes(new_load(spark, source_dir).encounter())


def comorbidity_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.comorbidity_pairs(new_load(spark, source_dir).rows("diagnosis"))


def provider_shared_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.provider_shared_patients(new_load(spark, source_dir).encounter())


def concurrent_prescriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.concurrent_prescriptions(new_load(spark, source_dir).rows("prescribing"))


# --- continuous loads ------------------------------------------------------------------

def _stream_dirs(load: CdmLoad, name: str) -> tuple[str, str]:
    base = new_work_dir(load.spark, name)
    return os.path.join(base, "sink"), os.path.join(base, "checkpoint")


def lab_result_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    load = new_load(spark, source_dir)
    sink, checkpoint = _stream_dirs(load, "lab_result_stream")
    components = stream_table(spark, source_dir, "lab_component")
    return stream_jobs.load_lab_results(components, load.raw["lab_order"], load.maps, load.hub(), load.secret,
                                        sink, checkpoint)


def lab_volume_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    load = new_load(spark, source_dir)
    sink, checkpoint = _stream_dirs(load, "lab_volume_stream")
    components = stream_table(spark, source_dir, "lab_component")
    return stream_jobs.load_lab_volume(components, load.raw["lab_order"], load.maps, load.hub(), sink, checkpoint)


def charge_dedup_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    base = new_work_dir(spark, "charge_dedup_stream")
    charges = stream_table(spark, source_dir, "charge_txn")
    return stream_jobs.load_charge_dedup(charges, os.path.join(base, "first"), os.path.join(base, "counts"),
                                         os.path.join(base, "checkpoint"))


def critical_lab_alerts_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    base = new_work_dir(spark, "critical_lab_alerts_stream")
    components = stream_table(spark, source_dir, "lab_component")
    return stream_jobs.load_critical_alerts(components, source_scan(spark, source_dir, "lab_order"),
                                            os.path.join(base, "alerts"), os.path.join(base, "earliest"),
                                            os.path.join(base, "checkpoint"))


def critical_lab_followup_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    base = new_work_dir(spark, "critical_lab_followup_stream")
    return stream_jobs.load_missing_followups(
        stream_table(spark, source_dir, "lab_component"), source_scan(spark, source_dir, "lab_order"),
        source_scan(spark, source_dir, "visit"), os.path.join(base, "alerts"), os.path.join(base, "checkpoint"))


# --- current state and audit -----------------------------------------------------------

def lab_component_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current-state table after merging the whole lab component extract."""
    state = new_work_dir(spark, "lab_component_state")
    return incremental.apply_lab_batch(state, source_scan(spark, source_dir, "lab_component"))


def deid_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    load = new_load(spark, source_dir)
    tables = {name: load.stored_table(name) for name in CDM_TABLES}
    xws = {"patient_crosswalk": load.patient_crosswalk(), "encounter_crosswalk": load.encounter_crosswalk(),
           "provider_crosswalk": load.provider_crosswalk()}
    return audit.deid_audit(tables, xws, load.raw)


# --- models ----------------------------------------------------------------------------

def abnormal_flag_model(spark: SparkSession, source_dir: str) -> DataFrame:
    checkpoint_root(spark)
    features = models.abnormal_flag_features(source_scan(spark, source_dir, "lab_component"),
                                             source_scan(spark, source_dir, "code_map"))
    return models.abnormal_flag_model(features.checkpoint())


def readmission_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    checkpoint_root(spark)
    load = new_load(spark, source_dir)
    encounter_table = load.encounter()
    last_day = load.raw["visit"].agg(F.to_date(F.max("contact_date"))).first()[0]
    observed = load.patient_crosswalk().select(
        "patid", F.date_add(F.lit(last_day).cast("date"), F.col("date_shift")).alias("observed_until"))
    features = models.readmission_features(
        encounter_table, load.rows("diagnosis"), load.rows("procedures"),
        load.rows("prescribing"), load.rows("lab_result"),
        load.rows("demographic"), analytics.readmission_30d(encounter_table), observed)
    return models.readmission_risk_model(features.checkpoint())


def vitals_patient_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    checkpoint_root(spark)
    load = new_load(spark, source_dir)
    profiles = models.vital_profiles(load.rows("vital")).checkpoint()
    return models.vitals_patient_clusters(profiles)
