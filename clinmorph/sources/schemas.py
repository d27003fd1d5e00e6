"""Declared schemas of the raw extract and of the research tables."""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(18,4)": T.DecimalType(18, 4),
    "boolean": T.BooleanType(),
}


def _schema(spec: str) -> T.StructType:
    """Schema from ``"name type, name type, ..."`` with the types of ``_TYPES``."""
    fields = []
    for item in spec.split(", "):
        name, type_name = item.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Raw electronic health record extract, one schema per table.
RAW = {
    "patient": _schema(
        "pat_id string, birth_date timestamp_ntz, death_date timestamp_ntz, sex_c int, ethnic_group_c int"
    ),
    "patient_race": _schema("pat_id string, patient_race_c int"),
    "visit": _schema(
        "pat_enc_csn_id bigint, pat_id string, contact_date timestamp_ntz, checkin_time timestamp_ntz, "
        "visit_provider_id string, enc_type_c int, height string, weight double, bp_systolic int, "
        "bp_diastolic int, bmi double"
    ),
    "visit_dx": _schema("pat_enc_csn_id bigint, icd9_code string"),
    "social_history": _schema(
        "pat_enc_csn_id bigint, tobacco_user_c int, cigarettes_yn string, pipes_yn string, cigars_yn string, "
        "snuff_yn string, chew_yn string"
    ),
    "charge_txn": _schema(
        "feed string, pat_enc_csn_id bigint, charge_slip_number string, int_pat_id string, cpt_code string, "
        "orig_service_date timestamp_ntz, tx_type_c int"
    ),
    "med_order": _schema(
        "order_med_id bigint, pat_enc_csn_id bigint, medication_id bigint, hv_discr_freq_id int, "
        "ordering_date timestamp_ntz, order_start_time timestamp_ntz, start_date timestamp_ntz, "
        "order_inst timestamp_ntz, order_end_time timestamp_ntz, med_dis_disp_qty double, refills int"
    ),
    "med_order_link": _schema("order_med_id bigint"),
    "lab_order": _schema(
        "order_proc_id bigint, pat_enc_csn_id bigint, order_type_c int, ordering_date timestamp_ntz"
    ),
    "lab_component": _schema(
        "order_proc_id bigint, component_id bigint, result_status_c int, result_date timestamp_ntz, "
        "comp_obs_inst_tm timestamp_ntz, ord_num_value decimal(18,4), ord_value string, reference_unit string, "
        "reference_low string, reference_high string, result_flag_c int, update_date timestamp_ntz"
    ),
    "problem": _schema(
        "problem_list_id bigint, pat_id string, problem_ept_csn bigint, noted_date timestamp_ntz, "
        "resolved_date timestamp_ntz, problem_status_c int, icd9_code string"
    ),
    "code_map": _schema("domain string, code string, name string, cdm_code string"),
}

RAW_TABLES = list(RAW)

# Patient identifiers retired by a merge; kept by the registry office, apart from the extract's own tables.
PATIENT_MERGE = _schema("retired_pat_id string, surviving_pat_id string")

# Crosswalks between source keys and research keys; stored apart from the
# research tables because together with the secret they re-identify patients.
CROSSWALK = {
    "patient_crosswalk": _schema("patid_ide string, patid bigint, date_shift int"),
    "encounter_crosswalk": _schema("encounterid_ide bigint, encounterid bigint"),
    "provider_crosswalk": _schema("providerid_ide string, providerid bigint"),
}

_PROCEDURE_COLUMNS = (
    "patid bigint, encounterid bigint, enc_type string, admit_date date, providerid bigint, px_date date, "
    "px string, px_type string, px_source string, raw_px string, raw_px_type string"
)

# Research common-data-model tables.
CDM = {
    "demographic": _schema(
        "patid bigint, birth_date date, birth_time string, sex string, hispanic string, race string, "
        "biobank_flag string, raw_sex string, raw_hispanic string, raw_race string"
    ),
    "encounter": _schema(
        "encounterid bigint, patid bigint, admit_date date, admit_time string, discharge_date date, "
        "discharge_time string, providerid bigint, enc_type string, facilityid string, "
        "discharge_disposition string, discharge_status string, drg string, drg_type string, "
        "admitting_source string, raw_siteid string, raw_enc_type string, raw_discharge_disposition string, "
        "raw_discharge_status string, raw_drg_type string, raw_admitting_source string"
    ),
    "enrollment": _schema(
        "patid bigint, enr_start_date date, enr_end_date date, chart string, enr_basis string"
    ),
    "diagnosis": _schema(
        "diagnosisid bigint, patid bigint, encounterid bigint, enc_type string, admit_date date, "
        "providerid bigint, dx string, dx_type string, dx_source string, pdx string, raw_dx string, "
        "raw_dx_type string, raw_dx_source string, raw_pdx string"
    ),
    "vital": _schema(
        "vitalid bigint, patid bigint, encounterid bigint, measure_date date, measure_time string, "
        "vital_source string, ht double, wt double, diastolic int, systolic int, original_bmi double, "
        "bp_position string, smoking string, tobacco string, tobacco_type string, raw_diastolic string, "
        "raw_systolic string, raw_bp_position string, raw_smoking string, raw_tobacco string"
    ),
    "death": _schema(
        "patid bigint, death_date date, death_date_impute string, death_source string, "
        "death_match_confidence string"
    ),
    "procedures": _schema("proceduresid bigint, " + _PROCEDURE_COLUMNS),
    "prescribing": _schema(
        "prescribingid bigint, patid bigint, encounterid bigint, providerid bigint, order_date date, "
        "order_time string, start_date date, end_date date, rx_quantity double, rx_refills int, "
        "rx_days_supply int, rx_frequency string, rx_basis string, rxnorm_cui string, raw_rx_med_name string, "
        "raw_rx_frequency string, raw_rxnorm_cui string"
    ),
    "lab_result": _schema(
        "lab_result_cm_id bigint, patid bigint, encounterid bigint, lab_name string, specimen_source string, "
        "lab_loinc string, priority string, result_loc string, lab_px string, lab_px_type string, "
        "lab_order_date date, specimen_date date, specimen_time string, result_date date, result_time string, "
        "result_qual string, result_num string, result_modifier string, result_unit string, "
        "norm_range_low string, norm_modifier_low string, norm_range_high string, norm_modifier_high string, "
        "abn_ind string"
    ),
    "condition": _schema(
        "conditionid bigint, patid bigint, encounterid bigint, report_date date, resolve_date date, "
        "onset_date date, condition_status string, condition string, condition_type string, "
        "condition_source string"
    ),
}

CDM_TABLES = list(CDM)

# One procedure feed before the two feeds are numbered together.
PROCEDURE_FEED = _schema(_PROCEDURE_COLUMNS)
