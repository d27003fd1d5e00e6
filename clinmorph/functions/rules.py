"""Recoding rules of the research data model, kept as data.

Each table lists the source label (or code) and the research code it becomes,
in the order the rules are tested; the first match wins. Labels compare
exactly: case and surrounding spaces matter. Values that match nothing take
the table's default.
"""

from __future__ import annotations

# Sex labels of the source dictionary -> research sex code.
SEX = [
    ("Female", "F"),
    ("Male", "M"),
]
SEX_DEFAULT = "UN"

# Ethnic group labels -> research hispanic code.
HISPANIC = [
    ("Hispanic or Latino", "Y"),
    ("I choose not to provide this information", "R"),
    ("Unknown/Other", "UN"),
    ("Unknown", "UN"),
]
HISPANIC_DEFAULT = "N"

# Race labels -> research race code.
RACE = [
    ("American Indian or Alaska Native", "01"),
    ("Asian", "02"),
    ("Black or African-American", "03"),
    ("Native Hawaiian and Other Pacific Islander", "04"),
    ("White or Caucasian", "05"),
    ("More Than One Race", "06"),
    ("Patient Refused", "07"),
    ("I choose not to provide this information", "07"),
    ("Unknown", "UN"),
    ("Unknown/Other", "UN"),
    ("Other", "OT"),
]
RACE_DEFAULT = "NI"

# Tobacco user status labels -> research tobacco code.
TOBACCO = [
    ("Quit", "03"),
    ("Passive", "04"),
    ("Never", "02"),
    ("Not Asked", "NI"),
    ("Yes", "01"),
]
TOBACCO_DEFAULT = "NI"

# Tobacco user status labels -> research smoking code, used only when the
# patient smokes cigarettes, pipes or cigars; an unlisted label gives NULL.
SMOKING_WHEN_SMOKER = [
    ("Quit", "03"),
    ("Passive", "OT"),
    ("Never", "04"),
    ("Not Asked", "NI"),
    ("Yes", "05"),
]
SMOKING_NON_SMOKER = "04"

# Tobacco type: smoked products, then smokeless products, then neither.
TOBACCO_TYPE_SMOKED = "01"
TOBACCO_TYPE_SMOKELESS = "02"
TOBACCO_TYPE_NONE = "04"

# Recoding of each dictionary domain of the code map: (rules, default).
DICTIONARY_RULES = {
    "sex": (SEX, SEX_DEFAULT),
    "ethnic_group": (HISPANIC, HISPANIC_DEFAULT),
    "race": (RACE, RACE_DEFAULT),
    "tobacco_user": (TOBACCO, TOBACCO_DEFAULT),
}

# Abnormal result flag codes -> research abnormal indicator.
ABNORMAL_FLAG = [
    (2, "AB"),
    (3, "CR"),
    (4, "AL"),
    (5, "AH"),
    (6, "CL"),
    (7, "CH"),
]
ABNORMAL_FLAG_DEFAULT = "NI"

# Problem list status codes -> research condition status.
CONDITION_STATUS = [
    (1, "AC"),
    (2, "RS"),
]
CONDITION_STATUS_DEFAULT = "NI"

# Billing procedure code shapes, tested in order, each over the whole value:
# CPT level I, CPT category II/III (optional leading '+'), HCPCS level II.
PROCEDURE_CODE_SHAPES = [
    ("C1", r"^[0-9]{5}\z"),
    ("C2", r"^\+?[0-9]{4}[A-Z]\z"),
    ("HC", r"^[A-V][0-9]{4}\z"),
]
PROCEDURE_CODE_ERROR = "ERROR"

# In-band marker of a qualitative lab result in the numeric value column.
QUALITATIVE_SENTINEL = 9999999

# Upper-cased qualitative lab results that the research table accepts.
QUALITATIVE_RESULTS = ["BORDERLINE", "POSITIVE", "NEGATIVE", "UNDETERMINED"]
QUALITATIVE_OTHER = "UN"
QUALITATIVE_NOT_APPLICABLE = "NI"

# Lab unit rewrites: (pattern, replacement); only the first pattern found in
# the text applies, to all of its occurrences.
UNIT_REWRITES = [
    ("cells", "cell"),
    ("Thousand", "K"),
    ("Units", "U"),
    ("MCG", "UG"),
]

# Lower reference bound: comparator tests in order (substring, modifier).
LOW_BOUND_MODIFIERS = [
    ("> OR =", "GE"),
    (">=", "GE"),
    ("< OR =", "LE"),
    ("<=", "LE"),
    ("<", "LT"),
    (">", "GT"),
]
LOW_BOUND_DEFAULT = "EQ"

# Upper reference bound: whole-value matches -> (value, modifier).
HIGH_BOUNDS = [
    (">60", "60", "GT"),
    (">=60", "60", "GE"),
    (">9Immune", "9", "LT"),
    ("<2.2", "2.2", "LT"),
    ("<=60", "60", "LE"),
    ("<100", "100", "LT"),
    ("<=100", "100", "LE"),
]
HIGH_BOUND_NULL_MODIFIER = "NO"
HIGH_BOUND_DEFAULT_MODIFIER = "LE"

# Lab order types whose results are loaded: lab and conversion orders.
LAB_ORDER_TYPES = [7, 61]
# Result status of a final lab result.
FINAL_RESULT_STATUS = 3
# Professional billing transaction type of a charge.
CHARGE_TX_TYPE = 1
# Problem list status of a deleted entry.
DELETED_PROBLEM_STATUS = 3

# Ranges of generated research IDs: (first value, largest allowed value).
ID_RANGES = {
    "encounterid": (9_999_999, 999_999_999),
    "providerid": (10_000, 999_999_999),
    "diagnosisid": (39_712_445, 9_999_999_999),
    "vitalid": (100_000, 9_999_999_999),
    "proceduresid": (10_000_000, 999_999_999),
    "prescribingid": (25_376_761, 999_999_999),
    "lab_result_cm_id": (10_000_000, 99_999_999_999),
    "conditionid": (10_000, 9_999_999_999),
}
# Research patient IDs lie in [PATID_LOW, PATID_HIGH).
PATID_LOW = 999_999
PATID_HIGH = 9_999_999_999
# Date offsets lie in -MAX_SHIFT_DAYS .. -1.
MAX_SHIFT_DAYS = 364
# Enrollment needs a span strictly longer than this many days.
MIN_ENROLLMENT_DAYS = 30
