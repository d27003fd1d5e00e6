"""Edge cases of the relational operators and the procedure feeds."""

import datetime as dt

import pytest

from clinmorph.operators import relational as R
from clinmorph.plans import cdm


def test_conflicting_slips_count_a_missing_owner(spark):
    rows = [("S1", "A"), ("S1", "A"), ("S2", "A"), ("S2", "B"), ("S3", "A"), ("S3", None), ("S4", None),
            ("S4", None), (None, "A"), (None, "B")]
    df = spark.createDataFrame(rows, "slip string, owner string")
    got = {r.slip: r.n_owners for r in R.conflicting_keys(df, "slip", "owner").collect()}
    assert got == {"S2": 2, "S3": 2}


def test_null_safe_lookup(spark):
    facts = spark.createDataFrame([(1,), (None,), (6,)], "t int")
    mapping = spark.createDataFrame([("1", "AV"), (None, "NI")], "code string, cdm string")
    out = R.lookup_null_safe(facts, mapping, facts.t.cast("string"), "code", "cdm", "enc_type")
    assert sorted(out.collect(), key=lambda r: (r.t is None, r.t)) == [(1, "AV"), (6, None), (None, "NI")]
    twice = mapping.unionByName(spark.createDataFrame([("1", "ED")], "code string, cdm string"))
    with pytest.raises(Exception, match="several rows"):
        R.lookup_null_safe(facts, twice, facts.t.cast("string"), "code", "cdm", "enc_type").collect()


def test_activity_span_needs_more_than_threshold(spark):
    rows = [(1, dt.date(2020, 1, 1), dt.date(2020, 1, 1)), (2, dt.date(2020, 1, 1), dt.date(2020, 1, 31)),
            (3, dt.date(2020, 1, 1), dt.date(2020, 2, 1)), (4, None, None)]
    df = spark.createDataFrame(rows, "k int, s date, e date")
    assert [r.k for r in R.activity_spans(df, "k", "s", "e", 30).collect()] == [3]


def _hub(spark):
    return spark.createDataFrame(
        [(100, 1, 11, "AV", dt.date(2020, 1, 1), "08:00", 5, -3)],
        "pat_enc_csn_id bigint, encounterid bigint, patid bigint, enc_type string, admit_date date, "
        "admit_time string, providerid bigint, date_shift int")


def test_facility_lines_deduplicate_but_professional_do_not(spark):
    day1, day2 = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)
    charges = spark.createDataFrame([
        ("HB", 100, "S1", "Z1", "99213", day1, 1), ("HB", 100, "S1", "Z1", "99213", day1, 1),
        ("HB", 100, "S1", "Z1", "99213", day2, 1), ("HB", 100, "S2", "Z1", "W1234", day1, 1),
        ("HB", 100, "S3", "Z1", "80053", day1, 1), ("HB", 100, "S3", "Z2", "80053", day1, 1),
        ("HB", 100, None, "Z1", "80053", day1, 1),
        ("PB", 100, None, None, "99213", day1, 1), ("PB", 100, None, None, "99213", day1, 1),
        ("PB", 100, None, None, "99213", day2, 1), ("PB", 100, None, None, "99213", day2, 2),
        ("PB", 101, None, None, "99213", day2, 1),
    ], "feed string, pat_enc_csn_id bigint, charge_slip_number string, int_pat_id string, cpt_code string, "
       "orig_service_date timestamp_ntz, tx_type_c int")
    facility = cdm.procedures_facility(charges, _hub(spark)).collect()
    professional = cdm.procedures_professional(charges, _hub(spark)).collect()
    assert [(r.px, r.px_type) for r in facility] == [("99213", "C1"), ("99213", "C1")]
    assert len(professional) == 3 and all(r.px_date == dt.date(2020, 1, 1) for r in professional)
