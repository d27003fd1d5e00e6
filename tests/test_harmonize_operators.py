"""DataFrame operators over the harmonisation rules."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from clinmorph.functions import rules
from clinmorph.operators import harmonize as H


def test_filter_rows_uses_three_valued_logic(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "k int, v string")
    got = [r.k for r in H.filter_rows(df, [F.col("v") != "b", F.col("k") > 0]).collect()]
    assert got == [1]


def test_lookups(spark):
    facts = spark.createDataFrame([(1,), (2,), (8,)], "f int")
    freq = spark.createDataFrame([("1", "01"), ("2", None), ("08", "08")], "code string, cdm string")
    left = H.lookup_left(facts.withColumn("code", F.col("f").cast("string")), freq, ["code"], ["cdm"],
                         {"cdm": "NI"})
    assert sorted((r.f, r.cdm) for r in left.collect()) == [(1, "01"), (2, None), (8, "NI")]
    inner = H.lookup_cast_key(facts, freq, "f", "code")
    assert sorted(r.f for r in inner.collect()) == [1, 2]
    pairs = H.join_inner(facts.withColumn("code", F.lit("1")), freq, ["code"], ["cdm"])
    assert pairs.count() == 3


def test_date_time_split_and_first_available(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 3, 5, 14, 47), None, -10)], "a timestamp_ntz, b timestamp_ntz, d int")
    out = H.split_date_time(H.first_available(df, ["b", "a"], "c"), "c", "day", "time", "00:00", "d").first()
    assert (out.day, out.time) == (dt.date(2020, 2, 24), "14:47")
    shifted = H.shift_dates(df, ["a", "b"], "d").first()
    assert (shifted.a, shifted.b) == (dt.date(2020, 2, 24), None)


def test_rule_operators(spark):
    df = spark.createDataFrame(
        [("5' 4.5\"", 2408.0, "99213", Decimal("9999999"), "Positive", "Thousand cells/uL", "> OR = 60", "<=100",
          "Female", "Y", "Yes")],
        "height string, weight double, code string, n decimal(18,4), t string, unit string, low string, "
        "high string, sex string, cig string, status string")
    out = H.normalize_body_measures(df)
    out = H.recode_values(out, "sex", rules.SEX, rules.SEX_DEFAULT, "sex_code")
    out = H.derive_tobacco(out, ["cig", "cig", "cig", "cig", "cig"], "status")
    out = H.classify_procedure_codes(out, "code")
    out = H.split_lab_values(out, "n", "t")
    out = H.parse_range_high(H.parse_range_low(H.normalize_units(out, "unit"), "low"), "high")
    r = out.first()
    assert (r.ht, r.wt, r.sex_code, r.smoking, r.tobacco, r.tobacco_type, r.px_type) == \
        (64.5, 150.5, "F", "05", "01", "01", "C1")
    assert (r.result_qual, r.result_num, r.result_unit) == ("POSITIVE", None, "Thousand cell/uL")
    assert (r.norm_range_low, r.norm_modifier_low, r.norm_range_high, r.norm_modifier_high) == ("60", "GE", "100", "LE")
    dropped = H.classify_procedure_codes(df.withColumn("code", F.lit("W1234")), "code").count()
    assert dropped == 0
