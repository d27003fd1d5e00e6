"""Hand-computed cases of the column rules."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from clinmorph.functions import expressions as X
from clinmorph.functions import rules


def _one_col(spark, values, type_name):
    return spark.createDataFrame([(v,) for v in values], f"x {type_name}")


def test_shift_date_and_time_of_day(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 3, 5, 14, 47), -10)], "ts timestamp_ntz, d int")
    row = df.select(X.shift_date("ts", "d").alias("day"), X.hhmm("ts").alias("t")).first()
    assert row.day == dt.date(2020, 2, 24)
    assert row.t == "14:47"


def test_height_and_weight(spark):
    heights = ["5' 4.5\"", "5'10\"", "5'", "70", " 5' 10\" ", "170 cm", "n/a", "", None, "5' 10\" tall", "5'\n"]
    got = [r[0] for r in _one_col(spark, heights, "string").select(X.height_inches("x")).collect()]
    assert got == [64.5, 70.0, 60.0, None, 70.0, None, None, None, None, None, 60.0]
    weights = _one_col(spark, [2408.0, 0.0, None], "double").select(X.ounces_to_pounds("x")).collect()
    assert [r[0] for r in weights] == [150.5, 0.0, None]


def test_tobacco_codes(spark):
    rows = [
        ("Yes", "Y", "N", "N", "N", "N"),
        (None, "Y", None, None, None, None),
        ("Quit", "N", "N", "N", "N", "Y"),
        (None, None, None, None, None, None),
        ("Passive", "y", "N", "N", "N", "N"),
        ("Unknown", "N", "N", "Y", "N", "N"),
    ]
    df = spark.createDataFrame(rows, "name string, c string, p string, g string, s string, w string")
    codes = X.tobacco_codes("name", "c", "p", "g", "s", "w")
    got = [tuple(r) for r in df.select(codes["smoking"], codes["tobacco"], codes["tobacco_type"]).collect()]
    assert got == [("05", "01", "01"), (None, "NI", "01"), ("04", "03", "02"), ("04", "NI", "04"),
                   ("04", "04", "04"), (None, "NI", "01")]


def test_procedure_code_shapes(spark):
    codes = ["99213", "+0042T", "0001F", "V2020", "W1234", "j1100", "99213 ", " 99213", None, "9921", "99213\n",
             "A12-4", "+99213"]
    got = [r[0] for r in _one_col(spark, codes, "string").select(X.procedure_code_type("x")).collect()]
    assert got == ["C1", "C2", "C2", "HC", "ERROR", "ERROR", "ERROR", "ERROR", "ERROR", "ERROR", "ERROR",
                   "ERROR", "ERROR"]


def test_lab_values(spark):
    rows = [(Decimal("0.5"), None), (Decimal("9999999"), "Positive"), (Decimal("9999999"), "see note"),
            (None, "Positive"), (Decimal("9999999"), " Positive"), (Decimal("12"), "12"),
            (Decimal("-3.25"), None), (Decimal("0"), None), (Decimal("100.1000"), None)]
    df = spark.createDataFrame(rows, "n decimal(18,4), t string")
    got = [tuple(r) for r in df.select(X.result_qual("n", "t"), X.result_num("n"), X.result_usable("n", "t")).collect()]
    assert got == [("NI", "0.5", True), ("POSITIVE", None, True), ("UN", None, False), ("NI", None, False),
                   ("UN", None, False), ("NI", "12", True), ("NI", "-3.25", True), ("NI", "0", True),
                   ("NI", "100.1", True)]


def test_units(spark):
    units = ["Thousand cells/uL", "Thousand/uL", "mcg/dL", "MCG/dL", "Units/L", "cells/uL", None]
    got = [r[0] for r in _one_col(spark, units, "string").select(X.normalize_unit("x")).collect()]
    assert got == ["Thousand cell/uL", "K/uL", "mcg/dL", "UG/dL", "U/L", "cell/uL", None]


def test_low_bounds(spark):
    lows = ["> OR = 60", "< OR = 5", "<5", ">5", ">=5", "<=5", "3.5", "NORMAL", ">", None]
    got = [tuple(r) for r in _one_col(spark, lows, "string").select(
        X.range_low_value("x"), X.range_low_modifier("x")).collect()]
    assert got == [("60", "GE"), ("5", "LE"), ("5", "LT"), ("5", "GT"), ("5", "GE"), ("5", "LE"), ("3.5", "EQ"),
                   ("NMAL", "EQ"), (None, "GT"), (None, "EQ")]


def test_high_bounds(spark):
    highs = [">60", ">=60", ">9Immune", "<2.2", "<=60", "<100", "<=100", "<5", "10.5", None]
    got = [tuple(r) for r in _one_col(spark, highs, "string").select(
        X.range_high_value("x"), X.range_high_modifier("x")).collect()]
    assert got == [("60", "GT"), ("60", "GE"), ("9", "LT"), ("2.2", "LT"), ("60", "LE"), ("100", "LT"),
                   ("100", "LE"), ("<5", "LE"), ("10.5", "LE"), (None, "NO")]


def test_status_and_flags(spark):
    got = [r[0] for r in _one_col(spark, [1, 2, 4, None], "int").select(X.condition_status("x")).collect()]
    assert got == ["AC", "RS", "NI", "NI"]
    flags = [r[0] for r in _one_col(spark, [1, 2, 3, 4, 5, 6, 7, 8, None], "int").select(
        X.abnormal_indicator("x")).collect()]
    assert flags == ["NI", "AB", "CR", "AL", "AH", "CL", "CH", "NI", "NI"]


def test_recode_labels_are_exact(spark):
    labels = ["Asian", "Asian ", "white or caucasian", "Patient Refused", None]
    got = [r[0] for r in _one_col(spark, labels, "string").select(
        X.recode("x", rules.RACE, rules.RACE_DEFAULT)).collect()]
    assert got == ["02", "NI", "NI", "07", "NI"]


def test_empty_text_is_null(spark):
    got = [r[0] for r in _one_col(spark, ["", " ", "a", None], "string").select(X.empty_to_null("x")).collect()]
    assert got == [None, " ", "a", None]


def test_time_of_day_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(dt.datetime(2020, 3, 8, 2, 30),)], "ts timestamp_ntz")
        row = df.select(X.hhmm("ts").alias("t"), X.shift_date("ts", F.lit(0)).alias("d")).first()
        assert (row.t, row.d) == ("02:30", dt.date(2020, 3, 8))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
