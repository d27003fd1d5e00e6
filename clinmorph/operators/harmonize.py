"""Harmonisation steps as DataFrame-in, DataFrame-out operators.

Each adds columns computed by the expressions of ``clinmorph.functions`` and
keeps every input row and column, so steps chain freely and stay inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinmorph.functions import expressions as X
from clinmorph.functions import rules


def filter_rows(df: DataFrame, conditions: Sequence[Column]) -> DataFrame:
    """Rows for which every condition is true; an unknown (NULL) condition drops the row."""
    if not conditions:
        return df
    return df.where(reduce(lambda a, b: a & b, [F.coalesce(c, F.lit(False)) for c in conditions]))


def join_inner(left: DataFrame, right: DataFrame, on: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Equi-join keeping ``cols`` of ``right``; several partners give several rows."""
    return left.join(right.select(*on, *cols), list(on), "inner")


def lookup_left(df: DataFrame, dim: DataFrame, on: Sequence[str], cols: Sequence[str],
                defaults: dict[str, object] | None = None) -> DataFrame:
    """Optional enrichment: a left join keeping ``cols``, with defaults for rows without a partner."""
    defaults = defaults or {}
    renamed = dim.select(*on, *[F.col(c).alias(f"__lk_{c}") for c in cols], F.lit(True).alias("__lk_hit"))
    joined = df.join(renamed, list(on), "left")
    out = [F.when(F.col("__lk_hit").isNull() & F.lit(c in defaults), F.lit(defaults.get(c)))
           .otherwise(F.col(f"__lk_{c}")).alias(c) for c in cols]
    return joined.select(*df.columns, *out)


def lookup_cast_key(df: DataFrame, dim: DataFrame, number_key: str, text_key: str) -> DataFrame:
    """Inner join of a numeric code to a text code compared as decimal text (8 does not match '08')."""
    return df.join(dim, X.as_code_text(number_key) == F.col(text_key), "inner")


def shift_dates(df: DataFrame, cols: Sequence[str], offset_col: str) -> DataFrame:
    """Replaces date-times by their calendar dates moved by the row's offset in days."""
    return df.withColumns({c: X.shift_date(c, offset_col) for c in cols})


def recode_values(df: DataFrame, col: str, mapping, default, out: str) -> DataFrame:
    """First-match recoding of exact values into ``out``; misses and NULL take ``default``."""
    return df.withColumn(out, X.recode(col, mapping, default))


def split_date_time(df: DataFrame, col: str, date_out: str, time_out: str, default_time: str | None = None,
                    offset_col: str | None = None) -> DataFrame:
    """Calendar date (shifted by ``offset_col`` if given) and ``HH:mm`` text of a date-time."""
    day = X.shift_date(col, offset_col) if offset_col else F.to_date(col)
    time = X.hhmm(col) if default_time is None else F.coalesce(X.hhmm(col), F.lit(default_time))
    return df.withColumns({date_out: day, time_out: time})


def first_available(df: DataFrame, cols: Sequence[str], out: str) -> DataFrame:
    """The first non-NULL of ``cols``, in priority order."""
    return df.withColumn(out, F.coalesce(*cols))


def normalize_body_measures(df: DataFrame, height: str = "height", weight: str = "weight",
                            ht_out: str = "ht", wt_out: str = "wt") -> DataFrame:
    """Feet-and-inches text to inches, and ounces to pounds."""
    return df.withColumns({ht_out: X.height_inches(height), wt_out: X.ounces_to_pounds(weight)})


def derive_tobacco(df: DataFrame, flags: Sequence[str], status_name: str) -> DataFrame:
    """``smoking``, ``tobacco`` and ``tobacco_type`` from the status label and the five product
    flags (cigarettes, pipes, cigars, snuff, chew)."""
    return df.withColumns(X.tobacco_codes(status_name, *flags))


def classify_procedure_codes(df: DataFrame, code: str, out: str = "px_type", keep_errors: bool = False) -> DataFrame:
    """Labels billing codes C1, C2 or HC by shape and drops the rest unless ``keep_errors``."""
    typed = df.withColumn(out, X.procedure_code_type(code))
    return typed if keep_errors else typed.where(F.col(out) != F.lit(rules.PROCEDURE_CODE_ERROR))


def split_lab_values(df: DataFrame, num: str = "ord_num_value", text: str = "ord_value",
                     keep_unusable: bool = False) -> DataFrame:
    """``result_qual`` and ``result_num`` of raw lab values; uninterpretable rows drop unless kept."""
    out = df.withColumns({"result_qual": X.result_qual(num, text), "result_num": X.result_num(num),
                          "usable": X.result_usable(num, text)})
    return out if keep_unusable else out.where("usable").drop("usable")


def normalize_units(df: DataFrame, col: str = "reference_unit", out: str = "result_unit") -> DataFrame:
    return df.withColumn(out, X.normalize_unit(col))


def parse_range_low(df: DataFrame, col: str = "reference_low") -> DataFrame:
    return df.withColumns({"norm_range_low": X.range_low_value(col),
                           "norm_modifier_low": X.range_low_modifier(col)})


def parse_range_high(df: DataFrame, col: str = "reference_high") -> DataFrame:
    return df.withColumns({"norm_range_high": X.range_high_value(col),
                           "norm_modifier_high": X.range_high_modifier(col)})
