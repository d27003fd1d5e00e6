"""Column expressions of the research data model.

Every function here returns a Spark ``Column`` built from built-in functions,
so it runs inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinmorph.functions import rules


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c: str | Column) -> Column:
    """The empty string means "no value"; strings of spaces are kept."""
    c = col_(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def hhmm(ts: str | Column) -> Column:
    """Time of day of a zone-less date-time as 24-hour ``HH:mm`` text.

    Read from the value's own text (``yyyy-MM-dd HH:mm:ss``), so no session
    time zone is involved and wall times in a daylight-saving gap stay as
    written.
    """
    text = col_(ts).cast("timestamp_ntz").cast("string")
    return F.substring(text, 12, 5)


def shift_date(ts: str | Column, offset: str | Column) -> Column:
    """Calendar date of a date-time moved by a whole number of days."""
    return F.date_add(F.to_date(col_(ts)), col_(offset).cast("int"))


def recode(value: str | Column, mapping, default) -> Column:
    """First-match recoding of exact values; NULL and misses take the default."""
    value = col_(value)
    expr = None
    for src, dst in mapping:
        cond = value == F.lit(src)
        expr = F.when(cond, F.lit(dst)) if expr is None else expr.when(cond, F.lit(dst))
    if default is None:
        return expr.otherwise(F.lit(None).cast("string"))
    return expr.otherwise(F.lit(default))


def as_code_text(c: str | Column) -> Column:
    """Decimal text of an integer source code, as the code maps store it."""
    return col_(c).cast("string")


# --- keyed hashing -----------------------------------------------------------

NULL_MARK = "␀"
FIELD_SEP = "␟"


def serialize(cols) -> Column:
    """Unambiguous text of a tuple of columns with NULL marked explicitly."""
    parts = [F.coalesce(F.concat(F.lit("v"), col_(c).cast("string")), F.lit(NULL_MARK)) for c in cols]
    return F.concat_ws(FIELD_SEP, *parts)


def keyed_digest(secret: str, tag: str, cols) -> Column:
    """SHA-256 hex digest of ``secret:tag:values``."""
    return F.sha2(F.concat(F.lit(f"{secret}:{tag}:"), serialize(cols)), 256)


def digest_number(digest: Column, hex_digits: int = 15) -> Column:
    """Leading hex digits of a digest as a non-negative bigint."""
    return F.conv(F.substring(digest, 1, hex_digits), 16, 10).cast("long")


def keyed_number(secret: str, tag: str, cols) -> Column:
    return digest_number(keyed_digest(secret, tag, cols))


# --- body measures -------------------------------------------------------------

# Feet, an apostrophe, optional spaces, then optional inches and closing quote.
HEIGHT_PATTERN = r"^([0-9]+)' *([0-9]+(\.[0-9]+)?)?\"?\z"


def height_inches(height: str | Column) -> Column:
    """Height text in feet and inches, such as ``5' 4.5"``, as inches."""
    text = F.regexp_replace(col_(height), r"^\s+|\s+\z", "")
    ok = text.rlike(HEIGHT_PATTERN)
    feet = F.regexp_extract(text, HEIGHT_PATTERN, 1).cast("double")
    inch_text = F.regexp_extract(text, HEIGHT_PATTERN, 2)
    inches = F.when(inch_text == "", F.lit(0.0)).otherwise(inch_text.cast("double"))
    return F.when(ok, feet * 12.0 + inches).otherwise(F.lit(None).cast("double"))


def ounces_to_pounds(weight: str | Column) -> Column:
    return col_(weight).cast("double") / 16.0


# --- tobacco -----------------------------------------------------------------

def is_yes(flag: str | Column) -> Column:
    """A product flag counts only when it is exactly ``Y``."""
    return F.coalesce(col_(flag) == F.lit("Y"), F.lit(False))


def tobacco_codes(status_name, cigarettes, pipes, cigars, snuff, chew) -> dict[str, Column]:
    """Research smoking, tobacco and tobacco-type codes."""
    smoked = is_yes(cigarettes) | is_yes(pipes) | is_yes(cigars)
    smokeless = is_yes(snuff) | is_yes(chew)
    smoking = F.when(smoked, recode(status_name, rules.SMOKING_WHEN_SMOKER, None)).otherwise(
        F.lit(rules.SMOKING_NON_SMOKER)
    )
    tobacco = recode(status_name, rules.TOBACCO, rules.TOBACCO_DEFAULT)
    tobacco_type = (
        F.when(smoked, F.lit(rules.TOBACCO_TYPE_SMOKED))
        .when(smokeless, F.lit(rules.TOBACCO_TYPE_SMOKELESS))
        .otherwise(F.lit(rules.TOBACCO_TYPE_NONE))
    )
    return {"smoking": smoking, "tobacco": tobacco, "tobacco_type": tobacco_type}


# --- procedure codes -------------------------------------------------------------

def procedure_code_type(code: str | Column) -> Column:
    """C1, C2 or HC by the shape of the whole code; anything else is ERROR."""
    code = col_(code)
    expr = None
    for label, pattern in rules.PROCEDURE_CODE_SHAPES:
        cond = F.coalesce(code.rlike(pattern), F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(rules.PROCEDURE_CODE_ERROR))


# --- lab values ------------------------------------------------------------------

def _is_sentinel(num: Column) -> Column:
    return num == F.lit(rules.QUALITATIVE_SENTINEL).cast("decimal(18,4)")


def _qualitative_ok(text: Column) -> Column:
    return F.coalesce(F.upper(text).isin(*rules.QUALITATIVE_RESULTS), F.lit(False))


def result_qual(num: str | Column, text: str | Column) -> Column:
    num, text = col_(num), col_(text)
    return (
        F.when(_is_sentinel(num) & _qualitative_ok(text), F.upper(text))
        .when(_is_sentinel(num), F.lit(rules.QUALITATIVE_OTHER))
        .otherwise(F.lit(rules.QUALITATIVE_NOT_APPLICABLE))
    )


def plain_decimal_text(num: str | Column) -> Column:
    """Decimal as plain text without trailing fractional zeros or a bare point."""
    text = col_(num).cast("string")
    trimmed = F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(trimmed, r"\.$", "")


def result_num(num: str | Column) -> Column:
    num = col_(num)
    return F.when(_is_sentinel(num), F.lit(None).cast("string")).otherwise(plain_decimal_text(num))


def result_usable(num: str | Column, text: str | Column) -> Column:
    """A numeric result, or a sentinel carrying an accepted qualitative word."""
    num, text = col_(num), col_(text)
    return num.isNotNull() & (~_is_sentinel(num) | _qualitative_ok(text))


def normalize_unit(unit: str | Column) -> Column:
    unit = col_(unit)
    expr = None
    for pattern, replacement in rules.UNIT_REWRITES:
        cond = unit.contains(pattern)
        value = F.replace(unit, F.lit(pattern), F.lit(replacement))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(unit)


def range_low_value(low: str | Column) -> Column:
    low = col_(low)
    stripped = F.regexp_replace(low, "[<>]", "")
    stripped = F.replace(stripped, F.lit("OR"), F.lit(""))
    stripped = F.replace(stripped, F.lit("="), F.lit(""))
    return empty_to_null(F.trim(stripped))


def range_low_modifier(low: str | Column) -> Column:
    low = col_(low)
    expr = None
    for pattern, modifier in rules.LOW_BOUND_MODIFIERS:
        cond = F.coalesce(low.contains(pattern), F.lit(False))
        expr = F.when(cond, F.lit(modifier)) if expr is None else expr.when(cond, F.lit(modifier))
    return expr.otherwise(F.lit(rules.LOW_BOUND_DEFAULT))


def range_high_value(high: str | Column) -> Column:
    high = col_(high)
    expr = reduce(
        lambda acc, r: acc.when(high == F.lit(r[0]), F.lit(r[1])),
        rules.HIGH_BOUNDS[1:],
        F.when(high == F.lit(rules.HIGH_BOUNDS[0][0]), F.lit(rules.HIGH_BOUNDS[0][1])),
    )
    return expr.otherwise(high)


def range_high_modifier(high: str | Column) -> Column:
    high = col_(high)
    expr = F.when(high.isNull(), F.lit(rules.HIGH_BOUND_NULL_MODIFIER))
    for text, _value, modifier in rules.HIGH_BOUNDS:
        expr = expr.when(high == F.lit(text), F.lit(modifier))
    return expr.otherwise(F.lit(rules.HIGH_BOUND_DEFAULT_MODIFIER))


def abnormal_indicator(flag: str | Column) -> Column:
    return recode(flag, rules.ABNORMAL_FLAG, rules.ABNORMAL_FLAG_DEFAULT)


def condition_status(status: str | Column) -> Column:
    return recode(status, rules.CONDITION_STATUS, rules.CONDITION_STATUS_DEFAULT)
