"""Column helpers for dirty text exports: lists, blanks, numbers, days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is blank when it holds only white space (spaces, tabs, line breaks).
BLANK_PATTERN = r"^\s*$"
# Decimal number text, optionally signed, with optional surrounding spaces.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\s*$"
# Whole number text: digits only.
DIGITS_PATTERN = r"^[0-9]+$"

SECONDS_PER_DAY = 86400


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True for null or white-space-only text."""
    c = col_of(c)
    return c.isNull() | c.rlike(BLANK_PATTERN)


def blank_to_null(c: str | Column) -> Column:
    """Null for blank text, the text unchanged otherwise."""
    c = col_of(c)
    return F.when(~is_blank(c), c)


def split_list(c: str | Column, sep: str = "|") -> Column:
    """Split delimited text into an array; empty tokens dropped, others kept as written.

    Null or blank text gives an empty array, never null.
    """
    c = col_of(c)
    pattern = "[" + sep + "]" if len(sep) == 1 else sep
    tokens = F.filter(F.split(c, pattern), lambda t: t != F.lit(""))
    return F.when(is_blank(c), F.array().cast("array<string>")).otherwise(tokens)


def parse_number(c: str | Column) -> Column:
    """Decimal text as DOUBLE; null when null, blank or not a plain number."""
    c = col_of(c)
    return F.when(c.rlike(NUMBER_PATTERN), F.trim(c).try_cast("double"))


def parse_whole(c: str | Column) -> Column:
    """Digit-only text (after trimming) as BIGINT, else null."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(DIGITS_PATTERN), t.try_cast("bigint"))


def plain_decimal(c: str | Column, scale: int = 3) -> Column:
    """A double as plain decimal text without exponent.

    At most ``scale`` decimals, trailing zeros dropped but one digit kept after
    the point: 50.0, 33.333, 0.005.
    """
    d = col_of(c).cast(f"decimal(38,{scale})").cast("string")
    trimmed = F.regexp_replace(d, r"0+$", "")
    return F.regexp_replace(trimmed, r"[.]$", ".0")


def plain_double(c: str | Column) -> Column:
    """A floating-point number as exact text without an exponent, whatever its size.

    The shortest digits that read back as the same number, with the decimal
    point moved to its place: 1e-20 is 0.00000000000000000001.
    """
    text = col_of(c).cast("string")
    sign = F.regexp_extract(text, "^(-?)", 1)
    digits = F.regexp_replace(F.regexp_replace(text, r"E.*$|[-.]", ""), r"0+$", "")
    power = F.regexp_extract(text, r"E(-?\d+)$", 1).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    large = F.concat(F.rpad(digits, F.greatest(power + 1, F.length(digits)), "0").substr(F.lit(1), power + 1), F.lit("."),
                     F.when(F.length(digits) > power + 1, digits.substr(power + 2, F.length(digits))).otherwise("0"))
    # Few numbers have an exponent; only those are taken apart.
    return F.when(text.contains("E"), F.concat(sign, F.when(power < 0, small).otherwise(large))).otherwise(text)


def is_json_object(c: str | Column) -> Column:
    """Whether text is exactly one valid JSON object, with nothing before or after it.

    A parser may stop after the first value, so the text is parsed inside an
    array and inside an object: both are valid only around a single value.
    """
    text = col_of(c)
    alone = [F.try_parse_json(F.concat(F.lit(a), text, F.lit(b))).isNotNull() for a, b in (("[", "]"), ('{"a":', "}"))]
    return F.coalesce(alone[0] & alone[1] & text.rlike(r"^\s*\{"), F.lit(False))


def day_start(day: Column) -> Column:
    """Epoch seconds of 00:00 UTC on a DATE column."""
    return F.unix_date(day).cast("bigint") * F.lit(SECONDS_PER_DAY)


def epoch_day(seconds: str | Column) -> Column:
    """UTC calendar date of epoch seconds; midnight belongs to the day it starts."""
    return F.date_from_unix_date(F.floor(col_of(seconds) / F.lit(SECONDS_PER_DAY)).try_cast("int"))


def day_bounds_literal(day: str) -> tuple[int, int]:
    """Epoch seconds of 00:00 UTC on ``day`` (YYYY-MM-DD) and on the next day."""
    import datetime as _dt

    d = _dt.date.fromisoformat(day)
    start = (d - _dt.date(1970, 1, 1)).days * SECONDS_PER_DAY
    return start, start + SECONDS_PER_DAY


def round_ratio_half_even(num: str | Column, den: str | Column, factor: int = 100,
                          scale: int = 3) -> Column:
    """``factor * num / den`` rounded half-even to ``scale`` decimals, exactly.

    Works on whole numbers so that no binary-float tie can round the wrong
    way: q, r = divmod(factor * 10**scale * num, den), then q is raised when
    the remainder passes half of ``den`` (or equals it and q is odd).
    """
    num, den = col_of(num).cast("bigint"), col_of(den).cast("bigint")
    scaled = num * F.lit(factor * 10 ** scale)
    q = F.floor(scaled / den).cast("bigint")
    r = scaled - q * den
    up = (r * 2 > den) | ((r * 2 == den) & (F.pmod(q, F.lit(2)) == 1))
    return (q + F.when(up, 1).otherwise(0)).cast("double") / F.lit(float(10 ** scale))


def trim_ws(c: str | Column) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")
