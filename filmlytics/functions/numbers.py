"""Lenient number parsing of text fields as a film export delivers them.

A *number* is an optional sign, ASCII digits and an optional fraction (a dot
followed by digits), after stripping outer white space. Anything else -- ``nan``,
``8,1``, ``tbd``, ``1.2M`` -- parses to NULL instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmlytics.functions.text import strip_text

NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str) -> Column:
    """Stripped number as DOUBLE, else NULL."""
    s = strip_text(_col(c).cast("string"))
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def parse_whole_number(c: Column | str) -> Column:
    """Stripped number whose fraction is zero (``1994``, ``1994.0``) as INT, else NULL."""
    d = parse_decimal(c)
    return F.when((d == F.floor(d)) & d.between(INT_MIN, INT_MAX), d.cast("int"))


def parse_integer(c: Column | str) -> Column:
    """Stripped optional sign and digits as BIGINT (NULL on overflow or junk)."""
    s = strip_text(_col(c).cast("string"))
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("bigint"))


def parse_grouped_integer(c: Column | str) -> Column:
    """Digits with thousands separators (``2,343,110``) as BIGINT."""
    return parse_integer(F.replace(_col(c).cast("string"), F.lit(","), F.lit("")))


def parse_grouped_decimal(c: Column | str) -> Column:
    """A number with thousands separators (``28,341,469``) as DOUBLE."""
    return parse_decimal(F.replace(_col(c).cast("string"), F.lit(","), F.lit("")))


def first_digits(c: Column | str) -> Column:
    """The first run of ASCII digits as DOUBLE (``2h 22min`` gives 2), else NULL."""
    digits = F.regexp_extract(_col(c).cast("string"), r"([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("double"))
