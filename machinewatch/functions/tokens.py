"""Parsing of text fields into numbers, as JVM column expressions.

A token is usable when, after trimming spaces, it is a plain decimal
number: an optional sign, digits with an optional point (or a point and
digits), and an optional exponent.  Spark's own cast also accepts forms
such as ``1d``, ``0.5f`` or ``NaN`` that a sensor file should never hold,
so the shape is checked first and only then cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal number: sign, digits and point, exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DIGITS_PATTERN = r"^[0-9]+\z"


def strip_cr(col: Column) -> Column:
    """Remove one trailing carriage return (files written with CRLF)."""
    return F.when(col.endswith("\r"), F.substring(col, F.lit(1), F.length(col) - 1)).otherwise(col)


def is_decimal(token: Column) -> Column:
    """True when the trimmed token is a plain decimal number (false for null)."""
    return F.coalesce(F.regexp_like(F.trim(token), F.lit(DECIMAL_PATTERN)), F.lit(False))


def split_fields(line: Column, sep: str) -> Column:
    """Split on a literal one-character separator, keeping empty fields."""
    return F.split(line, "\\t" if sep == "\t" else sep, -1)


def field(fields: Column, index: int) -> Column:
    """0-based field, null when the line has fewer fields."""
    return F.try_element_at(fields, F.lit(index + 1))
