"""Strict number parsing: only plain decimal numbers are accepted."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from luftgeld.functions.text import strip_ws

DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_decimal(col: Column | str) -> Column:
    """Read a string as a decimal number (optional sign, digits, optional
    fraction) after stripping edge white space; anything else is null."""
    s = strip_ws(_c(col))
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def parse_int(col: Column | str) -> Column:
    """Read a string of digits (optional sign) as an int; else null."""
    s = _c(col)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("int"))


def nan_to_null(col: Column | str) -> Column:
    """Turn NaN into null so aggregates skip it like a missing value."""
    return F.nanvl(_c(col), F.lit(None).cast("double"))
