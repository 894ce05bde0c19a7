"""Column expressions shared by the operators."""

from luftgeld.functions.dates import parse_day, utc_date
from luftgeld.functions.numbers import nan_to_null, parse_decimal, parse_int
from luftgeld.functions.text import name_key, strip_ws

__all__ = [
    "name_key",
    "nan_to_null",
    "parse_day",
    "parse_decimal",
    "parse_int",
    "strip_ws",
    "utc_date",
]
