"""Text normalisation used to compare municipality and insurer names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (UNICODE_CHARACTER_CLASS): spaces, tabs, line breaks
# and also no-break and other typographic spaces that spreadsheets carry.
_EDGE_WS = r"(?U)^\s+|\s+$"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_WS, "")


def name_key(col: Column | str) -> Column:
    """Match key for names: stripped of edge white space and lower-cased."""
    return F.lower(strip_ws(col))


def _plain_name(name: str | None) -> str:
    text = unicodedata.normalize("NFC", (name or "").lower())
    for letter, plain in (("ä", "ae"), ("ö", "oe"), ("ü", "ue"), ("ß", "ss")):
        text = text.replace(letter, plain)
    return "".join(c for c in unicodedata.normalize("NFD", text) if c.isalnum())


def series_key(col: Column | str) -> Column:
    """Match key for station and series names: letters and digits in lower
    case, umlauts written out, other accents removed.  Spark has no Unicode
    normalisation, so apply it to distinct names."""

    def keys(names: pd.Series) -> pd.Series:
        return names.map(_plain_name)

    return F.pandas_udf(keys, "string")(col)


# The same white-space class for reference SQL (RE2 syntax, DuckDB).
SQL_WS_CLASS = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def sql_strip(expr: str) -> str:
    """SQL text stripping edge white space from ``expr`` (reference SQL)."""
    return f"regexp_replace({expr}, '^{SQL_WS_CLASS}+|{SQL_WS_CLASS}+$', '', 'g')"
