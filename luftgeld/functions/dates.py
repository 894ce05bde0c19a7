"""Date parsing for Swiss day strings such as ``31.12.2024``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# one or two digits for day and month, four for the year, single dots,
# nothing before or after
DAY_PATTERN = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"


def parse_day(col: Column | str) -> Column:
    """Parse ``d.M.yyyy`` strictly: malformed strings and impossible
    calendar dates (``31.02.2011``) give null instead of failing."""
    s = F.col(col) if isinstance(col, str) else col
    return F.when(s.rlike(DAY_PATTERN), F.try_to_date(s, "d.M.yyyy"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))
