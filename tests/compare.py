"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if abs(v) < 1e-9:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dt.timedelta):
        return v.days
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x, digits) for x in seq)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if v is pd.NaT:
        return None
    return v


def rows_of(records, columns, digits):
    out = []
    for rec in records:
        out.append(tuple(_norm(rec[c], digits) for c in columns))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, duck_con, sql: str, digits: int = 9) -> None:
    columns = spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], columns, digits)
    cur = duck_con.execute(sql)
    names = [d[0] for d in cur.description]
    assert names == columns, (names, columns)
    expected = rows_of([dict(zip(names, rec)) for rec in cur.fetchall()], columns, digits)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    for a, b in zip(got, expected):
        assert a == b, f"\n spark: {a}\n duck:  {b}"
