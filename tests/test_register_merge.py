"""Register snapshots merged into a dated history of made-up municipalities."""

import datetime as dt

from luftgeld.operators.registers import scd_merge_register

DAY = dt.date(2026, 5, 1)


def test_versions_never_overlap(spark):
    history = [
        (1, 10, "Same", "XX", dt.date(2000, 1, 1), None),
        (2, 11, "Old", "XX", dt.date(2000, 1, 1), None),
        (3, 12, "Today", "XX", DAY, None),
        (4, 13, "Before", "XX", dt.date(2000, 1, 1), dt.date(2026, 12, 31)),
        (5, 13, "After", "XX", dt.date(2027, 1, 1), None),
    ]
    history = spark.createDataFrame(history, "hist_code long, bfs_nr long, name string, canton string, valid_from date, valid_to date")
    snapshot = spark.createDataFrame([(10, "Same", "XX"), (11, "New", "XX"), (12, "Corrected", "XX"), (13, "Between", "XX")], "bfs_nr long, name string, canton string")
    merged = scd_merge_register(history, snapshot, DAY)
    rows = sorted((r.bfs_nr, r.valid_from, r.valid_to or dt.date.max, r.name) for r in merged.collect())
    assert [r[3] for r in rows] == ["Same", "Old", "New", "Corrected", "Before", "Between", "After"]
    assert all(a[2] < b[1] for a, b in zip(rows, rows[1:]) if a[0] == b[0]) and all(r[1] <= r[2] for r in rows)
