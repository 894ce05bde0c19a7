"""Streams: restart from the checkpoint neither loses nor doubles rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from luftgeld.sources.landed import read_landed
from luftgeld.streaming import air_quality as aq
from luftgeld.streaming import readings as rs
from luftgeld.streaming import yearly_medians as ym


def _land_in_two_parts(spark, df, order_col, landing):
    """Write ``df`` as two landing files, earlier arrivals first."""
    cut = df.approxQuantile(order_col, [0.5], 0.0)[0] if order_col != "received_at" else None
    if cut is None:
        cut = df.agg(F.percentile_approx(F.unix_micros("received_at"), 0.5)).first()[0]
        first = df.where(F.unix_micros("received_at") <= cut)
        second = df.where(F.unix_micros("received_at") > cut)
    else:
        first, second = df.where(F.col(order_col) <= cut), df.where(F.col(order_col) > cut)
    first.coalesce(1).write.parquet(os.path.join(landing, "part1"))
    second.coalesce(1).write.parquet(os.path.join(landing, "part2"))
    return [os.path.join(landing, "part1"), os.path.join(landing, "part2")]


def _link(src_dir, dst_dir, name):
    os.makedirs(dst_dir, exist_ok=True)
    for f in os.listdir(src_dir):
        if f.endswith(".parquet"):
            os.symlink(os.path.join(src_dir, f), os.path.join(dst_dir, f"{name}-{f}"))


def test_readings_ingest_resumes_without_loss_or_doubles(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-test-")
    readings = read_landed(spark, sf001, "readings")
    parts = _land_in_two_parts(spark, readings, "received_at", os.path.join(work, "staged"))
    source = os.path.join(work, "landing")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    _link(parts[0], source, "a")
    rs.ingest_readings(spark, source, out, ckpt)
    _link(parts[1], source, "b")
    rs.ingest_readings(spark, source, out, ckpt)
    rs.ingest_readings(spark, source, out, ckpt)  # nothing new: no change
    resumed = rs.station_day_table(spark, out)

    once_out = os.path.join(work, "once")
    rs.ingest_readings(spark, source, once_out, os.path.join(work, "ckpt-once"))
    once = rs.station_day_table(spark, once_out)
    assert resumed.count() == once.count()
    assert resumed.exceptAll(once).count() == 0


def test_a_backlog_is_taken_in_batches(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-test-")
    readings = read_landed(spark, sf001, "readings")
    source = os.path.join(work, "landing")
    for name, part in zip("ab", _land_in_two_parts(spark, readings, "received_at", os.path.join(work, "staged"))):
        _link(part, source, name)
    tables = {}
    for files in (1, 2):
        out = os.path.join(work, f"out-{files}")
        rs.ingest_readings(spark, source, out, os.path.join(work, f"ckpt-{files}"), files_per_batch=files)
        tables[files] = rs.station_day_table(spark, out)
    assert len([f for f in os.listdir(os.path.join(work, "out-1", "changes")) if f.startswith("epoch=")]) == 2
    assert tables[1].exceptAll(tables[2]).count() == 0
    assert tables[1].count() == tables[2].count()


def test_rows_of_a_single_batch_are_not_compared_again(spark, tmp_path):
    # Made-up readings: a repeated row, a tie, a missing value and rows without a station or a day.
    first = [
        ("A", "01.02.2020", 1.0, 1),
        ("A", "01.02.2020", 1.0, 1),
        ("A", "01.02.2020", 3.0, 1),
        ("A", "02.02.2020", float("nan"), 1),
        (None, "01.02.2020", 5.0, 1),
        ("A", "31.02.2020", 6.0, 1),
    ]
    second = [("A", "02.02.2020", 7.0, 2), ("A", "01.02.2020", 0.5, 0)]
    source, out, ckpt = (str(tmp_path / name) for name in ("landing", "out", "ckpt"))
    found = []
    for name, rows in (("a", first), ("b", second)):
        frame = spark.createDataFrame(rows, "station string, datum string, value double, hour int").selectExpr(
            "station", "'PM10' AS pollutant", "datum", "value", "'ug/m3' AS unit",
            "timestampadd(HOUR, hour, timestamp'2020-03-01') AS received_at", "'f' AS source_file",
        )
        frame.coalesce(1).write.parquet(str(tmp_path / name))
        _link(str(tmp_path / name), source, name)
        rs.ingest_readings(spark, source, out, ckpt)
        table = rs.station_day_table(spark, out)
        plan = table._jdf.queryExecution().sparkPlan().toString()
        found.append(({(r.station, r.day.day): r.value for r in table.collect()}, table.count(), "Aggregate" in plan))
    assert found == [
        ({("A", 1): 3.0, ("A", 2): None, (None, 1): 5.0}, 3, False),
        ({("A", 1): 3.0, ("A", 2): 7.0, (None, 1): 5.0}, 3, True),
    ]


def test_station_year_stats_count_every_row_once(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-test-")
    readings = read_landed(spark, sf001, "readings")
    parts = _land_in_two_parts(spark, readings, "received_at", os.path.join(work, "staged"))
    source = os.path.join(work, "landing")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    _link(parts[0], source, "a")
    rs.station_year_stats(spark, source, out, ckpt)
    _link(parts[1], source, "b")
    rs.station_year_stats(spark, source, out, ckpt)
    stats = rs.station_year_stats_table(spark, out)
    total = stats.agg(F.sum("n_rows")).first()[0]
    from luftgeld.operators.readings import reading_calendar

    assert total == reading_calendar(readings).count()


def test_aqi_summary_resumes(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-test-")
    responses = read_landed(spark, sf001, "air_quality_responses")
    parts = _land_in_two_parts(spark, responses, "response_id", os.path.join(work, "staged"))
    source = os.path.join(work, "landing")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    _link(parts[0], source, "a")
    aq.ingest_air_quality(spark, source, out, ckpt)
    _link(parts[1], source, "b")
    aq.ingest_air_quality(spark, source, out, ckpt)
    resumed = aq.daily_summary_table(spark, out)
    once_out = os.path.join(work, "once")
    aq.ingest_air_quality(spark, source, once_out, os.path.join(work, "ckpt-once"))
    once = aq.daily_summary_table(spark, once_out)
    cols = ["lat", "lon", "day", "n_items", "max_aqi"]
    assert resumed.select(*cols).exceptAll(once.select(*cols)).count() == 0
    assert resumed.count() == once.count()


def test_yearly_medians_are_exact_after_every_batch(spark, sf001):
    from luftgeld.operators.readings import reading_calendar, yearly_station_median

    work = tempfile.mkdtemp(prefix="stream-test-")
    readings = read_landed(spark, sf001, "readings").where("pollutant in ('O3', 'PM10')")
    source, out, ckpt = (os.path.join(work, name) for name in ("landing", "out", "ckpt"))
    for i in range(5):
        part = os.path.join(work, f"part{i}")
        readings.where(F.pmod(F.xxhash64("station", "datum"), F.lit(5)) == i).coalesce(1).write.parquet(part)
        _link(part, source, f"p{i}")
        ym.count_readings(spark, source, out, ckpt, batches_per_snapshot=2)
        got = ym.yearly_medians(spark, out, batches_per_snapshot=2)
        landed = readings.where(F.pmod(F.xxhash64("station", "datum"), F.lit(5)) <= i)
        expected = yearly_station_median(reading_calendar(landed))
        assert got.count() == expected.count() > 0
        assert got.exceptAll(expected).count() == 0
    # Batches that are in a snapshot are not read again.
    assert not any("counts/epoch=0/" in file or "counts/epoch=3/" in file for file in got.inputFiles())
    assert any("snapshots/epoch=3/" in file for file in got.inputFiles())
