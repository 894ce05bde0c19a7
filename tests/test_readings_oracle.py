"""Readings jobs against independent DuckDB statements of their results."""

from __future__ import annotations

import pytest

from luftgeld.operators.readings import reading_outliers_mad
from luftgeld.plans import readings as plans
from tests.compare import assert_same_rows

CASES = [
    ("reading_calendar", plans.READING_CALENDAR_SQL),
    ("yearly_station_median", plans.YEARLY_STATION_MEDIAN_SQL),
    ("monthly_station_median", plans.MONTHLY_STATION_MEDIAN_SQL),
    ("pollutant_annual_summary", plans.POLLUTANT_ANNUAL_SUMMARY_SQL),
    ("pollutant_seasonality", plans.POLLUTANT_SEASONALITY_SQL),
    ("station_trend_slope", plans.STATION_TREND_SLOPE_SQL),
    ("pollution_forecast_next_year", plans.POLLUTION_FORECAST_NEXT_YEAR_SQL),
    ("station_ranking_per_pollutant_year", plans.STATION_RANKING_PER_POLLUTANT_YEAR_SQL),
    ("unmatched_series", plans.UNMATCHED_SERIES_SQL),
    ("reading_outliers_mad", plans.READING_OUTLIERS_MAD_SQL),
    ("late_readings", plans.LATE_READINGS_SQL),
    ("station_data_coverage", plans.STATION_DATA_COVERAGE_SQL),
    ("exceedance_days", plans.EXCEEDANCE_DAYS_SQL),
    ("station_rolling_30d_mean", plans.STATION_ROLLING_30D_MEAN_SQL),
    ("pollutant_correlation_matrix", plans.POLLUTANT_CORRELATION_MATRIX_SQL),
    ("daily_gap_fill", plans.DAILY_GAP_FILL_SQL),
    ("invalid_readings_report", plans.INVALID_READINGS_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, dataset, name, sql):
    folder, duck = dataset
    assert_same_rows(getattr(plans, name)(spark, folder), duck, sql, digits=9)


def test_outliers_read_the_readings_twice(spark, tmp_path):
    rows = [("A", "PM10", v, 1, 2020, 1) for v in (1.0, 2.0, 2.0, 3.0, 90.0)] + [("B", "PM10", 4.0, 1, 2020, 1)] * 3
    path = str(tmp_path / "calendar")
    frame = spark.createDataFrame(rows, "station string, pollutant string, value double, day int, year int, month int")
    frame.selectExpr("*", "timestamp'2020-02-01' AS received_at").write.parquet(path)
    found = reading_outliers_mad(spark.read.parquet(path))
    assert [(r.value, r.group_median, r.mad, r.score) for r in found.collect()] == [(90.0, 2.0, 1.0, 88.0)]
    # Once for the values of each month, once for the rows themselves.
    assert found._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 2


def test_invalid_rows_are_counted_from_the_quarantine(spark, tmp_path):
    # Made-up readings: nulls, repeated rows and every kind of broken value.
    rows = [
        ("A", "01.02.2020", 1.0),
        ("A", "01.02.2020", 1.0),
        ("A", "01.02.2020", 1.0),
        ("A", "02.02.2020", 2.0),
        ("A", "31.02.2020", 2.0),
        ("A", None, 9999.0),
        ("A", "03.02.2020", float("nan")),
        (None, "01.02.2020", 3.0),
        (None, "01.02.2020", -3.0),
        (None, "01.02.2020", -3.0),
        ("B", "04.02.2020", 9999.0),
        ("B", "04.02.2020", None),
    ]
    frame = spark.createDataFrame(rows, "station string, datum string, value double").selectExpr(
        "station", "'PM10' AS pollutant", "datum", "value", "'ug/m3' AS unit", "timestamp'2020-03-01' AS received_at", "'f' AS source_file"
    )
    frame.write.parquet(f"{tmp_path}/readings.parquet")
    report = plans.invalid_readings_report(spark, str(tmp_path), f"{tmp_path}/quarantine")
    assert {(r.station, r.reason): r.n_rows for r in report.collect()} == {
        ("A", "ok"): 2,
        ("A", "repeated_row"): 2,
        ("A", "bad_date"): 2,
        ("A", "missing_value"): 1,
        (None, "ok"): 1,
        (None, "negative_value"): 2,
        ("B", "sentinel_value"): 1,
        ("B", "missing_value"): 1,
    }
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine")
    assert sorted((r.reason, r.n_rows) for r in quarantine.collect()) == [
        ("bad_date", 1),
        ("bad_date", 1),
        ("missing_value", 1),
        ("missing_value", 1),
        ("negative_value", 2),
        ("repeated_row", 2),
        ("sentinel_value", 1),
    ]
    # The whole rows were grouped for the quarantine; the report reads only their stations.
    plan = report._jdf.queryExecution().sparkPlan().toString()
    assert [part.split(">")[0] for part in plan.split("ReadSchema: struct<")[1:]] == ["station:string", "station:string,reason:string,n_rows:bigint"]
