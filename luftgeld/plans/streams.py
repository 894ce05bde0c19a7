"""Streaming jobs run to completion over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from luftgeld.plans.readings import CALENDAR_CTE
from luftgeld.session import run_dir
from luftgeld.streaming import air_quality as aq
from luftgeld.streaming import day_close
from luftgeld.streaming import readings as rs
from luftgeld.streaming import yearly_medians


def readings_stream_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stream the readings table into the station-day table."""
    target = out_dir or run_dir(spark, "readings_stream_ingest")
    rs.ingest_readings(spark, folder, target, f"{target}/_checkpoint", glob="readings.parquet")
    return rs.station_day_table(spark, target)


def readings_stream_station_year_stats(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stream the readings table into running per-station yearly statistics."""
    target = out_dir or run_dir(spark, "readings_stream_station_year_stats")
    rs.station_year_stats(spark, folder, target, f"{target}/_checkpoint", glob="readings.parquet")
    return rs.station_year_stats_table(spark, target)


def aqi_daily_summary(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stream air-quality responses into the per-location daily summary."""
    target = out_dir or run_dir(spark, "aqi_daily_summary")
    aq.ingest_air_quality(spark, folder, target, f"{target}/_checkpoint", glob="air_quality_responses.parquet")
    return aq.daily_summary_table(spark, target)


def readings_day_close(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stream the readings table into counts per day and pollutant, each day
    published when it closes; late rows are written beside them."""
    target = out_dir or run_dir(spark, "readings_day_close")
    day_close.close_days(spark, folder, target, f"{target}/_checkpoint", glob="readings.parquet")
    return day_close.all_days(spark, target)


def readings_stream_yearly_median(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stream the readings table into exact yearly medians per station."""
    target = out_dir or run_dir(spark, "readings_stream_yearly_median")
    yearly_medians.count_readings(spark, folder, target, f"{target}/_checkpoint", glob="readings.parquet")
    return yearly_medians.yearly_medians(spark, target)


# Reference SQL (DuckDB dialect, tables as views under their own names)
# stating each final table independently of the streaming plan.

READINGS_STREAM_INGEST_SQL = r"""
WITH parsed AS (
    SELECT station, pollutant,
           CASE WHEN regexp_full_match(datum, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
                THEN try_strptime(datum, '%d.%m.%Y')::DATE END AS day,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value, unit, received_at
    FROM readings
)
SELECT station, pollutant, day, w.value, w.unit, w.received_at
FROM (
    SELECT station, pollutant, day,
           arg_max({'value': value, 'unit': unit, 'received_at': received_at},
                   (received_at, value IS NOT NULL, coalesce(value, 0))) AS w
    FROM parsed WHERE day IS NOT NULL GROUP BY station, pollutant, day
)
"""

READINGS_STREAM_STATION_YEAR_STATS_SQL = CALENDAR_CTE + """
SELECT station, pollutant, year, count(*) AS n_rows, count(value) AS n_values, avg(value) AS mean_value,
       max(value) AS max_value, max(received_at) AS last_received_at
FROM calendar GROUP BY ALL
"""

READINGS_DAY_CLOSE_SQL = CALENDAR_CTE + """
SELECT day, pollutant, count(*) AS n_rows, count(value) AS n_values
FROM calendar WHERE received_at::DATE - day <= 7 GROUP BY day, pollutant
"""
