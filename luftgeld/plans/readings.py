"""Jobs over the daily readings feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from luftgeld.operators import readings as ops
from luftgeld.session import materialize, run_dir
from luftgeld.sources.landed import read_landed


def calendar(spark: SparkSession, folder: str) -> DataFrame:
    return ops.reading_calendar(read_landed(spark, folder, "readings"))


def reading_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with parsed day, year and month inside 2000-2025."""
    return calendar(spark, folder)


def yearly_station_median(spark: SparkSession, folder: str) -> DataFrame:
    """Exact yearly median per station and pollutant."""
    return ops.yearly_station_median(calendar(spark, folder))


def monthly_station_median(spark: SparkSession, folder: str) -> DataFrame:
    """Exact monthly median per station and pollutant."""
    return ops.monthly_station_median(calendar(spark, folder))


def approx_yearly_station_median(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based yearly medians for fast exploration."""
    return ops.approx_yearly_station_median(calendar(spark, folder))


def approx_distinct_stations_per_pollutant(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of reporting stations per pollutant and year."""
    return ops.approx_distinct_stations_per_pollutant(calendar(spark, folder))


def pollutant_annual_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Min, median and max of station yearly medians per pollutant and year."""
    return ops.pollutant_annual_summary(materialize(yearly_station_median(spark, folder)))


def pollutant_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Typical level per pollutant and calendar month."""
    return ops.pollutant_seasonality(materialize(monthly_station_median(spark, folder)))


def station_trend_slope(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares yearly trend per station and pollutant."""
    return ops.station_trend_slope(yearly_station_median(spark, folder))


def pollution_forecast_next_year(spark: SparkSession, folder: str) -> DataFrame:
    """Next-year median from each station's linear trend."""
    return ops.pollution_forecast_next_year(yearly_station_median(spark, folder))


def station_ranking_per_pollutant_year(spark: SparkSession, folder: str) -> DataFrame:
    """Dense ranking of stations by yearly median."""
    return ops.station_ranking_per_pollutant_year(materialize(yearly_station_median(spark, folder)))


def unmatched_series(spark: SparkSession, folder: str) -> DataFrame:
    """Reading series that match no registered station."""
    return ops.unmatched_series(read_landed(spark, folder, "readings"), read_landed(spark, folder, "stations"))


def reading_outliers_mad(spark: SparkSession, folder: str) -> DataFrame:
    """Readings far from their station-month median in MAD units."""
    return ops.reading_outliers_mad(calendar(spark, folder))


def late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Late-arrival statistics per station, pollutant and year."""
    return ops.late_readings(calendar(spark, folder))


def station_data_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of days with data per station, pollutant and year."""
    return ops.station_data_coverage(calendar(spark, folder))


def exceedance_days(spark: SparkSession, folder: str, pollutant: str = "PM10", threshold: float = 50.0) -> DataFrame:
    """Days above a limit per station and year."""
    return ops.exceedance_days(calendar(spark, folder), pollutant, threshold)


def pollutant_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly every two measured quantities move together."""
    return ops.pollutant_correlation_matrix(calendar(spark, folder))


def station_rolling_30d_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 30-day mean of daily values."""
    return ops.station_rolling_30d_mean(ops.daily_values(calendar(spark, folder)))


def daily_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Linearly interpolated gap-free daily series."""
    return ops.daily_gap_fill(ops.daily_values(calendar(spark, folder)))


def invalid_readings_report(spark: SparkSession, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """Rows per station and first broken rule; offending rows are written
    to ``quarantine_dir``, by default a new folder in the shared folder.
    The report is counted from that folder, so it has to stay until then."""
    target = quarantine_dir or run_dir(spark, "invalid_readings_report")

    def store(rows: DataFrame) -> DataFrame:
        rows.write.mode("overwrite").parquet(target)
        return spark.read.schema(rows.schema).parquet(target)

    return ops.invalid_readings_report(read_landed(spark, folder, "readings"), store)[0]


# Reference SQL (DuckDB dialect, tables as views under their own names)
# stating each result independently of the Spark plan; tests compare both.

CALENDAR_CTE = r"""
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(datum, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
                   THEN try_strptime(datum, '%d.%m.%Y')::DATE END AS day
    FROM readings
), calendar AS (
    SELECT station, pollutant, day, year(day)::INTEGER AS year, month(day)::INTEGER AS month,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value, received_at
    FROM parsed
    WHERE day BETWEEN DATE '2000-01-01' AND DATE '2025-12-31'
)
"""

READING_CALENDAR_SQL = CALENDAR_CTE + """
SELECT station, pollutant, day, year, month, value, received_at FROM calendar
"""

YEARLY_STATION_MEDIAN_SQL = CALENDAR_CTE + """
SELECT station, pollutant, year, count(value) AS n_values, median(value) AS median_value
FROM calendar GROUP BY station, pollutant, year
"""

MONTHLY_STATION_MEDIAN_SQL = CALENDAR_CTE + """
SELECT station, pollutant, year, month, count(value) AS n_values, median(value) AS median_value
FROM calendar GROUP BY station, pollutant, year, month
"""

POLLUTANT_ANNUAL_SUMMARY_SQL = CALENDAR_CTE + """
, yearly AS (
    SELECT station, pollutant, year, median(value) AS m FROM calendar GROUP BY ALL
)
SELECT pollutant, year, count(m) AS n_stations, min(m) AS min_median, median(m) AS median_median,
       max(m) AS max_median
FROM yearly GROUP BY pollutant, year
"""

POLLUTANT_SEASONALITY_SQL = CALENDAR_CTE + """
, monthly AS (
    SELECT station, pollutant, year, month, median(value) AS m FROM calendar GROUP BY ALL
)
SELECT pollutant, month, count(*) AS n_groups, median(m) AS median_of_medians
FROM monthly WHERE m IS NOT NULL GROUP BY pollutant, month
"""

STATION_TREND_SLOPE_SQL = CALENDAR_CTE + """
, yearly AS (
    SELECT station, pollutant, year, median(value) AS m FROM calendar GROUP BY ALL
)
SELECT station, pollutant, count(*)::INTEGER AS n_years, min(year) AS first_year, max(year) AS last_year,
       regr_slope(m, year) AS slope
FROM yearly WHERE m IS NOT NULL GROUP BY station, pollutant HAVING count(*) >= 3
"""

POLLUTION_FORECAST_NEXT_YEAR_SQL = CALENDAR_CTE + """
, yearly AS (
    SELECT station, pollutant, year, median(value) AS m FROM calendar GROUP BY ALL
), fit AS (
    SELECT station, pollutant, max(year) AS last_year, regr_intercept(m, year) AS intercept,
           regr_slope(m, year) AS slope
    FROM yearly WHERE m IS NOT NULL GROUP BY station, pollutant HAVING count(*) >= 3
)
SELECT station, pollutant, (last_year + 1)::INTEGER AS forecast_year, intercept, slope,
       intercept + slope * (last_year + 1) AS forecast
FROM fit
"""

STATION_RANKING_PER_POLLUTANT_YEAR_SQL = CALENDAR_CTE + """
, yearly AS (
    SELECT station, pollutant, year, median(value) AS m FROM calendar GROUP BY ALL
)
SELECT pollutant, year, station, m AS median_value,
       dense_rank() OVER (PARTITION BY pollutant, year ORDER BY m DESC)::INTEGER AS rank
FROM yearly WHERE m IS NOT NULL
"""

UNMATCHED_SERIES_SQL = CALENDAR_CTE + """
SELECT r.station, count(*) AS n_rows,
       (SELECT min(day) FROM calendar c WHERE c.station = r.station) AS first_day,
       (SELECT max(day) FROM calendar c WHERE c.station = r.station) AS last_day
FROM readings r
WHERE r.station NOT IN (SELECT series_name FROM stations WHERE series_name IS NOT NULL)
GROUP BY r.station
"""

READING_OUTLIERS_MAD_SQL = CALENDAR_CTE + """
, v AS (SELECT * FROM calendar WHERE value IS NOT NULL),
m AS (SELECT station, pollutant, year, month, median(value) AS m FROM v GROUP BY ALL),
d AS (SELECT v.*, m.m, abs(v.value - m.m) AS dev FROM v JOIN m USING (station, pollutant, year, month)),
mad AS (SELECT station, pollutant, year, month, median(dev) AS mad FROM d GROUP BY ALL)
SELECT station, pollutant, day, value, received_at, m AS group_median, mad, dev / mad AS score
FROM d JOIN mad USING (station, pollutant, year, month)
WHERE mad > 0 AND dev > 5 * mad
"""

LATE_READINGS_SQL = CALENDAR_CTE + """
, d AS (SELECT *, (CAST(timezone('UTC', received_at) AS DATE) - day) AS delay FROM calendar)
SELECT station, pollutant, year, count(*) AS n_rows, count(*) FILTER (WHERE delay > 7) AS n_late,
       count(*) FILTER (WHERE delay > 7) / count(*) AS late_share, max(delay)::INTEGER AS max_delay_days
FROM d GROUP BY station, pollutant, year
"""

STATION_DATA_COVERAGE_SQL = CALENDAR_CTE + """
SELECT station, pollutant, year,
       count(DISTINCT day) FILTER (WHERE value IS NOT NULL)::INTEGER AS days_with_value,
       (CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 366 ELSE 365 END)::INTEGER
           AS days_in_year,
       count(DISTINCT day) FILTER (WHERE value IS NOT NULL)
           / (CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 366 ELSE 365 END)
           AS coverage
FROM calendar GROUP BY station, pollutant, year
"""

EXCEEDANCE_DAYS_SQL = CALENDAR_CTE + """
SELECT station, year, count(DISTINCT day)::INTEGER AS days_with_value,
       count(DISTINCT day) FILTER (WHERE value > 50)::INTEGER AS exceed_days
FROM calendar WHERE pollutant = 'PM10' AND value IS NOT NULL GROUP BY station, year
"""

DAILY_VALUES_CTE = """
, daily AS (
    SELECT station, pollutant, day, avg(value) AS daily_value
    FROM calendar WHERE value IS NOT NULL GROUP BY station, pollutant, day
)
"""

POLLUTANT_CORRELATION_MATRIX_SQL = CALENDAR_CTE + """
, daily AS (
    SELECT station, pollutant, day, avg(value) AS v
    FROM calendar WHERE isfinite(value) AND value <> 9999 GROUP BY ALL
)
SELECT a.pollutant AS pollutant_a, b.pollutant AS pollutant_b, count(*) AS n_days,
       CASE WHEN count(*) >= 3 AND min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS correlation
FROM daily a JOIN daily b ON a.station IS NOT DISTINCT FROM b.station AND a.day = b.day AND a.pollutant < b.pollutant
GROUP BY a.pollutant, b.pollutant
"""

STATION_ROLLING_30D_MEAN_SQL = CALENDAR_CTE + DAILY_VALUES_CTE + """
SELECT a.station, a.pollutant, a.day, a.daily_value, count(*)::INTEGER AS n_days, avg(b.daily_value) AS mean_30d
FROM daily a JOIN daily b
  ON a.station = b.station AND a.pollutant = b.pollutant AND b.day BETWEEN a.day - 29 AND a.day
GROUP BY a.station, a.pollutant, a.day, a.daily_value
"""

DAILY_GAP_FILL_SQL = CALENDAR_CTE + DAILY_VALUES_CTE + """
, bounds AS (SELECT station, pollutant, min(day) AS d0, max(day) AS d1 FROM daily GROUP BY ALL),
grid AS (
    SELECT station, pollutant, unnest(generate_series(d0, d1, INTERVAL 1 DAY))::DATE AS day FROM bounds
),
j AS (
    SELECT g.station, g.pollutant, g.day, d.daily_value,
           (SELECT max(p.day) FROM daily p WHERE p.station = g.station AND p.pollutant = g.pollutant
                                              AND p.day <= g.day) AS prev_day,
           (SELECT min(n.day) FROM daily n WHERE n.station = g.station AND n.pollutant = g.pollutant
                                              AND n.day >= g.day) AS next_day
    FROM grid g LEFT JOIN daily d USING (station, pollutant, day)
)
SELECT j.station, j.pollutant, j.day,
       CASE WHEN j.daily_value IS NOT NULL THEN j.daily_value
            ELSE p.daily_value + (n.daily_value - p.daily_value) * (j.day - j.prev_day) / (j.next_day - j.prev_day)
       END AS value,
       j.daily_value IS NULL AS filled
FROM j
JOIN daily p ON p.station = j.station AND p.pollutant = j.pollutant AND p.day = j.prev_day
JOIN daily n ON n.station = j.station AND n.pollutant = j.pollutant AND n.day = j.next_day
"""

INVALID_READINGS_REPORT_SQL = r"""
WITH r AS (
    SELECT *, CASE WHEN regexp_full_match(datum, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
                   THEN try_strptime(datum, '%d.%m.%Y')::DATE END AS d
    FROM readings
), c AS (
    SELECT *, row_number() OVER (PARTITION BY station, pollutant, datum, value, unit, received_at, source_file)
              AS copy_no
    FROM r
), reasons AS (
    SELECT station,
           CASE WHEN d IS NULL OR d NOT BETWEEN DATE '2000-01-01' AND DATE '2025-12-31' THEN 'bad_date'
                WHEN value IS NULL OR isnan(value) THEN 'missing_value'
                WHEN value < 0 THEN 'negative_value'
                WHEN value = 9999 THEN 'sentinel_value'
                WHEN copy_no > 1 THEN 'repeated_row'
                ELSE 'ok' END AS reason
    FROM c
)
SELECT station, reason, count(*) AS n_rows FROM reasons GROUP BY station, reason
"""
