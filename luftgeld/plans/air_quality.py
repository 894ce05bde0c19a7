"""Jobs over landed air-pollution API answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luftgeld.operators import air_quality as ops
from luftgeld.operators import readings as rd
from luftgeld.operators import spatial as sp
from luftgeld.operators import temporal
from luftgeld.plans.readings import CALENDAR_CTE
from luftgeld.plans.spatial import DEFAULT_POLLUTANT, DEFAULT_YEAR, geocoded, municipality_positions, pollution_surface, station_positions
from luftgeld.session import materialize, run_dir
from luftgeld.sources import json_landings as js
from luftgeld.sources.files import write_table
from luftgeld.sources.landed import read_landed


def measurements(spark: SparkSession, folder: str) -> DataFrame:
    rows, _ = js.air_quality_landing(read_landed(spark, folder, "air_quality_responses"))
    return rows


def air_quality_landing(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Flatten responses, write measurements and quarantined responses, and
    return the measurement table as written."""
    rows, quarantine = js.air_quality_landing(read_landed(spark, folder, "air_quality_responses"))
    target = out_dir or run_dir(spark, "air_quality_landing")
    write_table(quarantine, f"{target}/quarantine")
    write_table(rows, f"{target}/measurements")
    return spark.read.parquet(f"{target}/measurements")


def air_quality_latest_per_location(spark: SparkSession, folder: str) -> DataFrame:
    """Latest measurement per requested location."""
    return ops.air_quality_latest_per_location(measurements(spark, folder))


def municipality_current_air_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Latest measurement at each geocoded municipality."""
    return ops.municipality_current_air_quality(geocoded(spark, folder), air_quality_latest_per_location(spark, folder))


def air_quality_api_vs_idw(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """API fine dust against interpolated yearly PM2.5 medians."""
    positions = municipality_positions(spark, folder)
    idw = pollution_surface(spark, folder, "PM2.5", year, positions=positions).select("name", "value")
    current = ops.municipality_current_air_quality(positions, air_quality_latest_per_location(spark, folder))
    return ops.air_quality_api_vs_idw(current, idw)


def measurement_last_station_reading(spark: SparkSession, folder: str, pollutant: str = DEFAULT_POLLUTANT) -> DataFrame:
    """Each measurement beside the last reading that the nearest station had by
    that day."""
    asked = materialize(measurements(spark, folder).select("response_id", "item_no", "lat", "lon", "measured_at", "pm2_5"))
    points = asked.select("lat", "lon").distinct().withColumn("point", F.struct("lat", "lon"))
    nearest = sp.nearest_stations(points, station_positions(spark, folder), k=1, target_key="point")
    readings = read_landed(spark, folder, "readings").where(F.col("pollutant") == pollutant)
    return temporal.measurement_last_station_reading(
        asked, nearest.select("point.lat", "point.lon", "station", "series_name"), rd.reading_calendar(readings)
    )


# Reference SQL (DuckDB dialect, tables as views under their own names)
# stating each result independently of the Spark plan; tests compare both.

LANDING_CTE = """
WITH usable AS (
    SELECT * FROM air_quality_responses
    WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.list') = 'ARRAY'
), items AS (
    SELECT u.*, unnest(range(json_array_length(body, '$.list')::BIGINT)) AS item_no FROM usable u
), landing AS (
    SELECT response_id, item_no::INTEGER AS item_no, lat, lon,
           json_extract(body, '$.coord.lat')::DOUBLE AS coord_lat,
           json_extract(body, '$.coord.lon')::DOUBLE AS coord_lon,
           json_extract(body, '$.list[' || item_no || '].main.aqi')::INTEGER AS aqi,
           json_extract(body, '$.list[' || item_no || '].components.co')::DOUBLE AS co,
           json_extract(body, '$.list[' || item_no || '].components.no')::DOUBLE AS no,
           json_extract(body, '$.list[' || item_no || '].components.no2')::DOUBLE AS no2,
           json_extract(body, '$.list[' || item_no || '].components.o3')::DOUBLE AS o3,
           json_extract(body, '$.list[' || item_no || '].components.so2')::DOUBLE AS so2,
           json_extract(body, '$.list[' || item_no || '].components.pm2_5')::DOUBLE AS pm2_5,
           json_extract(body, '$.list[' || item_no || '].components.pm10')::DOUBLE AS pm10,
           json_extract(body, '$.list[' || item_no || '].components.nh3')::DOUBLE AS nh3,
           to_timestamp(json_extract(body, '$.list[' || item_no || '].dt')::BIGINT) AS measured_at,
           fetched_at
    FROM items
)
"""

AIR_QUALITY_LANDING_SQL = LANDING_CTE + "SELECT * FROM landing"

LATEST_CTE = """
, latest AS (
    SELECT lat, lon, w.measured_at, w.aqi, w.pm2_5, w.pm10, w.no2, w.o3, w.response_id, n_responses FROM (
        SELECT lat, lon,
               arg_max({'measured_at': measured_at, 'aqi': aqi, 'pm2_5': pm2_5, 'pm10': pm10, 'no2': no2,
                        'o3': o3, 'response_id': response_id},
                       (measured_at, fetched_at, response_id, -item_no)) AS w,
               count(DISTINCT response_id) AS n_responses
        FROM landing GROUP BY lat, lon
    )
)
"""

AIR_QUALITY_LATEST_PER_LOCATION_SQL = LANDING_CTE + LATEST_CTE + "SELECT * FROM latest"

AQI_DAILY_SUMMARY_SQL = LANDING_CTE + """
SELECT lat, lon, CAST(timezone('UTC', measured_at) AS DATE) AS day, count(*) AS n_items, max(aqi) AS max_aqi,
       avg(pm2_5) AS mean_pm2_5, avg(no2) AS mean_no2
FROM landing GROUP BY ALL
"""

# Takes the nearest station of each point from a view nearest (lat, lon, station, series_name).
MEASUREMENT_LAST_STATION_READING_SQL = CALENDAR_CTE + LANDING_CTE.replace("WITH", ",", 1) + """
, daily AS (
    SELECT station AS series_name, day, arg_max(value, (received_at, value)) AS value
    FROM calendar WHERE pollutant = 'PM2.5' AND value IS NOT NULL GROUP BY ALL
)
SELECT l.response_id, l.item_no, l.measured_at, l.pm2_5, n.station, d.day AS reading_day, d.value AS reading
FROM landing l LEFT JOIN nearest n ON l.lat = n.lat AND l.lon = n.lon
ASOF LEFT JOIN daily d ON n.series_name = d.series_name AND l.measured_at::DATE >= d.day
"""
