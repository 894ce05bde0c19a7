"""Air-quality, catalogue and streaming jobs against DuckDB statements."""

from __future__ import annotations

import pytest

from luftgeld.plans import air_quality, assets, streams
from tests.compare import assert_same_rows

CASES = [
    ("air_quality_landing", air_quality.air_quality_landing, air_quality.AIR_QUALITY_LANDING_SQL),
    (
        "air_quality_latest_per_location",
        air_quality.air_quality_latest_per_location,
        air_quality.AIR_QUALITY_LATEST_PER_LOCATION_SQL,
    ),
    ("aqi_daily_summary", streams.aqi_daily_summary, air_quality.AQI_DAILY_SUMMARY_SQL),
    ("asset_download_manifest", assets.asset_download_manifest, assets.ASSET_DOWNLOAD_MANIFEST_SQL),
    ("readings_stream_ingest", streams.readings_stream_ingest, streams.READINGS_STREAM_INGEST_SQL),
    (
        "readings_stream_station_year_stats",
        streams.readings_stream_station_year_stats,
        streams.READINGS_STREAM_STATION_YEAR_STATS_SQL,
    ),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, dataset, name, job, sql):
    folder, duck = dataset
    assert_same_rows(job(spark, folder), duck, sql, digits=9)
