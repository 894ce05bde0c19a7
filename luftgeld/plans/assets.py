"""Download manifest job for the station file catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from luftgeld.operators.assets import asset_download_manifest as manifest
from luftgeld.session import run_dir
from luftgeld.sources.files import write_table
from luftgeld.sources.json_landings import catalog_assets
from luftgeld.sources.landed import read_landed


def asset_download_manifest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every catalogue asset with its file name and whether it is pending;
    unparsable catalogue rows are written to a report below ``out_dir``."""
    assets, unparsable = catalog_assets(read_landed(spark, folder, "asset_catalog"))
    target = out_dir or run_dir(spark, "asset_download_manifest")
    write_table(unparsable, f"{target}/unparsable_features")
    return manifest(assets, read_landed(spark, folder, "landed_files"))


# Reference SQL (DuckDB dialect, tables as views under their own names)
# stating the result independently of the Spark plan; tests compare both.

ASSET_DOWNLOAD_MANIFEST_SQL = """
WITH latest AS (
    SELECT feature_id, arg_max(body, (fetched_at, body)) AS body FROM asset_catalog GROUP BY feature_id
), parsed AS (
    SELECT feature_id, body,
           CASE WHEN json_type(body, '$.properties.station') = 'VARCHAR'
                     AND json_extract_string(body, '$.properties.station') <> ''
                THEN json_extract_string(body, '$.properties.station')
                ELSE json_extract_string(body, '$.id') END AS station_id
    FROM latest WHERE json_valid(body)
), assets AS (
    SELECT feature_id, body, station_id, unnest(json_keys(body, '$.assets')) AS asset_name FROM parsed
)
SELECT feature_id, asset_name,
       json_extract_string(body, '$.assets."' || asset_name || '".href') AS href,
       station_id || '_' || asset_name || '.csv' AS file_name,
       station_id || '_' || asset_name || '.csv' NOT IN (SELECT file_name FROM landed_files) AS pending
FROM assets
"""
