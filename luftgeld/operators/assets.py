"""Download manifest for the station file catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def asset_download_manifest(assets: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Mark every catalogue asset as pending unless a landed file has exactly
    its target name.  Landed files that match no asset are ignored; the
    result depends only on the two inputs, so a rerun after a stop yields
    the same rows and skips what has landed since."""
    landed = landed_files.select("file_name").distinct().withColumn("_landed", F.lit(True))
    return assets.join(landed, "file_name", "left").select(
        "feature_id", "asset_name", "href", "file_name", F.col("_landed").isNull().alias("pending")
    )
