"""Streaming daily summary of landed air-quality responses.

Each micro-batch flattens its responses, quarantines failed ones and writes
mergeable per-(location, day) partial sums; the summary adds the partials
of all batches, so a late response updates its day whenever it lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from luftgeld.operators.air_quality import aqi_daily_partials, aqi_daily_summary
from luftgeld.sources.json_landings import air_quality_landing
from luftgeld.sources.landed import LANDED_SCHEMAS
from luftgeld.streaming.incremental import FILES_PER_BATCH, file_stream, read_epochs, run_until_caught_up, write_epoch

PARTIALS_SCHEMA = T.StructType(
    [
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("day", T.DateType()),
        T.StructField("n_items", T.LongType()),
        T.StructField("max_aqi", T.IntegerType()),
        T.StructField("sum_pm2_5", T.DoubleType()),
        T.StructField("n_pm2_5", T.LongType()),
        T.StructField("sum_no2", T.DoubleType()),
        T.StructField("n_no2", T.LongType()),
    ]
)


def _batch(out_dir: str):
    def handle(batch: DataFrame, epoch_id: int) -> None:
        kept = batch.persist()
        rows, quarantine = air_quality_landing(kept)
        write_epoch(quarantine, f"{out_dir}/quarantine", epoch_id)
        write_epoch(aqi_daily_partials(rows), f"{out_dir}/partials", epoch_id)
        kept.unpersist()

    return handle


def ingest_air_quality(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    glob: str = "*.parquet",
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Consume newly landed air-quality response files."""
    stream = file_stream(spark, source_dir, LANDED_SCHEMAS["air_quality_responses"], glob, files_per_batch)
    run_until_caught_up(stream, _batch(out_dir), checkpoint_dir)


def daily_summary_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current per-location daily summary over all batches."""
    return aqi_daily_summary(read_epochs(spark, f"{out_dir}/partials", PARTIALS_SCHEMA).drop("epoch"))
