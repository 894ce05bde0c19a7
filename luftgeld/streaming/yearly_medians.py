"""Yearly station medians that stay exact while readings land.

A median cannot be updated from the last one, but counts per value can be added.
Each micro-batch writes how often its readings have each value per station,
pollutant and year.  Every few batches these counts are folded into a snapshot,
so that a reader takes the last snapshot and the batches after it, never the
readings again.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from luftgeld.operators.readings import reading_calendar
from luftgeld.sources.landed import LANDED_SCHEMAS
from luftgeld.streaming.incremental import FILES_PER_BATCH, file_stream, read_epochs, run_until_caught_up, write_epoch

KEY = ["station", "pollutant", "year"]
BATCHES_PER_SNAPSHOT = 16

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("pollutant", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("n", T.LongType()),
    ]
)


def _counts_until(spark: SparkSession, out_dir: str, last: int, every: int) -> DataFrame:
    """Counts per value of all batches up to ``last``.

    The newest snapshot before ``last`` is whole, as batches run one after the
    other; one of ``last`` itself may still be in the making."""
    folded = last // every * every - 1
    folders = [f"{out_dir}/counts/epoch={epoch}" for epoch in range(folded + 1, last + 1)]
    if folded >= 0:
        folders.append(f"{out_dir}/snapshots/epoch={folded}")
    return spark.read.schema(COUNTS_SCHEMA).parquet(*folders).groupBy(*KEY, "value").agg(F.sum("n").alias("n"))


def _count_batch(out_dir: str, every: int):
    def handle(batch: DataFrame, epoch_id: int) -> None:
        counts = reading_calendar(batch).groupBy(*KEY, "value").agg(F.count("*").alias("n"))
        write_epoch(counts, f"{out_dir}/counts", epoch_id)
        if (epoch_id + 1) % every == 0:
            write_epoch(_counts_until(batch.sparkSession, out_dir, epoch_id, every), f"{out_dir}/snapshots", epoch_id)

    return handle


def count_readings(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    glob: str = "*.parquet",
    files_per_batch: int = FILES_PER_BATCH,
    batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
) -> None:
    """Add newly landed readings to the counts below ``out_dir``.  Keep
    ``batches_per_snapshot`` the same for all runs over one folder."""
    stream = file_stream(spark, source_dir, LANDED_SCHEMAS["readings"], glob, files_per_batch)
    run_until_caught_up(stream, _count_batch(out_dir, batches_per_snapshot), checkpoint_dir)


def yearly_medians(spark: SparkSession, out_dir: str, batches_per_snapshot: int = BATCHES_PER_SNAPSHOT) -> DataFrame:
    """Exact median per station, pollutant and year of all readings so far."""
    files = read_epochs(spark, f"{out_dir}/counts", COUNTS_SCHEMA).inputFiles()
    last = max(int(re.search(r"/epoch=(\d+)/[^/]*$", file)[1]) for file in files)
    counts = _counts_until(spark, out_dir, last, batches_per_snapshot)
    return counts.groupBy(*KEY).agg(
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("n_values"),
        F.percentile("value", 0.5, F.col("n")).alias("median_value"),
    )
