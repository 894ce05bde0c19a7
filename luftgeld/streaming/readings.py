"""Streaming ingestion of the readings feed.

* :func:`ingest_readings` keeps a station-day table where the latest arrival
  per (station, pollutant, day) wins.  Each micro-batch reduces its rows to
  one winner per key and writes them; the table is the winner over all
  batches.  "Latest wins" is associative, so no streaming state is needed
  and late rows simply win whenever they arrive.
* :func:`station_year_stats` keeps running per-station yearly statistics
  with Spark's stateful streaming aggregation (update mode); each batch
  writes the keys it changed and the newest epoch per key is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from luftgeld.functions.dates import parse_day
from luftgeld.functions.numbers import nan_to_null
from luftgeld.operators.readings import reading_calendar
from luftgeld.sources.landed import LANDED_SCHEMAS
from luftgeld.streaming.incremental import FILES_PER_BATCH, file_stream, read_epochs, run_until_caught_up, write_epoch

STATION_DAY_KEY = ["station", "pollutant", "day"]

STATION_DAY_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("pollutant", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

STATS_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("pollutant", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_values", T.LongType()),
        T.StructField("sum_value", T.DoubleType()),
        T.StructField("max_value", T.DoubleType()),
        T.StructField("last_received_at", T.TimestampType()),
    ]
)


def _latest_per_key(rows: DataFrame) -> DataFrame:
    """Latest ``received_at`` wins; on a tie the larger value (nulls lose)."""
    order = F.struct("received_at", "value")
    row = F.struct("value", "unit", "received_at")
    return rows.groupBy(*STATION_DAY_KEY).agg(F.max_by(row, order).alias("w")).select(
        *STATION_DAY_KEY, "w.value", "w.unit", "w.received_at"
    )


def _ingest_batch(out_dir: str):
    def handle(batch: DataFrame, epoch_id: int) -> None:
        # both outputs come from the same parsed batch: keep it for the
        # second write instead of reading the source files again
        parsed = batch.select(
            "station",
            "pollutant",
            "datum",
            parse_day("datum").alias("day"),
            nan_to_null("value").alias("value"),
            "unit",
            "received_at",
            "source_file",
        ).persist()
        write_epoch(
            parsed.where(F.col("day").isNull()).withColumn("reason", F.lit("no_valid_day")).drop("day"),
            f"{out_dir}/quarantine",
            epoch_id,
        )
        write_epoch(_latest_per_key(parsed.where(F.col("day").isNotNull())), f"{out_dir}/changes", epoch_id)
        parsed.unpersist()

    return handle


def ingest_readings(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    glob: str = "*.parquet",
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Consume newly landed readings files into the station-day table."""
    stream = file_stream(spark, source_dir, LANDED_SCHEMAS["readings"], glob, files_per_batch)
    run_until_caught_up(stream, _ingest_batch(out_dir), checkpoint_dir)


def station_day_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current station-day table: winner per key over all batches.

    Each batch has one row per key, so rows are compared only if there are
    several batches."""
    changes = read_epochs(spark, f"{out_dir}/changes", STATION_DAY_SCHEMA)
    batches = {file.rsplit("/", 1)[0] for file in changes.inputFiles()}
    rows = changes.drop("epoch")
    return rows if len(batches) == 1 else _latest_per_key(rows)


def compact(spark: SparkSession, out_dir: str, target: str) -> str:
    """Fold all batches into one resolved snapshot at ``target``."""
    station_day_table(spark, out_dir).write.mode("errorifexists").parquet(target)
    return target


def _stats_batch(out_dir: str):
    def handle(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, f"{out_dir}/updates", epoch_id)

    return handle


def station_year_stats(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    glob: str = "*.parquet",
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Running per-station yearly statistics over the readings stream.

    No watermark: late rows must still count, so the (small) per-key state
    is kept for the life of the stream.
    """
    stream = file_stream(spark, source_dir, LANDED_SCHEMAS["readings"], glob, files_per_batch)
    cal = reading_calendar(stream)
    stats = cal.groupBy("station", "pollutant", "year").agg(
        F.count("*").alias("n_rows"),
        F.count("value").alias("n_values"),
        F.sum("value").alias("sum_value"),
        F.max("value").alias("max_value"),
        F.max("received_at").alias("last_received_at"),
    )
    run_until_caught_up(stats, _stats_batch(out_dir), checkpoint_dir, output_mode="update")


def station_year_stats_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current statistics: the newest update of every key."""
    updates = read_epochs(spark, f"{out_dir}/updates", STATS_SCHEMA)
    latest = updates.groupBy("station", "pollutant", "year").agg(
        F.max_by(F.struct(*[c for c in STATS_SCHEMA.fieldNames() if c not in ("station", "pollutant", "year")]), "epoch").alias("s")
    )
    return latest.select(
        "station",
        "pollutant",
        "year",
        "s.n_rows",
        "s.n_values",
        F.try_divide(F.col("s.sum_value"), F.col("s.n_values")).alias("mean_value"),
        "s.max_value",
        "s.last_received_at",
    )
