"""Arrivals per day and pollutant, published once, when the day closes.

A day closes a week after it.  Rows that arrive later are reported, not counted.
The latest arrival seen is the stream's watermark: each micro-batch adds its rows
to the counts of the open days, publishes the days that the watermark has passed
and hands on only the others, so the state stays as small as the open days.

A micro-batch reads the state of the one before and writes its own, so that a
replay after a stop gives the same result and no day is published twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from luftgeld.operators.readings import reading_calendar
from luftgeld.sources.landed import LANDED_SCHEMAS
from luftgeld.streaming.incremental import file_stream, read_epochs, run_until_caught_up, write_epoch

DAYS_OPEN = 7
# A backlog's files are in no order of arrival, so it is taken as one batch.
ALL_FILES = 2**31 - 1

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("pollutant", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_values", T.LongType()),
    ]
)
WATERMARK_SCHEMA = T.StructType([T.StructField("watermark", T.DateType())])


def _close_batch(out_dir: str):
    def handle(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        rows = reading_calendar(batch).withColumn("arrived", F.to_date("received_at")).persist()
        before, held = None, None
        if epoch_id:
            before = spark.read.schema(WATERMARK_SCHEMA).parquet(f"{out_dir}/watermark/epoch={epoch_id - 1}").first()[0]
            held = spark.read.schema(COUNTS_SCHEMA).parquet(f"{out_dir}/open/epoch={epoch_id - 1}")
        latest = rows.agg(F.max("arrived")).first()[0]
        watermark = max((day for day in (before, latest) if day is not None), default=None)

        late = F.date_diff("arrived", "day") > DAYS_OPEN
        published = F.coalesce(F.date_diff(F.lit(before).cast("date"), "day") > DAYS_OPEN, F.lit(False))
        reason = F.when(late, "late").when(published, "day_was_published")
        write_epoch(rows.withColumn("reason", reason).where("reason is not null").drop("arrived"), f"{out_dir}/late", epoch_id)

        counts = rows.where(~late & ~published).groupBy("day", "pollutant").agg(F.count("*").alias("n_rows"), F.count("value").alias("n_values"))
        if held is not None:
            counts = counts.union(held).groupBy("day", "pollutant").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_values").alias("n_values"))
        counts = counts.persist()
        closed = F.coalesce(F.date_diff(F.lit(watermark).cast("date"), "day") > DAYS_OPEN, F.lit(False))
        write_epoch(counts.where(closed), f"{out_dir}/published", epoch_id)
        write_epoch(counts.where(~closed), f"{out_dir}/open", epoch_id)
        write_epoch(spark.createDataFrame([(watermark,)], WATERMARK_SCHEMA), f"{out_dir}/watermark", epoch_id)
        counts.unpersist()
        rows.unpersist()

    return handle


def close_days(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, glob: str = "*.parquet") -> None:
    """Count newly landed readings and publish the days that close."""
    stream = file_stream(spark, source_dir, LANDED_SCHEMAS["readings"], glob, ALL_FILES)
    run_until_caught_up(stream, _close_batch(out_dir), checkpoint_dir)


def published_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """The days published so far."""
    return read_epochs(spark, f"{out_dir}/published", COUNTS_SCHEMA).drop("epoch")


def all_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """All days once the feed has ended, which closes those still open."""
    last = read_epochs(spark, f"{out_dir}/watermark", WATERMARK_SCHEMA).agg(F.max("epoch")).first()[0]
    return published_days(spark, out_dir).union(spark.read.schema(COUNTS_SCHEMA).parquet(f"{out_dir}/open/epoch={last}"))
