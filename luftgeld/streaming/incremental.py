"""Shared plumbing for file-fed streams with idempotent micro-batch output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# A backlog is taken in batches of so many files, so that one batch stays small.
FILES_PER_BATCH = 1000


def file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    glob: str = "*.parquet",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that land in ``source_dir`` and match ``glob``.

    A match can also be a folder of part files, as clusters write tables."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    # A pattern, even for a plain name, lets the source take a file or a folder.
    pattern = glob if "*" in glob else f"{glob[:-1]}[{glob[-1]}]"
    return reader.parquet(f"{source_dir.rstrip('/')}/{pattern}")


def write_epoch(df: DataFrame, folder: str, epoch_id: int) -> None:
    """Write one micro-batch's output; a replay of the epoch overwrites it."""
    df.write.mode("overwrite").parquet(f"{folder}/epoch={epoch_id}")


def run_until_caught_up(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    output_mode: str = "append",
) -> None:
    """Process everything available now, then stop (``availableNow``).

    Scheduled repeatedly, this is an incremental batch job; the same
    ``batch_fn`` also runs under a continuous processing-time trigger.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(batch_fn)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def read_epochs(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All micro-batch outputs below ``folder`` with their ``epoch`` column."""
    with_epoch = T.StructType([*schema.fields, T.StructField("epoch", T.LongType())])
    return spark.read.schema(with_epoch).option("basePath", folder).parquet(f"{folder}/epoch=*")
