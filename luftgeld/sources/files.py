"""Sinks of curated tables: Parquet, and CSV with a header where a text export
is asked for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV with a header row (one file per partition).

    Edge white space is kept (Spark trims it on write by default) and empty
    strings are written quoted, so they read back as empty, not null.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a CSV written by :func:`write_csv` with its schema."""
    return spark.read.schema(schema).option("header", True).csv(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a curated table as Parquet."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
