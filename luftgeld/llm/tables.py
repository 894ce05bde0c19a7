"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luftgeld.session import run_dir

# A broadcast side holds a few numbers per row, so this many rows stay below
# about 100 MB per executor.
BROADCAST_ROWS = 2_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in a folder of landed tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The names, with underscores added where ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    return [name + "_" * next(n for n in range(len(taken) + 1) if name + "_" * n not in taken) for name in names]


def written(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it again, so
    that later steps neither recompute it nor depend on lost executors."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast where a written table of narrow rows has at most
    ``rows`` rows; a larger one is joined by a shuffle."""
    return F.broadcast(df) if df.count() <= rows else df


def small_batches(batches: Iterator[pd.DataFrame], rows: int = 1000) -> Iterator[pd.DataFrame]:
    """Arrow batches in parts, so that a task holds the results of few texts."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start : start + rows]
