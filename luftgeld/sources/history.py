"""History exports: Latin-1 ``;``-separated text with a free-form preamble.

Each landed file is one binary cell.  The header position is found inside
the row (``array_position`` over the split lines), so no per-file join or
driver-side loop is needed; the lines are then exploded and spread over the
cluster by the following stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luftgeld.functions.dates import parse_day
from luftgeld.functions.numbers import parse_decimal

HEADER_MARK = "Datum/Zeit"


def _lines(history_files: DataFrame) -> DataFrame:
    text = F.decode("content", "ISO-8859-1")
    lines = F.transform(F.split(text, "\n", -1), lambda s: F.regexp_replace(s, r"\r\z", ""))
    header_at = F.array_position(F.transform(F.col("lines"), lambda s: s.startswith(HEADER_MARK)), True)
    pollutant = F.regexp_replace(F.regexp_extract("path", r"([^/]*)$", 1), r"\.csv$", "")
    return (
        history_files.select("file_id", "path", pollutant.alias("pollutant"), lines.alias("lines"))
        .withColumn("header_at", header_at.cast("int"))
    )


def history_files_without_header(history_files: DataFrame) -> DataFrame:
    """Files that contain no ``Datum/Zeit`` header line."""
    return (
        _lines(history_files)
        .where(F.col("header_at") == 0)
        .select("file_id", "path", F.lit("no_header_line").alias("reason"))
    )


def history_long(history_files: DataFrame) -> DataFrame:
    """One row per (file, data line, header series) with a parsed day and value.

    Lines after the header whose cells after the first are all empty give
    no rows; cells missing at the end of a short line read as null.
    """
    lines = _lines(history_files).where(F.col("header_at") > 0)
    header = F.split(F.get(F.col("lines"), F.col("header_at") - 1), ";", -1)
    series = F.slice(header, F.lit(2), F.size(header))
    exploded = lines.select(
        "file_id",
        "pollutant",
        series.alias("series"),
        "header_at",
        F.posexplode("lines").alias("pos", "line"),
    ).where(F.col("pos") + 1 > F.col("header_at"))
    cells = F.split("line", ";", -1)
    data = exploded.select(
        "file_id",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "pollutant",
        "series",
        cells.alias("cells"),
    ).where(F.exists(F.slice(F.col("cells"), F.lit(2), F.size("cells")), lambda c: c != ""))
    per_series = data.select(
        "file_id",
        "line_no",
        "pollutant",
        F.get(F.col("cells"), 0).alias("day_text"),
        "cells",
        F.posexplode("series").alias("idx", "station"),
    )
    cell = F.get(F.col("cells"), F.col("idx") + 1)
    return per_series.select(
        "file_id",
        "line_no",
        "pollutant",
        "station",
        "day_text",
        parse_day("day_text").alias("day"),
        parse_decimal(cell).alias("value"),
    )


def read_history_exports(spark: SparkSession, path: str) -> DataFrame:
    """The rows of :func:`history_long` for the ``.csv`` exports in a folder and the
    folders below it, on any file system that Spark reads.

    Small files share a task.  ``file_id`` is a hash of the file's path.  Columns
    that a query does not use are not parsed."""
    found = spark.read.format("binaryFile").options(pathGlobFilter="*.csv", recursiveFileLookup=True).load(path)
    return history_long(found.select(F.xxhash64("path").alias("file_id"), "path", "content"))
