"""Jobs over landed history exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from luftgeld.operators import readings as rd
from luftgeld.session import run_dir
from luftgeld.sources import history as hs
from luftgeld.sources.files import write_table
from luftgeld.sources.landed import read_landed


def history_rows(spark: SparkSession, folder: str) -> DataFrame:
    return hs.history_long(read_landed(spark, folder, "history_files"))


def history_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Parse the exports into the long daily table; files without a header
    line are written to a report.  Returns the long table as written."""
    files = read_landed(spark, folder, "history_files")
    target = out_dir or run_dir(spark, "history_ingest")
    write_table(hs.history_files_without_header(files), f"{target}/files_without_header")
    values = hs.history_long(files)
    write_table(values, f"{target}/daily_values", partition_by=["pollutant"])
    # With the schema, a pollutant named by digits stays text.
    return spark.read.schema(values.schema).parquet(f"{target}/daily_values").select(values.columns)


def history_readings_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """History exports against the readings feed per station, pollutant and year."""
    return rd.history_readings_reconcile(
        history_rows(spark, folder), rd.reading_calendar(read_landed(spark, folder, "readings"))
    )
