"""The CSV sink: an exact round trip through a temporary folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from luftgeld.plans.spatial import ENRICHED_STATION_SCHEMA, enriched_stations
from luftgeld.sources.files import read_csv, write_csv


def test_station_csv_sink_round_trip(spark, sf001):
    folder = tempfile.mkdtemp(prefix="station-csv-")
    enriched = enriched_stations(spark, sf001)
    write_csv(enriched, f"{folder}/stations")
    back = read_csv(spark, f"{folder}/stations", ENRICHED_STATION_SCHEMA)
    # CSV reads an empty text back as null; everything else is exact
    norm = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
            for c, t in enriched.dtypes]
    assert back.select(norm).exceptAll(enriched.select(norm)).count() == 0
    assert enriched.select(norm).exceptAll(back.select(norm)).count() == 0
