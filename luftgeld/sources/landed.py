"""Explicit schemas for the landed raw tables and a typed reader.

Reading with a declared schema keeps types stable across releases, lets
Catalyst prune columns at the Parquet scan, and makes a missing column a
loud error instead of a silent column of nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "binary": T.BinaryType(),
    "decimal(10,2)": T.DecimalType(10, 2),
}


def _schema(spec: str) -> T.StructType:
    """Build a schema from ``"name type, name type"`` with the simple types
    used by the landed tables."""
    fields = []
    for part in spec.split(", "):
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


LANDED_SCHEMAS: dict[str, T.StructType] = {
    "cantons": _schema("code string, name string, name_fr string"),
    "insurers": _schema(
        "nummer bigint, name string, seat_canton string, licensed_since date, sheet_row bigint"
    ),
    "premiums": _schema(
        "versicherer bigint, kanton string, region string, gesch_jahr int, altersklasse string, "
        "altersuntergruppe string, unfalleinschluss string, franchise string, tariftyp string, "
        "tarif string, tarifbezeichnung string, praemie decimal(10,2), is_base_p boolean, "
        "is_base_f boolean"
    ),
    "fee_regions": _schema("bfs_nr bigint, kanton string, region int, gemeinde string, sheet_row bigint"),
    "communes": _schema(
        "hist_code bigint, bfs_nr bigint, name string, canton string, valid_from date, valid_to date"
    ),
    "stations": _schema(
        "station string, tag string, easting string, northing string, altitude_m int, "
        "location_type string, remarks string, series_name string"
    ),
    "readings": _schema(
        "station string, pollutant string, datum string, value double, unit string, "
        "received_at timestamp, source_file string"
    ),
    "premium_files": _schema("file_id bigint, path string, content binary, landed_at timestamp"),
    "station_files": _schema("file_id bigint, path string, content binary, landed_at timestamp"),
    "register_answers": _schema("answer_id bigint, register_date date, content binary"),
    "workbooks": _schema("workbook_id bigint, path string, content binary, landed_at timestamp"),
    "history_files": _schema("file_id bigint, path string, content binary, landed_at timestamp"),
    "geocoder_responses": _schema(
        "request_id bigint, search_text string, fetched_at timestamp, http_status int, body string"
    ),
    "air_quality_responses": _schema(
        "response_id bigint, lat double, lon double, fetched_at timestamp, http_status int, body string"
    ),
    "asset_catalog": _schema("feature_id string, fetched_at timestamp, body string"),
    "landed_files": _schema("file_name string, size_bytes bigint, landed_at timestamp"),
}


def require_columns(df: DataFrame, columns: list[str] | tuple[str, ...], what: str = "input") -> None:
    """Raise ``ValueError`` naming every required column that is absent."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read landed table ``name`` from ``folder`` with its declared schema.

    The file's own schema (from the Parquet footers) is only used to check that
    every declared column exists, as a missing one would read as nulls.
    """
    declared, path = schema or LANDED_SCHEMAS[name], table_path(folder, name)
    require_columns(spark.read.parquet(path), declared.fieldNames(), what=f"table {name}")
    return spark.read.schema(declared).parquet(path)
