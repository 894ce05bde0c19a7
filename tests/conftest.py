"""Shared fixtures: one local Spark session and DuckDB views over the
landed test tables.  ``TEST_DATA_DIR`` names the folder holding sf0.001,
sf0.01 and sf0.1."""

from __future__ import annotations

import os
import tempfile

import pytest

from luftgeld.session import build_session

LANDED_TABLES = [
    "cantons",
    "insurers",
    "premiums",
    "fee_regions",
    "communes",
    "stations",
    "readings",
    "history_files",
    "geocoder_responses",
    "air_quality_responses",
    "asset_catalog",
    "landed_files",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="luftgeld-tests-")
    session = build_session(
        "local[4]",
        app_name="luftgeld-tests",
        **{
            "spark.ui.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _duck_views(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in LANDED_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def dataset(request):
    """(folder, duckdb connection) for the regular tables and for the small
    copy with nulls, repeated rows and repeated keys."""
    folder = data_dir(request.param)
    con = _duck_views(folder)
    yield folder, con
    con.close()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    con = _duck_views(sf001)
    yield con
    con.close()
