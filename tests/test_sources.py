"""Landed-file parsing: history exports, place search, air quality, dates."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest

from luftgeld.functions.dates import parse_day
from luftgeld.plans import history as history_plans
from luftgeld.sources import json_landings as js
from luftgeld.sources.history import history_files_without_header, history_long, read_history_exports
from luftgeld.sources.landed import LANDED_SCHEMAS, read_landed


def test_parse_day_is_strict(spark):
    cases = [
        ("31.12.2024", dt.date(2024, 12, 31)),
        ("1.2.2011", dt.date(2011, 2, 1)),
        ("29.02.2024", dt.date(2024, 2, 29)),
        ("29.02.2023", None),
        ("31.02.2011", None),
        (" 01.02.2011", None),
        ("01.02.2011 ", None),
        ("2011-02-01", None),
        ("001.02.2011", None),
        ("1.2.11", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "s string, expected date")
    for r in df.select("expected", parse_day("s").alias("d")).collect():
        assert r.d == r.expected


def _python_history(rows):
    """Straightforward per-file parse used to check the Spark job."""
    out, no_header = [], []
    pattern = re.compile(r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$")
    number = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")
    for file_id, path, content in rows:
        lines = [ln[:-1] if ln.endswith("\r") else ln for ln in bytes(content).decode("latin-1").split("\n")]
        header_at = next((i for i, ln in enumerate(lines) if ln.startswith("Datum/Zeit")), None)
        if header_at is None:
            no_header.append(file_id)
            continue
        series = lines[header_at].split(";")[1:]
        pollutant = path.rsplit("/", 1)[-1].removesuffix(".csv")
        for i in range(header_at + 1, len(lines)):
            cells = lines[i].split(";")
            if not any(c != "" for c in cells[1:]):
                continue
            day_text = cells[0]
            day = None
            if pattern.match(day_text):
                d, m, y = (int(x) for x in day_text.split("."))
                try:
                    day = dt.date(y, m, d)
                except ValueError:
                    day = None
            for j, station in enumerate(series):
                cell = cells[j + 1] if j + 1 < len(cells) else None
                s = cell.strip() if cell is not None else None
                value = float(s) if s is not None and number.match(s) else None
                out.append((file_id, i + 1, pollutant, station, day_text, day, value))
    return sorted(out, key=str), no_header


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_long_matches_python_parse(spark, scale):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    files = read_landed(spark, folder, "history_files")
    expected, no_header = _python_history([(r.file_id, r.path, r.content) for r in files.collect()])
    got = sorted(map(tuple, history_long(files).collect()), key=str)
    assert got == expected
    assert sorted(r.file_id for r in history_files_without_header(files).collect()) == sorted(no_header)


def test_history_with_crlf_preamble_and_blank_lines(spark):
    # made-up export for the test: preamble, CRLF line ends, an all-empty line,
    # a short line, a bad date and a Latin-1 umlaut in a header
    text = (
        "Messnetz Export\r\nStand: heute\r\n\r\nDatum/Zeit;Zürich;Bern\r\n"
        "01.01.2020;1.5;2\r\n02.01.2020;;\r\n31.02.2020;3;\r\n03.01.2020;4\r\n"
    )
    df = spark.createDataFrame(
        [(1, "x/NO2.csv", bytearray(text.encode("latin-1")), dt.datetime(2024, 1, 1))],
        LANDED_SCHEMAS["history_files"],
    )
    rows = sorted(map(tuple, history_long(df).collect()), key=str)
    assert rows == sorted(
        [
            (1, 5, "NO2", "Zürich", "01.01.2020", dt.date(2020, 1, 1), 1.5),
            (1, 5, "NO2", "Bern", "01.01.2020", dt.date(2020, 1, 1), 2.0),
            (1, 7, "NO2", "Zürich", "31.02.2020", None, 3.0),
            (1, 7, "NO2", "Bern", "31.02.2020", None, None),
            (1, 8, "NO2", "Zürich", "03.01.2020", dt.date(2020, 1, 3), 4.0),
            (1, 8, "NO2", "Bern", "03.01.2020", dt.date(2020, 1, 3), None),
        ],
        key=str,
    )


def test_history_ingest_writes_and_reads_back(spark, sf001):
    out = history_plans.history_ingest(spark, sf001)
    files = read_landed(spark, sf001, "history_files")
    assert out.count() == history_long(files).count()


def _landed(spark, table, bodies):
    """Made-up answers for the test, landed in order: status, body and what else a row needs."""
    schema = LANDED_SCHEMAS[table]
    rows = [{"request_id": n, "response_id": n, "fetched_at": dt.datetime(2026, 3, n), "lat": 1.0, "lon": 2.0, **b} for n, b in enumerate(bodies, 1)]
    return spark.createDataFrame([tuple(r[name] for name in schema.names) for r in rows], schema)


def test_latest_usable_answer_gives_the_position(spark):
    def answer(place, *hits, status=200):
        results = [{"id": n, "attrs": {"featureId": f, "lat": lat, "lon": lon}} for n, (f, lat, lon) in enumerate(hits)]
        return {"search_text": place, "http_status": status, "body": json.dumps({"results": results})}

    answers = [
        answer("Oberquell", ("old", 5.5, 6.5)),
        answer("OBERQUELL\t", (None, 0.0, 0.0), (None, 1.0, 1.0), ("as-text", "5.25", "6.75"), ("later", 9.0, 9.0)),
        answer("oberquell", ("failed", 8.0, 8.0), status=503),
        answer("Nebelau", ("far", "n/a", 3.0)),
        answer("Leerfeld"),
        {"search_text": "Bruchdorf", "http_status": 200, "body": '{"results": [{"attrs"'},
    ]
    found = js.municipality_geocoding(_landed(spark, "geocoder_responses", answers)).collect()
    assert {r.name: tuple(r)[1:] for r in found} == {
        "oberquell": (2, "as-text", 5.25, 6.75),
        "nebelau": (4, "far", None, 3.0),
        "leerfeld": (5, None, None, None),
        "bruchdorf": (None, None, None, None),
    }


def test_each_measurement_of_an_answer_is_a_row(spark):
    hours = [{"main": {"aqi": n}, "components": {name: 10.0 * n + i for i, name in enumerate(js.COMPONENTS)}, "dt": 3600 * n} for n in (1, 2, 3)]
    del hours[1]["components"]["o3"]
    bodies = [json.dumps({"list": hours}), json.dumps({"list": []}), json.dumps({"message": "no"}), None, json.dumps({"list": hours})]
    answers = [{"http_status": 500 if n == 4 else 200, "body": body} for n, body in enumerate(bodies)]
    items, quarantine = js.air_quality_landing(_landed(spark, "air_quality_responses", answers))
    rows = items.orderBy("response_id", "item_no").collect()
    assert [(r.response_id, r.item_no, r.aqi) for r in rows] == [(1, 0, 1), (1, 1, 2), (1, 2, 3)]
    assert [[r[name] for name in js.COMPONENTS] for r in rows] == [[h["components"].get(name) for name in js.COMPONENTS] for h in hours]
    assert [r.measured_at.hour for r in rows] == [1, 2, 3]
    assert sorted(r.response_id for r in quarantine.collect()) == [3, 4, 5]


def test_exports_in_a_folder_give_the_rows_of_landed_ones(spark, sf001, tmp_path):
    files = read_landed(spark, sf001, "history_files")
    for row in files.collect():
        target = tmp_path / str(row.file_id) / row.path.rsplit("/", 1)[-1]
        target.parent.mkdir()
        target.write_bytes(row.content)
    (tmp_path / "notes.txt").write_text("Datum/Zeit;A\n01.01.2020;1\n")
    columns = ["line_no", "pollutant", "station", "day_text", "day", "value"]
    rows = lambda df: sorted(map(tuple, df.select(columns).collect()), key=str)
    exports = read_history_exports(spark, str(tmp_path))
    assert rows(exports) == rows(history_long(files))
    plan = exports.select("station")._jdf.queryExecution().optimizedPlan().toString()
    assert "try_to_date" not in plan and "gettimestamp" not in plan.lower()
