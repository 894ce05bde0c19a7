"""Interval join, last reading by a day, day close, multiset comparison and
cross-validation against plain computations."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from luftgeld.operators import spatial as sp
from luftgeld.operators import temporal
from luftgeld.operators.reconcile import row_count_differences
from luftgeld.plans import air_quality, landed_files, registers, spatial, streams
from luftgeld.sources.landed import LANDED_SCHEMAS, read_landed
from luftgeld.streaming import day_close
from tests.compare import assert_same_rows

DAY = dt.date(2020, 1, 1)


def days(n):
    return DAY + dt.timedelta(days=n)


def test_register_versions_match_reference_sql(spark, dataset):
    folder, duck = dataset
    assert_same_rows(registers.place_search_register_versions(spark, folder), duck, registers.PLACE_SEARCH_REGISTER_VERSIONS_SQL)


def test_interval_join(spark):
    draw = random.Random(5)
    points = [(i, draw.choice("abc"), days(draw.randrange(900))) for i in range(150)] + [(150, None, DAY), (151, "a", None), (152, "z", DAY)]
    spans = [(i, draw.choice("abcd"), days(draw.randrange(-400, 900)), draw.choice([None, days(draw.randrange(-300, 1200))])) for i in range(60)]
    spans += [(60, "a", points[0][2], points[0][2]), (61, "a", None, None), (62, None, DAY, None), (63, "b", dt.date(1, 1, 1), dt.date(9999, 12, 31))]
    got = temporal.interval_join(
        spark.createDataFrame(points, "p long, key string, at date"), spark.createDataFrame(spans, "i long, key string, since date, until date"), "key", "at", "since", "until", bucket_days=90
    )
    expected = []
    for p, key, at in points:
        held = [i for i, k, a, b in spans if key and at and k == key and a and a <= at and (b is None or at <= b)]
        expected += [(p, i) for i in held] or [(p, None)]
    assert Counter((r.p, r.i) for r in got.collect()) == Counter(expected)


def test_last_by_day(spark):
    draw = random.Random(6)
    daily = {(draw.choice("ab"), days(draw.randrange(1500))): float(i) for i in range(60)}
    asked = [(key, days(n)) for key in "abc" for n in range(-20, 1600, 7)]
    rows = temporal.last_by_day(
        spark.createDataFrame(asked * 2 + [(None, DAY), ("a", None)], "key string, day date"),
        spark.createDataFrame([(k, d, v) for (k, d), v in daily.items()], "key string, day date, value double"),
        "key",
        bucket_days=100,
    ).collect()
    last = lambda key, day: max(((d, v) for (k, d), v in daily.items() if k == key and d <= day), default=(None, None))
    assert Counter(map(tuple, rows)) == Counter((key, day, *last(key, day)) for key, day in asked)


def test_last_station_reading_matches_reference_sql(spark, dataset):
    folder, duck = dataset
    stations = spatial.station_positions(spark, folder).toPandas()
    duck.register("positions", stations)
    duck.execute(
        """CREATE OR REPLACE TEMP TABLE nearest AS
        SELECT DISTINCT ON (a.lat, a.lon) a.lat, a.lon, p.station, p.series_name
        FROM (SELECT DISTINCT lat, lon FROM air_quality_responses) a, positions p
        ORDER BY a.lat, a.lon, sqrt((a.lat - p.lat) ** 2 + (a.lon - p.lon) ** 2), p.station"""
    )
    assert_same_rows(air_quality.measurement_last_station_reading(spark, folder), duck, air_quality.MEASUREMENT_LAST_STATION_READING_SQL)


def test_day_close_matches_reference_sql(spark, dataset):
    folder, duck = dataset
    assert_same_rows(streams.readings_day_close(spark, folder), duck, streams.READINGS_DAY_CLOSE_SQL)


def reading(day, arrived, value=1.0):
    return ("s", "NO2", days(day).strftime("%d.%m.%Y"), value, "ug", dt.datetime.combine(days(arrived), dt.time(12)), "f")


def test_day_close_resumes_and_publishes_once(spark, tmp_path):
    """Three deliveries, each consumed by a new run of the stream."""
    source, out = f"{tmp_path}/in", f"{tmp_path}/out"
    deliveries = [
        [reading(0, 0), reading(0, 7, None), reading(1, 3), reading(5, 5)],
        [reading(0, 8), reading(1, 8), reading(5, 9)],  # too late for day 0, the last moment for day 1
        [reading(5, 30), reading(29, 30), reading(1, 5)],  # the last arrived in time, but day 1 is published
    ]
    published = []
    for rows in deliveries:
        spark.createDataFrame(rows, LANDED_SCHEMAS["readings"]).coalesce(1).write.mode("append").parquet(source)
        day_close.close_days(spark, source, out, f"{out}/checkpoint")
        published.append({(r.day, r.n_rows, r.n_values) for r in day_close.published_days(spark, out).collect()})
        day_close.close_days(spark, source, out, f"{out}/checkpoint")  # nothing new: nothing changes
    first = {(days(0), 2, 1), (days(1), 2, 2)}
    assert published == [set(), first, first | {(days(5), 2, 2)}]
    assert {r.day: r.n_rows for r in day_close.all_days(spark, out).collect()} == {days(0): 2, days(1): 2, days(5): 2, days(29): 1}
    late = spark.read.parquet(f"{out}/late/epoch=*").collect()
    assert Counter((r.day, r.reason) for r in late) == {(days(0), "late"): 1, (days(5), "late"): 1, (days(1), "day_was_published"): 1}


def test_row_count_differences_equal_except_all(spark, sf001):
    loaded = landed_files.premium_files_load(spark, sf001)
    release = read_landed(spark, sf001, "premiums")
    columns = [c.lower() for c in landed_files.PREMIUM_COLUMNS]
    rows = row_count_differences(loaded, release, columns, "a", "b").collect()
    left, right = loaded.select(columns), release.select(columns).replace("", None)
    assert sum(max(0, r.a - r.b) for r in rows) == left.exceptAll(right).count() > 0
    assert sum(max(0, r.b - r.a) for r in rows) == right.exceptAll(left).count() > 0
    assert sum(r.a - r.b for r in rows) == left.count() - right.count()


def test_misspelt_names(spark):
    # Made-up names with one typing error, or none or two.
    stations = spark.createDataFrame([("ZÜRICH-NORD",), ("BERN",), ("BERN",), ("A",), ("-",), (None,)], "station string")
    series = spark.createDataFrame([(n,) for n in ("Zurich Nord", "Zuerich-Nort", "zuerichnord", "Bärn", "Bearn", "Bern", "Berna", "B", "", None)], "series string")
    pairs = [tuple(r) for r in sp.misspelt_series_match(stations, series).collect()]
    assert sorted(pairs) == [("A", "B"), ("BERN", "Bearn"), ("BERN", "Berna"), ("BERN", "Bärn"), ("ZÜRICH-NORD", "Zuerich-Nort"), ("ZÜRICH-NORD", "Zurich Nord")]


def test_cross_validation(spark):
    draw = random.Random(7)
    places = {f"s{i}": (round(draw.random(), 2), round(draw.random(), 2)) for i in range(25)} | {"twin": (0.5, 0.5), "twin2": (0.5, 0.5)}
    values = {(s, year): draw.random() * 10 for s in places for year in (2020, 2021) if draw.random() < 0.8}
    stations = spark.createDataFrame([(s, s if s != "s3" else None, *p) for s, p in places.items()] + [("lost", "lost", None, None)], "station string, series_name string, lat double, lon double")
    yearly = spark.createDataFrame([(s, "NO2", year, v) for (s, year), v in values.items()] + [("s1", "O3", 2020, None)], "series_name string, pollutant string, year int, value double")
    errors = defaultdict(list)
    for (station, year), value in values.items():
        if station == "s3":
            continue
        distance = lambda s: sum((a - b) ** 2 for a, b in zip(places[s], places[station])) ** 0.5
        others = sorted((s for s in places if s != station), key=lambda s: (distance(s), s))
        for k in (2, 4, 8):
            for power in (1, 2, 3):
                known = [(distance(s), values.get((s, year)) if s != "s3" else None) for s in others[:k]]
                if known[0][0] == 0:
                    estimate = known[0][1]
                else:
                    weights = [(d**-power, v) for d, v in known if v is not None]
                    estimate = sum(w * v for w, v in weights) / sum(w for w, _ in weights) if weights else None
                if estimate is not None:
                    errors[k, power].append(estimate - value)
    rows = {(r.k, r.power): r for r in sp.idw_cross_validation(stations, yearly).collect()}
    assert set(rows) == set(errors)
    for setting, found in errors.items():
        row = rows[setting]
        assert row.n_estimates == len(found)
        assert row.mean_abs_error == pytest.approx(sum(map(abs, found)) / len(found))
        assert row.rmse == pytest.approx((sum(e * e for e in found) / len(found)) ** 0.5)
