"""Coordinates, nearest stations and inverse distance weighting."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from luftgeld.functions.geo import in_lv95_range, parse_coordinates, with_wgs84
from luftgeld.operators import spatial as sp
from luftgeld.plans import readings as readings_plans
from luftgeld.plans import spatial as plans


def test_parse_coordinates_cases(spark):
    rows = [
        ("2600000/1200000", None, 2600000.0, 1200000.0),
        (" 2600000 / 1200000 ", "999", 2600000.0, 1200000.0),
        ("2600000", "1200000", 2600000.0, 1200000.0),
        (" 2818880.5 ", "1248130", 2818880.5, 1248130.0),
        ("2600000", None, None, None),
        (None, "1200000", None, None),
        ("n/a", "1200000", None, None),
        ("2'600'000", "1200000", None, None),
        ("", "1200000", None, None),
        ("2600000/", None, None, None),
        ("1e6", "1200000", None, None),
    ]
    df = spark.createDataFrame(rows, "e string, n string, xe double, xn double")
    out = df.select("xe", "xn", parse_coordinates("e", "n").alias("p")).collect()
    for r in out:
        assert (r.p.east, r.p.north) == (r.xe, r.xn)


def test_in_range_flag(spark):
    df = spark.createDataFrame([(2600000.0, 1200000.0), (2300000.0, 1200000.0), (None, None)], "e double, n double")
    assert [r[0] for r in df.select(in_lv95_range("e", "n")).collect()] == [True, False, None]


# Published WGS84 positions of four monitoring sites given in LV95 metres.
KNOWN_POINTS = [
    (2610890.0, 1265605.0, 47.54108110707009, 7.583263987058759),
    (2600170.0, 1199990.0, 46.95099292172696, 7.440865633615793),
    (2655840.0, 1226780.0, 47.18961384425924, 8.175433633899491),
    (2565085.0, 1211040.0, 47.04946453497804, 6.979138456557295),
]


def test_lv95_to_wgs84_within_tolerance(spark):
    df = spark.createDataFrame(KNOWN_POINTS, "east double, north double, elat double, elon double")
    for r in with_wgs84(df).collect():
        assert abs(r.lat - r.elat) < 2e-6
        assert abs(r.lon - r.elon) < 2e-6


def _brute_knn(targets, stations, k):
    out = {}
    for name, tlat, tlon in targets:
        d = sorted(
            (math.sqrt((tlat - s_lat) ** 2 + (tlon - s_lon) ** 2), st) for st, s_lat, s_lon in stations
        )[:k]
        out[name] = d
    return out


def test_nearest_stations_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    stations = [(f"S{i:03d}", float(46 + rng.random() * 2), float(6 + rng.random() * 4)) for i in range(60)]
    # a few targets sit exactly on a station or far outside the cloud
    targets = [(f"t{i}", float(46 + rng.random() * 2), float(6 + rng.random() * 4)) for i in range(40)]
    targets += [("on_station", stations[5][1], stations[5][2]), ("far", 10.0, -60.0)]
    sdf = spark.createDataFrame(stations, "station string, lat double, lon double")
    tdf = spark.createDataFrame(targets, "name string, lat double, lon double")
    got = sp.nearest_stations(tdf, sdf, k=4).collect()
    expected = _brute_knn(targets, stations, 4)
    by_name = {}
    for r in got:
        by_name.setdefault(r.name, []).append((r.rank, r.distance, r.station))
    assert set(by_name) == set(expected)
    for name, rows in by_name.items():
        rows.sort()
        assert [x[0] for x in rows] == [1, 2, 3, 4]
        assert [x[2] for x in rows] == [s for _, s in expected[name]]
        assert all(abs(a[1] - b[0]) < 1e-12 for a, b in zip(rows, expected[name]))


def test_nearest_stations_with_fewer_candidates(spark):
    sdf = spark.createDataFrame([("A", 46.0, 7.0), ("B", 47.0, 8.0)], "station string, lat double, lon double")
    tdf = spark.createDataFrame([("x", 46.5, 7.5)], "name string, lat double, lon double")
    got = sorted((r.rank, r.station) for r in sp.nearest_stations(tdf, sdf, k=4).collect())
    assert got == [(1, "A"), (2, "B")]


def _idw(spark, neighbours, values, k=4):
    near = spark.createDataFrame(neighbours, "name string, rank int, series_name string, distance double")
    vals = spark.createDataFrame(values, "series_name string, pollutant string, year int, value double")
    targets = near.select("name").distinct()
    pairs = vals.select("pollutant", "year").distinct()
    return {r.name: (r.value, r.n_used) for r in sp.idw_from_neighbours(near, targets, vals, pairs).collect()}


def test_idw_exact_hit_wins(spark):
    out = _idw(spark, [("m", 1, "A", 0.0), ("m", 2, "B", 1.0)], [("A", "P", 1, 10.0), ("B", "P", 1, 30.0)])
    assert out["m"] == (10.0, 1)


def test_idw_exact_hit_with_null_value_stays_null(spark):
    out = _idw(spark, [("m", 1, "A", 0.0), ("m", 2, "B", 1.0)], [("A", "P", 1, None), ("B", "P", 1, 30.0)])
    assert out["m"] == (None, 1)


def test_idw_midway_is_mean(spark):
    out = _idw(spark, [("m", 1, "A", 0.5), ("m", 2, "B", 0.5)], [("A", "P", 1, 10.0), ("B", "P", 1, 30.0)])
    assert out["m"][0] == pytest.approx(20.0)
    assert out["m"][1] == 2


def test_idw_nulls_are_dropped_after_choosing_neighbours(spark):
    out = _idw(
        spark,
        [("m", 1, "A", 1.0), ("m", 2, "B", 2.0)],
        [("A", "P", 1, None), ("B", "P", 1, 30.0), ("C", "P", 1, 99.0)],
    )
    assert out["m"] == (30.0, 1)


def test_idw_all_null_gives_null(spark):
    out = _idw(spark, [("m", 1, "A", 1.0), ("m", 2, "B", 2.0)], [("A", "P", 1, None), ("B", "P", 1, None)])
    assert out["m"] == (None, 0)


def test_pollution_surface_matches_brute_force(spark, sf001, duck_sf001):
    stations = plans.enriched_stations(spark, sf001).where("lat IS NOT NULL").collect()
    targets = plans.geocoded(spark, sf001).where("lat IS NOT NULL AND lon IS NOT NULL").collect()
    medians = duck_sf001.execute(readings_plans.YEARLY_STATION_MEDIAN_SQL).fetchall()
    value = {(s, p, y): m for s, p, y, _, m in medians}
    pairs = sorted({(p, y) for _, p, y, _, _ in medians})
    knn = _brute_knn([(t.name, t.lat, t.lon) for t in targets], [(s.station, s.lat, s.lon) for s in stations], 4)
    series = {s.station: s.series_name for s in stations}
    got = {(r.name, r.pollutant, r.year): (r.value, r.n_used) for r in plans.pollution_surface(spark, sf001).collect()}
    assert len(got) == len(targets) * len(pairs)
    for t in targets:
        near = knn[t.name]
        for p, y in pairs:
            if near and near[0][0] == 0.0:
                exp = (value.get((series[near[0][1]], p, y)), 1)
            else:
                used = [(d, value.get((series[st], p, y))) for d, st in near]
                used = [(d, v) for d, v in used if v is not None]
                exp = (sum(v / d**2 for d, v in used) / sum(1 / d**2 for d, _ in used) if used else None, len(used))
            v, n = got[(t.name, p, y)]
            assert n == exp[1]
            assert (v is None and exp[0] is None) or v == pytest.approx(exp[0], rel=1e-9)


def test_station_enrichment_keeps_every_row(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/stations.parquet").count()
    out = plans.station_enrichment_job(spark, sf001)
    assert out.count() == raw
    bad = out.where(F.col("east").isNull()).collect()
    assert all(r.lat is None and r.in_range is None for r in bad)
    assert out.where(F.col("in_range") & F.col("lat").isNull()).count() == 0
