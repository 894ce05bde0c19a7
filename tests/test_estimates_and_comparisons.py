"""Estimates against their error bounds, and comparison reports against a
plain computation in pandas over the same tables."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest

from luftgeld.plans import air_quality, history, premiums, readings, registers, spatial


def _rank_error(values: list, found, wanted: float) -> float:
    """How far the ranks of ``found`` are from a wanted rank, counted from 1."""
    ranks = [i for i, v in enumerate(sorted(values), start=1) if v == found]
    assert ranks, f"{found} is no value of the group"
    return max(0.0, ranks[0] - wanted, wanted - ranks[-1])


def _calendar(duck) -> pd.DataFrame:
    return duck.execute(readings.READING_CALENDAR_SQL).df()


def _key(row: tuple) -> tuple:
    return tuple(None if pd.isna(v) else v for v in row)


def test_approximate_station_medians_keep_their_rank_bound(spark, dataset):
    folder, duck = dataset
    groups = {_key(k): g["value"].dropna().tolist() for k, g in _calendar(duck).groupby(["station", "pollutant", "year"], dropna=False)}
    found = readings.approx_yearly_station_median(spark, folder).collect()
    assert len(found) == len(groups)
    for r in found:
        values = groups[r.station, r.pollutant, r.year]
        assert r.n_values == len(values)
        if values:
            assert _rank_error(values, r.approx_median, (len(values) + 1) / 2) <= max(1, 0.01 * len(values))
        else:
            assert r.approx_median is None


def test_approximate_station_counts_are_within_a_twentieth(spark, dataset):
    folder, duck = dataset
    exact = {_key(k): n for k, n in _calendar(duck).groupby(["pollutant", "year"], dropna=False)["station"].nunique().items()}
    found = {(r.pollutant, r.year): r.approx_stations for r in readings.approx_distinct_stations_per_pollutant(spark, folder).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())


def test_approximate_premium_quantiles_keep_their_rank_bound(spark, dataset):
    folder, duck = dataset
    rows = duck.execute("SELECT kanton, gesch_jahr, altersklasse, praemie::VARCHAR AS praemie FROM premiums").df()
    codes = set(duck.execute("SELECT code FROM cantons").df()["code"])
    rows = rows[rows["kanton"].isin(codes) & rows["praemie"].notna()]
    groups = {_key(k): [Decimal(v) for v in g["praemie"]] for k, g in rows.groupby(["kanton", "gesch_jahr", "altersklasse"], dropna=False)}
    found = premiums.approx_premium_quantiles(spark, folder).collect()
    assert len(found) == len(groups)
    for r in found:
        values = groups[r.canton, r.gesch_jahr, r.altersklasse]
        assert r.n_rows == len(values)
        for q, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_error(values, value, math.ceil(q * len(values))) <= max(1, 0.01 * len(values))


def test_history_reconciliation(spark, dataset):
    folder, duck = dataset
    key = ["station", "pollutant", "day"]
    exports = history.history_ingest(spark, folder).select(*key, "value").toPandas()
    feed = _calendar(duck)
    sides = []
    for side in (exports, feed):
        side = side.assign(day=pd.to_datetime(side["day"])).dropna(subset=[*key, "value"])
        sides.append(side.groupby(key)["value"].mean().reset_index())
    both = sides[0].merge(sides[1], on=key)
    both["diff"] = (both["value_x"] - both["value_y"]).abs()
    both["year"] = both["day"].dt.year
    expected = {k: (len(g), int((g["diff"] > 0.005).sum()), g["diff"].max()) for k, g in both.groupby(["station", "pollutant", "year"])}
    found = {(r.station, r.pollutant, r.year): r for r in history.history_readings_reconcile(spark, folder).collect()}
    assert found.keys() == expected.keys()
    for k, (common, mismatches, largest) in expected.items():
        assert (found[k].n_common, found[k].n_mismatch) == (common, mismatches)
        assert found[k].max_abs_diff == pytest.approx(largest, abs=1e-9)


def test_station_register_check(spark, dataset):
    folder, duck = dataset
    counts = duck.execute("SELECT station, count(*) AS n FROM readings WHERE station IS NOT NULL GROUP BY station").df()
    counts = dict(zip(counts["station"], counts["n"]))
    expected = []
    for r in spatial.station_enrichment_job(spark, folder).select("station", "east", "in_range", "series_name").collect():
        status = "unparsed" if r.east is None else "ok" if r.in_range else "out_of_range"
        expected.append((r.station, status, r.series_name in counts, counts.get(r.series_name, 0)))
    found = spatial.station_register_check(spark, folder).select("station", "coord_status", "has_series", "n_readings").collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def _four_places(x: float) -> Decimal:
    return Decimal(repr(x)).quantize(Decimal("0.0001"), ROUND_HALF_UP)


def test_air_quality_beside_interpolated_values(spark, dataset):
    folder, duck = dataset
    latest = duck.execute(air_quality.AIR_QUALITY_LATEST_PER_LOCATION_SQL).df().replace({np.nan: None})
    # A location with more than four places equals no rounded position.
    at = {(Decimal(repr(r.lat)), Decimal(repr(r.lon))): r for r in latest.dropna(subset=["lat", "lon"]).itertuples()}
    places = [r for r in spatial.municipality_geocoding(spark, folder).select("name", "lat", "lon").collect() if r.lat is not None and r.lon is not None]
    expected = {r.name: at.get((_four_places(r.lat), _four_places(r.lon))) for r in places}
    current = {r.name: r for r in air_quality.municipality_current_air_quality(spark, folder).collect()}
    assert current.keys() == expected.keys()
    for name, hit in expected.items():
        row = current[name]
        assert (row.aqi, row.pm2_5, row.pm10) == ((hit.aqi, hit.pm2_5, hit.pm10) if hit else (None, None, None))

    surface = spatial.pollution_surface(spark, folder, "PM2.5", 2025).where("value is not null")
    surface = {r.name: r.value for r in surface.select("name", "value").collect()}
    differences = {r.name: r for r in air_quality.air_quality_api_vs_idw(spark, folder).collect()}
    assert differences.keys() == {n for n, r in current.items() if r.pm2_5 is not None and n in surface}
    for name, r in differences.items():
        assert r.api_pm2_5 == current[name].pm2_5
        assert r.idw_pm2_5 == pytest.approx(surface[name], rel=1e-9)
        assert r.difference == pytest.approx(r.api_pm2_5 - r.idw_pm2_5, abs=1e-9)

    lookup = {r.hist_code: r for r in registers.municipality_premium_lookup(spark, folder).collect()}
    found = spatial.municipality_pollution_premium(spark, folder).collect()
    assert len(found) == len(lookup)
    for r in found:
        cheapest = lookup[r.hist_code]
        assert (r.name, r.min_premium, r.cheapest_insurer) == (cheapest.name, cheapest.min_premium, cheapest.cheapest_insurer)
        assert r.air_pollution == pytest.approx(surface.get(r.name and r.name.strip().lower()))
