"""Canton pollution reports against DuckDB statements over the (separately
tested) interpolated municipality surface."""

from __future__ import annotations

import pytest

from luftgeld.plans import spatial
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def with_surface(spark, dataset):
    folder, duck = dataset
    surface = spatial.pollution_surface(spark, folder).toPandas()
    duck.register("surface", surface)
    yield folder, duck
    duck.unregister("surface")


def test_canton_pollution_fee_report(spark, with_surface):
    folder, duck = with_surface
    assert_same_rows(spatial.canton_pollution_fee_report(spark, folder), duck, spatial.CANTON_POLLUTION_FEE_REPORT_SQL, digits=9)


def test_top_polluted_municipalities(spark, with_surface):
    folder, duck = with_surface
    assert_same_rows(spatial.top_polluted_municipalities(spark, folder), duck, spatial.TOP_POLLUTED_MUNICIPALITIES_SQL, digits=9)


def test_canton_pollution_rollup(spark, with_surface):
    folder, duck = with_surface
    assert_same_rows(spatial.canton_pollution_rollup(spark, folder), duck, spatial.CANTON_POLLUTION_ROLLUP_SQL, digits=9)


def test_heatmap_cells_match_canton_medians(spark, with_surface):
    folder, duck = with_surface
    wide = spatial.pollution_heatmap_table(spark, folder)
    expected = {
        (c, p, y): v
        for c, p, y, v in duck.execute("WITH " + spatial.CANTON_POLLUTION_CTE + " SELECT * FROM canton_pollution").fetchall()
    }
    codes = [c for c in wide.columns if c not in ("pollutant", "year")]
    n_pairs = duck.execute("SELECT count(*) FROM (SELECT DISTINCT pollutant, year FROM surface)").fetchall()[0][0]
    rows = wide.collect()
    assert len(rows) == n_pairs
    for r in rows:
        for c in codes:
            e = expected.get((c, r.pollutant, r.year))
            assert (r[c] is None and e is None) or r[c] == pytest.approx(e, rel=1e-9)


_PREMIUM_MEDIANS_SQL = """
SELECT kanton AS canton, gesch_jahr AS year, median(praemie::DOUBLE) AS premium_median FROM premiums
WHERE kanton IN (SELECT code FROM cantons) AND altersklasse = 'AKL-ERW' AND unfalleinschluss = 'MIT-UNF'
  AND tariftyp = 'TAR-BASE' AND franchise IN ('FRA-300', '300')
GROUP BY 1, 2 HAVING median(praemie) IS NOT NULL
"""


def _pearson(xs: list[float], ys: list[float]):
    n = len(xs)
    if n < 3:
        return None
    mx, my = sum(xs) / n, sum(ys) / n
    sxx = sum((x - mx) ** 2 for x in xs)
    syy = sum((y - my) ** 2 for y in ys)
    if sxx <= 0 or syy <= 0:
        return None
    sxy = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
    return sxy / (sxx * syy) ** 0.5


def test_correlation_matches_brute_force(spark, with_surface):
    folder, duck = with_surface
    pollution = duck.execute("WITH " + spatial.CANTON_POLLUTION_CTE + " SELECT * FROM canton_pollution").fetchall()
    premiums = {(c, y): p for c, y, p in duck.execute(_PREMIUM_MEDIANS_SQL).fetchall()}
    years = {y for _, y in premiums}
    groups: dict[tuple, tuple[list, list]] = {}
    for canton, pollutant, year, value in pollution:
        if year not in years:
            continue
        xs, ys = groups.setdefault((pollutant, year), ([], []))
        premium = premiums.get((canton, year))
        if value is not None and premium is not None:
            xs.append(value)
            ys.append(premium)
    got = {(r.pollutant, r.year): r for r in spatial.pollution_fee_correlation(spark, folder).collect()}
    assert set(got) == set(groups)
    for key, (xs, ys) in groups.items():
        assert got[key].n_cantons == len(xs)
        expected = _pearson(xs, ys)
        if expected is None:
            assert got[key].correlation is None
        else:
            assert got[key].correlation == pytest.approx(expected, rel=1e-9, abs=1e-12)


def test_regression_matches_brute_force(spark, with_surface):
    folder, duck = with_surface
    pairs = [
        (x, y)
        for _, _, x, y in duck.execute(spatial.CANTON_POLLUTION_FEE_REPORT_SQL).fetchall()
        if x is not None and y is not None
    ]
    [row] = spatial.premium_pollution_regression(spark, folder).collect()
    assert (row.pollutant, row.year, row.n_cantons) == (spatial.DEFAULT_POLLUTANT, spatial.DEFAULT_YEAR, len(pairs))
    n = len(pairs)
    if n < 3:
        assert row.slope is None and row.intercept is None and row.r2 is None
        return
    mx = sum(x for x, _ in pairs) / n
    my = sum(y for _, y in pairs) / n
    sxx = sum((x - mx) ** 2 for x, _ in pairs)
    syy = sum((y - my) ** 2 for _, y in pairs)
    sxy = sum((x - mx) * (y - my) for x, y in pairs)
    if sxx <= 0:
        assert row.slope is None and row.intercept is None
        return
    slope = sxy / sxx
    assert row.slope == pytest.approx(slope, rel=1e-9)
    assert row.intercept == pytest.approx(my - slope * mx, rel=1e-9, abs=1e-9)
    if syy > 0:
        assert row.r2 == pytest.approx(sxy * sxy / (sxx * syy), rel=1e-9, abs=1e-12)
    else:
        assert row.r2 is None
