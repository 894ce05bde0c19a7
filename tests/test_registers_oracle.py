"""Register and geocoding jobs against independent DuckDB statements."""

from __future__ import annotations

import pytest

from luftgeld.plans import registers as plans
from luftgeld.plans import spatial
from tests.compare import assert_same_rows

CASES = [
    ("commune_register_asof", plans.commune_register_asof, plans.COMMUNE_REGISTER_ASOF_SQL),
    ("municipalities_per_canton", plans.municipalities_per_canton, plans.MUNICIPALITIES_PER_CANTON_SQL),
    ("municipalities_per_region", plans.municipalities_per_region, plans.MUNICIPALITIES_PER_REGION_SQL),
    ("municipality_region_lookup", plans.municipality_region_lookup, plans.MUNICIPALITY_REGION_LOOKUP_SQL),
    ("municipality_premium_lookup", plans.municipality_premium_lookup, plans.MUNICIPALITY_PREMIUM_LOOKUP_SQL),
    ("commune_changes_between", plans.commune_changes_between, plans.COMMUNE_CHANGES_BETWEEN_SQL),
    ("region_map_register_check", plans.region_map_register_check, plans.REGION_MAP_REGISTER_CHECK_SQL),
    ("canton_municipality_counts", plans.canton_municipality_counts, plans.CANTON_MUNICIPALITY_COUNTS_SQL),
    ("geocode_failures", plans.geocode_failures, plans.GEOCODE_FAILURES_SQL),
    ("municipality_geocoding", spatial.municipality_geocoding, plans.MUNICIPALITY_GEOCODING_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, dataset, name, job, sql):
    folder, duck = dataset
    assert_same_rows(job(spark, folder), duck, sql, digits=9)
