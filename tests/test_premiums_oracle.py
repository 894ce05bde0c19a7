"""Premium jobs against independent DuckDB statements of their results."""

from __future__ import annotations

import pytest

from luftgeld.plans import premiums as plans
from tests.compare import assert_same_rows

CASES = [
    ("premium_release_load", plans.PREMIUM_RELEASE_LOAD_SQL),
    ("premium_profile_lookup", plans.PREMIUM_PROFILE_LOOKUP_SQL),
    ("regions_per_canton", plans.REGIONS_PER_CANTON_SQL),
    ("age_subgroups_per_insurer", plans.AGE_SUBGROUPS_PER_INSURER_SQL),
    ("sibling_tiers", plans.SIBLING_TIERS_SQL),
    ("insurer_register_current", plans.INSURER_REGISTER_CURRENT_SQL),
    ("cheapest_insurer_per_profile", plans.CHEAPEST_INSURER_PER_PROFILE_SQL),
    ("premium_year_over_year", plans.PREMIUM_YEAR_OVER_YEAR_SQL),
    ("deductible_savings", plans.DEDUCTIBLE_SAVINGS_SQL),
    ("insurer_market_coverage", plans.INSURER_MARKET_COVERAGE_SQL),
    ("premium_conflicts_report", plans.PREMIUM_CONFLICTS_REPORT_SQL),
    ("tariff_type_discount", plans.TARIFF_TYPE_DISCOUNT_SQL),
    ("sibling_discount", plans.SIBLING_DISCOUNT_SQL),
    ("insurer_premium_rank_per_canton", plans.INSURER_PREMIUM_RANK_PER_CANTON_SQL),
    ("premium_rollup_canton_region", plans.PREMIUM_ROLLUP_CANTON_REGION_SQL),
    ("profile_grid_fees", plans.PROFILE_GRID_FEES_SQL),
    ("canton_median_premium", plans.CANTON_MEDIAN_PREMIUM_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, dataset, name, sql):
    folder, duck = dataset
    assert_same_rows(getattr(plans, name)(spark, folder), duck, sql, digits=9)
