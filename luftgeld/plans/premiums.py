"""Jobs over the premium release and the insurer register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from luftgeld.functions.text import sql_strip
from luftgeld.operators import premiums as ops
from luftgeld.session import run_dir
from luftgeld.sources.files import write_table
from luftgeld.sources.landed import read_landed


def _premiums(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, "premiums")


def curated_premiums(spark: SparkSession, folder: str, distinct: bool = True) -> DataFrame:
    """Validated premium rows (not written), repeats removed if ``distinct``."""
    curated, _ = ops.release_load(_premiums(spark, folder), read_landed(spark, folder, "cantons"), distinct)
    return curated


def family_premium_comparison(spark: SparkSession, folder: str, year: int = 2026) -> DataFrame:
    """Monthly premiums of a family with three children at each insurer."""
    return ops.family_premium_comparison(curated_premiums(spark, folder, distinct=False), ops.sibling_tiers(_premiums(spark, folder)), year)


def premium_release_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Validate a release, write curated rows and quarantined rows, and
    return the curated table as written."""
    curated, quarantine = ops.release_load(_premiums(spark, folder), read_landed(spark, folder, "cantons"))
    target = out_dir or run_dir(spark, "premium_release_load")
    write_table(quarantine, f"{target}/quarantine")
    write_table(curated, f"{target}/curated", partition_by=["business_year"])
    return spark.read.parquet(f"{target}/curated").select(*ops.CURATED_COLUMNS)


def premium_profile_lookup(spark: SparkSession, folder: str, **profile) -> DataFrame:
    """Premiums of one profile per insurer with insurer names."""
    return ops.premium_profile_lookup(_premiums(spark, folder), read_landed(spark, folder, "insurers"), **profile)


def regions_per_canton(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct premium regions per canton."""
    return ops.regions_per_canton(_premiums(spark, folder), read_landed(spark, folder, "cantons"))


def age_subgroups_per_insurer(spark: SparkSession, folder: str) -> DataFrame:
    """Offered age subgroups per selection and insurer."""
    return ops.age_subgroups_per_insurer(_premiums(spark, folder))


def sibling_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Child subgroup to number of siblings per insurer and year."""
    return ops.sibling_tiers(_premiums(spark, folder))


def insurer_register_current(spark: SparkSession, folder: str) -> DataFrame:
    """One current register row per insurer number."""
    return ops.insurer_register_current(read_landed(spark, folder, "insurers"))


def cheapest_insurer_per_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Cheapest insurers per profile, canton, region and year."""
    return ops.cheapest_insurer_per_profile(curated_premiums(spark, folder, distinct=False))


def premium_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year change of each insurer's lowest premium per profile."""
    return ops.premium_year_over_year(curated_premiums(spark, folder, distinct=False))


def deductible_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest versus highest deductible premium per adult product."""
    return ops.deductible_savings(curated_premiums(spark, folder, distinct=False))


def insurer_market_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Cantons, regions and tariffs offered per insurer and year."""
    return ops.insurer_market_coverage(_premiums(spark, folder), read_landed(spark, folder, "insurers"))


def premium_conflicts_report(spark: SparkSession, folder: str) -> DataFrame:
    """Profile keys with conflicting premiums."""
    return ops.premium_conflicts_report(_premiums(spark, folder))


def tariff_type_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Managed-care discount against the base tariff."""
    return ops.tariff_type_discount(curated_premiums(spark, folder, distinct=False))


def sibling_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Sibling-tier discount against the only-child premium."""
    return ops.sibling_discount(curated_premiums(spark, folder, distinct=False), ops.sibling_tiers(_premiums(spark, folder)))


def insurer_premium_rank_per_canton(spark: SparkSession, folder: str, business_year: int = 2026) -> DataFrame:
    """Insurer ranking by adult base premium per canton and region."""
    return ops.insurer_premium_rank_per_canton(curated_premiums(spark, folder, distinct=False), business_year=business_year)


def premium_rollup_canton_region(spark: SparkSession, folder: str, business_year: int = 2026) -> DataFrame:
    """Region, canton and national subtotals of adult base premiums."""
    return ops.premium_rollup_canton_region(curated_premiums(spark, folder), business_year=business_year)


def profile_grid_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Offers and price range for the full profile grid."""
    return ops.profile_grid_fees(curated_premiums(spark, folder), read_landed(spark, folder, "cantons"))


def canton_median_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Median premium of the adult base profile per canton and year."""
    return ops.canton_median_premium(_premiums(spark, folder), read_landed(spark, folder, "cantons"))


def approx_premium_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate premium deciles per canton, year and age class."""
    return ops.approx_premium_quantiles(_premiums(spark, folder), read_landed(spark, folder, "cantons"))


# Reference SQL (DuckDB dialect, tables as views under their own names)
# stating each result independently of the Spark plan; tests compare both.

CURATED_CTE = r"""
WITH checked AS (
    SELECT p.*, upper(""" + sql_strip("p.kanton") + r""") AS canton_clean,
           regexp_extract(p.franchise, '^(?:FRA-)?([0-9]+)$', 1) AS ded_digits
    FROM premiums p
), good AS (
    SELECT DISTINCT versicherer, kanton, region, gesch_jahr, altersklasse, altersuntergruppe, unfalleinschluss,
           franchise, tariftyp, tarif, tarifbezeichnung, praemie, is_base_p, is_base_f, canton_clean, ded_digits
    FROM checked
    WHERE praemie IS NOT NULL AND praemie > 0
      AND canton_clean IN (SELECT code FROM cantons)
      AND regexp_full_match(region, 'PR-REG CH[0-9]')
      AND ded_digits <> ''
), curated AS (
    SELECT versicherer AS insurer, canton_clean AS canton, right(region, 1)::INTEGER AS region_no,
           gesch_jahr AS business_year, altersklasse AS age_class, nullif(altersuntergruppe, '') AS age_subgroup,
           unfalleinschluss AS accident_cover, ded_digits::INTEGER AS deductible, tariftyp AS tariff_type,
           tarif AS tariff, praemie AS premium
    FROM good
)
"""

PREMIUM_RELEASE_LOAD_SQL = CURATED_CTE + "SELECT * FROM curated"

NAMES_CTE = r"""
, names AS (
    SELECT nummer, arg_min(""" + sql_strip("name") + r""", sheet_row) AS insurer_name
    FROM insurers GROUP BY nummer
)
"""

PREMIUM_PROFILE_LOOKUP_SQL = "WITH x AS (SELECT 1)" + NAMES_CTE + """
SELECT p.versicherer AS insurer, n.insurer_name, p.altersuntergruppe AS age_subgroup, p.tarif AS tariff,
       p.gesch_jahr AS business_year, p.praemie AS premium
FROM premiums p LEFT JOIN names n ON p.versicherer = n.nummer
WHERE p.kanton = 'WS' AND p.region = 'PR-REG CH1' AND p.altersklasse = 'AKL-KIN'
  AND p.unfalleinschluss = 'MIT-UNF' AND p.tariftyp = 'TAR-BASE' AND p.franchise IN ('FRA-0', '0')
"""

REGIONS_PER_CANTON_SQL = """
SELECT c.code AS canton,
       (SELECT list_sort(list(DISTINCT p.region)) FROM premiums p WHERE p.kanton = c.code AND p.region IS NOT NULL)
           AS regions
FROM cantons c
"""

AGE_SUBGROUPS_PER_INSURER_SQL = """
SELECT kanton, region, altersklasse, unfalleinschluss, franchise, tariftyp, gesch_jahr, versicherer,
       list_sort(list(DISTINCT altersuntergruppe)) AS subgroups
FROM premiums WHERE altersuntergruppe IS NOT NULL AND altersuntergruppe <> ''
GROUP BY ALL
"""

SIBLING_TIERS_SQL = """
WITH t AS (
    SELECT DISTINCT versicherer, gesch_jahr, altersuntergruppe AS subgroup,
           substr(altersuntergruppe, 2)::HUGEINT AS n
    FROM premiums WHERE altersklasse = 'AKL-KIN' AND regexp_full_match(altersuntergruppe, 'K[0-9]+')
)
SELECT versicherer, gesch_jahr, subgroup,
       CASE WHEN n = 1 THEN '0' WHEN n = max(n) OVER (PARTITION BY versicherer, gesch_jahr) THEN '2+' ELSE '1' END
           AS siblings
FROM t
"""

INSURER_REGISTER_CURRENT_SQL = """
SELECT nummer, w.name, w.seat_canton, w.licensed_since, n_rows, n_names FROM (
    SELECT nummer,
           arg_min({'name': """ + sql_strip("name") + """, 'seat_canton': seat_canton,
                    'licensed_since': licensed_since}, sheet_row) AS w,
           count(*) AS n_rows, count(DISTINCT """ + sql_strip("name") + """) AS n_names
    FROM insurers GROUP BY nummer
)
"""

CHEAPEST_INSURER_PER_PROFILE_SQL = CURATED_CTE + """
, g AS (
    SELECT canton, region_no, business_year, age_class, age_subgroup, accident_cover, deductible, tariff_type,
           count(DISTINCT insurer) AS n_insurers, min(premium) AS min_premium
    FROM curated GROUP BY ALL
)
SELECT g.*, (SELECT list_sort(list(DISTINCT c.insurer)) FROM curated c
             WHERE c.canton = g.canton AND c.region_no = g.region_no AND c.business_year = g.business_year
               AND c.age_class = g.age_class AND c.age_subgroup IS NOT DISTINCT FROM g.age_subgroup
               AND c.accident_cover = g.accident_cover AND c.deductible = g.deductible
               AND c.tariff_type = g.tariff_type AND c.premium = g.min_premium) AS cheapest
FROM g
"""

PREMIUM_YEAR_OVER_YEAR_SQL = CURATED_CTE + """
, low AS (
    SELECT insurer, canton, region_no, age_class, age_subgroup, accident_cover, deductible, tariff_type,
           business_year, min(premium) AS premium
    FROM curated GROUP BY ALL
)
SELECT a.insurer, a.canton, a.region_no, a.age_class, a.age_subgroup, a.accident_cover, a.deductible,
       a.tariff_type, a.business_year, b.premium AS premium_prev, a.premium,
       (a.premium - b.premium)::DECIMAL(11,2) AS change,
       100.0 * (a.premium - b.premium)::DOUBLE / b.premium::DOUBLE AS change_pct
FROM low a JOIN low b
  ON a.insurer = b.insurer AND a.canton = b.canton AND a.region_no = b.region_no AND a.age_class = b.age_class
 AND a.age_subgroup IS NOT DISTINCT FROM b.age_subgroup AND a.accident_cover = b.accident_cover
 AND a.deductible = b.deductible AND a.tariff_type = b.tariff_type AND b.business_year = a.business_year - 1
"""

DEDUCTIBLE_SAVINGS_SQL = CURATED_CTE + """
, adult AS (SELECT * FROM curated WHERE age_class = 'AKL-ERW'),
g AS (
    SELECT insurer, canton, region_no, business_year, accident_cover, tariff,
           min(deductible) AS low_deductible, max(deductible) AS high_deductible,
           count(DISTINCT deductible) AS n
    FROM adult GROUP BY ALL
), at_ded AS (
    SELECT insurer, canton, region_no, business_year, accident_cover, tariff, deductible, min(premium) AS p
    FROM adult GROUP BY ALL
)
SELECT g.insurer, g.canton, g.region_no, g.business_year, g.accident_cover, g.tariff, g.low_deductible,
       g.high_deductible, lo.p AS premium_low, hi.p AS premium_high,
       (lo.p - hi.p)::DECIMAL(11,2) AS monthly_difference
FROM g
JOIN at_ded lo USING (insurer, canton, region_no, business_year, accident_cover, tariff)
JOIN at_ded hi USING (insurer, canton, region_no, business_year, accident_cover, tariff)
WHERE g.n >= 2 AND lo.deductible = g.low_deductible AND hi.deductible = g.high_deductible
"""

INSURER_MARKET_COVERAGE_SQL = r"""
WITH r AS (
    SELECT *, upper(""" + sql_strip("kanton") + r""") AS c FROM premiums WHERE praemie IS NOT NULL
)""" + NAMES_CTE + """
SELECT r.versicherer, r.gesch_jahr, any_value(n.insurer_name) AS insurer_name, count(*) AS n_rows,
       count(DISTINCT r.c) AS n_cantons, count(DISTINCT (r.c, r.region)) AS n_regions,
       count(DISTINCT r.tarif) AS n_tariffs
FROM r LEFT JOIN names n ON r.versicherer = n.nummer
GROUP BY r.versicherer, r.gesch_jahr
"""

PREMIUM_CONFLICTS_REPORT_SQL = """
SELECT versicherer, kanton, region, gesch_jahr, altersklasse, altersuntergruppe, unfalleinschluss,
       nullif(regexp_extract(franchise, '^(?:FRA-)?([0-9]+)$', 1), '')::INTEGER AS deductible, tarif,
       count(*) AS n_rows, count(DISTINCT praemie) AS n_distinct, min(praemie) AS min_premium,
       max(praemie) AS max_premium
FROM premiums WHERE praemie IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT praemie) >= 2
"""

TARIFF_TYPE_DISCOUNT_SQL = CURATED_CTE + """
, t AS (
    SELECT insurer, canton, region_no, business_year, age_class, age_subgroup, accident_cover, deductible,
           tariff_type, min(premium) AS p
    FROM curated GROUP BY ALL
)
SELECT a.canton, a.business_year, a.tariff_type, count(*) AS n_pairs,
       median(a.p::DOUBLE / b.p::DOUBLE) AS median_ratio
FROM t a JOIN t b
  ON a.insurer = b.insurer AND a.canton = b.canton AND a.region_no = b.region_no
 AND a.business_year = b.business_year AND a.age_class = b.age_class
 AND a.age_subgroup IS NOT DISTINCT FROM b.age_subgroup AND a.accident_cover = b.accident_cover
 AND a.deductible = b.deductible AND b.tariff_type = 'TAR-BASE' AND a.tariff_type <> 'TAR-BASE'
GROUP BY a.canton, a.business_year, a.tariff_type
"""

SIBLING_DISCOUNT_SQL = CURATED_CTE + """
, t AS (
    SELECT insurer, canton, region_no, business_year, accident_cover, deductible, tariff, age_subgroup,
           min(premium) AS p
    FROM curated WHERE age_class = 'AKL-KIN' AND age_subgroup IS NOT NULL GROUP BY ALL
), tiers AS (
    SELECT versicherer, gesch_jahr, subgroup,
           CASE WHEN n = 1 THEN '0' WHEN n = max(n) OVER (PARTITION BY versicherer, gesch_jahr) THEN '2+'
                ELSE '1' END AS siblings
    FROM (SELECT DISTINCT versicherer, gesch_jahr, altersuntergruppe AS subgroup,
                 substr(altersuntergruppe, 2)::HUGEINT AS n
          FROM premiums WHERE altersklasse = 'AKL-KIN' AND regexp_full_match(altersuntergruppe, 'K[0-9]+'))
), r AS (
    SELECT a.insurer, a.business_year, a.age_subgroup AS subgroup, a.p::DOUBLE / b.p::DOUBLE AS ratio
    FROM t a JOIN t b
      ON a.insurer = b.insurer AND a.canton = b.canton AND a.region_no = b.region_no
     AND a.business_year = b.business_year AND a.accident_cover = b.accident_cover
     AND a.deductible = b.deductible AND a.tariff = b.tariff AND b.age_subgroup = 'K1' AND a.age_subgroup <> 'K1'
)
SELECT r.insurer, r.business_year, r.subgroup, any_value(tiers.siblings) AS siblings, count(*) AS n_keys,
       median(ratio) AS median_ratio
FROM r LEFT JOIN tiers ON tiers.versicherer = r.insurer AND tiers.gesch_jahr = r.business_year
                      AND tiers.subgroup = r.subgroup
GROUP BY r.insurer, r.business_year, r.subgroup
"""

ADULT_BASE_2026 = """
    business_year = 2026 AND age_class = 'AKL-ERW' AND accident_cover = 'MIT-UNF' AND deductible = 300
    AND tariff_type = 'TAR-BASE'
"""

INSURER_PREMIUM_RANK_PER_CANTON_SQL = CURATED_CTE + """
, p AS (
    SELECT canton, region_no, insurer, min(premium) AS premium FROM curated WHERE """ + ADULT_BASE_2026 + """
    GROUP BY ALL
)
SELECT canton, region_no, insurer, premium,
       rank() OVER (PARTITION BY canton, region_no ORDER BY premium)::INTEGER AS rank,
       count(*) OVER (PARTITION BY canton, region_no) AS n_insurers
FROM p
"""

PREMIUM_ROLLUP_CANTON_REGION_SQL = CURATED_CTE + """
SELECT CASE grouping(canton, region_no) WHEN 0 THEN 'region' WHEN 1 THEN 'canton' ELSE 'all' END AS level,
       canton, region_no, count(*) AS n_rows, count(DISTINCT insurer) AS n_insurers, min(premium) AS min_premium,
       max(premium) AS max_premium, median(premium::DOUBLE) AS median_premium
FROM curated WHERE """ + ADULT_BASE_2026 + """
GROUP BY ROLLUP (canton, region_no)
"""

PROFILE_GRID_FEES_SQL = CURATED_CTE + """
, ded AS (
    SELECT 'AKL-KIN' AS age_class, unnest([0, 100, 200, 300, 400, 500, 600]) AS deductible
    UNION ALL SELECT 'AKL-JUG', unnest([300, 500, 1000, 1500, 2000, 2500])
    UNION ALL SELECT 'AKL-ERW', unnest([0, 100, 200, 300, 400, 500, 600, 1000, 1500, 2000, 2500])
), grid AS (
    SELECT c.code AS canton, y.business_year, d.age_class, d.deductible, a.accident_cover, t.tariff_type
    FROM cantons c, (SELECT DISTINCT business_year FROM curated) y, ded d,
         (SELECT unnest(['MIT-UNF', 'OHN-UNF']) AS accident_cover) a,
         (SELECT unnest(['TAR-BASE', 'TAR-DIV', 'TAR-HMO', 'TAR-HAM']) AS tariff_type) t
)
SELECT g.canton, g.business_year, g.age_class, g.deductible, g.accident_cover, g.tariff_type,
       count(c.premium) AS n_offers, count(DISTINCT c.insurer) AS n_insurers, min(c.premium) AS min_premium,
       max(c.premium) AS max_premium
FROM grid g LEFT JOIN curated c
  ON c.canton = g.canton AND c.business_year = g.business_year AND c.age_class = g.age_class
 AND c.deductible = g.deductible AND c.accident_cover = g.accident_cover AND c.tariff_type = g.tariff_type
GROUP BY ALL
"""

CANTON_MEDIAN_PREMIUM_SQL = """
SELECT kanton AS canton, gesch_jahr, count(*) AS n_rows, median(praemie::DOUBLE) AS median_premium
FROM premiums
WHERE kanton IN (SELECT code FROM cantons) AND altersklasse = 'AKL-ERW' AND unfalleinschluss = 'MIT-UNF'
  AND tariftyp = 'TAR-BASE' AND franchise IN ('FRA-300', '300') AND praemie IS NOT NULL
GROUP BY ALL
"""

# Over the curated premium table, registered as ``curated``.
FAMILY_PREMIUM_COMPARISON_SQL = """
WITH tiers AS (
    SELECT DISTINCT versicherer AS insurer, altersuntergruppe AS age_subgroup, TRY_CAST(substr(altersuntergruppe, 2) AS HUGEINT) AS n
    FROM premiums
    WHERE gesch_jahr = 2026 AND altersklasse = 'AKL-KIN' AND regexp_full_match(altersuntergruppe, 'K[0-9]+')
), ranked AS (
    SELECT *, CASE WHEN n = 1 THEN '0' WHEN n = max(n) OVER (PARTITION BY insurer) THEN '2+' ELSE '1' END AS siblings FROM tiers
), chosen AS (
    SELECT * FROM ranked r
    WHERE siblings = '2+' OR (siblings = '0' AND NOT EXISTS (SELECT 1 FROM ranked o WHERE o.insurer = r.insurer AND o.siblings = '2+'))
), offers AS (
    SELECT * FROM curated WHERE business_year = 2026 AND accident_cover = 'MIT-UNF' AND tariff_type = 'TAR-BASE'
), adults AS (
    SELECT canton, region_no, insurer, min(premium) AS adult_premium
    FROM offers WHERE age_class = 'AKL-ERW' AND deductible = 300 GROUP BY ALL
), children AS (
    SELECT canton, region_no, insurer, min(premium) AS child_premium
    FROM offers JOIN chosen USING (insurer, age_subgroup) WHERE age_class = 'AKL-KIN' AND deductible = 0 GROUP BY ALL
)
SELECT canton, region_no, insurer, adult_premium, child_premium, 2 * adult_premium + 3 * child_premium AS total,
       rank() OVER (PARTITION BY canton, region_no ORDER BY 2 * adult_premium + 3 * child_premium) AS rank
FROM adults JOIN children USING (canton, region_no, insurer)
"""
