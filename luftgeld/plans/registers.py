"""Jobs over the municipality register and the premium-region sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luftgeld.functions.text import sql_strip
from luftgeld.operators import premiums as prem
from luftgeld.operators import registers as ops
from luftgeld.operators import temporal
from luftgeld.sources.json_landings import municipality_geocoding as geocode
from luftgeld.sources.landed import read_landed


def commune_register_asof(spark: SparkSession, folder: str, d: str = ops.DEFAULT_REGISTER_DATE) -> DataFrame:
    """Municipality register as it stood on ``d``."""
    return ops.commune_register_asof(read_landed(spark, folder, "communes"), d)


def municipalities_per_canton(
    spark: SparkSession, folder: str, canton: str = "WS", d: str = ops.DEFAULT_REGISTER_DATE
) -> DataFrame:
    """Register names of one canton (code or name) on ``d``."""
    return ops.municipalities_per_canton(
        read_landed(spark, folder, "communes"), read_landed(spark, folder, "cantons"), canton, d
    )


def municipalities_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted municipality names per canton and premium region."""
    return ops.municipalities_per_region(read_landed(spark, folder, "fee_regions"))


def municipality_region_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Canton and premium region of every current register municipality."""
    return ops.municipality_region_lookup(
        read_landed(spark, folder, "communes"), read_landed(spark, folder, "fee_regions")
    )


def municipality_premium_lookup(spark: SparkSession, folder: str, business_year: int = 2026) -> DataFrame:
    """Current municipalities with their cheapest adult base premium."""
    lookup = municipality_region_lookup(spark, folder).withColumn("region_code", prem.region_code("region"))
    premiums = read_landed(spark, folder, "premiums")
    offers = premiums.where(
        (F.col("altersklasse") == "AKL-ERW")
        & (F.col("unfalleinschluss") == "MIT-UNF")
        & (F.col("tariftyp") == "TAR-BASE")
        & prem.franchise_matches("franchise", 300)
        & (F.col("gesch_jahr") == business_year)
        & F.col("praemie").isNotNull()
    )
    cheapest = offers.groupBy("kanton", F.col("region").alias("region_code")).agg(
        F.min(F.struct("praemie", "versicherer")).alias("c")
    )
    return lookup.join(cheapest, ["kanton", "region_code"], "left").select(
        "hist_code",
        "name",
        "kanton",
        "region_code",
        F.col("c.praemie").alias("min_premium"),
        F.col("c.versicherer").alias("cheapest_insurer"),
    )


def commune_changes_between(spark: SparkSession, folder: str, d1: str = "2015-01-01", d2: str = "2026-01-01") -> DataFrame:
    """Municipalities added, removed, moved or renamed between two dates."""
    return ops.commune_changes_between(read_landed(spark, folder, "communes"), d1, d2)


def region_map_register_check(spark: SparkSession, folder: str) -> DataFrame:
    """Premium-region sheet rows checked against the current register."""
    return ops.region_map_register_check(
        read_landed(spark, folder, "fee_regions"), read_landed(spark, folder, "communes")
    )


def canton_municipality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Municipality counts per canton in register, sheet and geocoded set."""
    return ops.canton_municipality_counts(
        read_landed(spark, folder, "cantons"),
        read_landed(spark, folder, "communes"),
        read_landed(spark, folder, "fee_regions"),
        geocode(read_landed(spark, folder, "geocoder_responses")),
    )


def geocode_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Municipality names without a usable position, with the reason."""
    return ops.geocode_failures(
        read_landed(spark, folder, "fee_regions"),
        read_landed(spark, folder, "communes"),
        geocode(read_landed(spark, folder, "geocoder_responses")),
    )


def place_search_register_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The register versions that were valid when each place search was answered."""
    return temporal.place_search_register_versions(
        read_landed(spark, folder, "geocoder_responses"), read_landed(spark, folder, "communes")
    )


# Reference SQL (DuckDB dialect, tables as views under their own names)
# stating each result independently of the Spark plan; tests compare both.

REGISTER_2026 = "valid_from <= DATE '2026-01-01' AND (valid_to IS NULL OR valid_to >= DATE '2026-01-01')"


def _key(expr: str) -> str:
    return f"lower({sql_strip(expr)})"


COMMUNE_REGISTER_ASOF_SQL = f"SELECT hist_code, bfs_nr, name, canton FROM communes WHERE {REGISTER_2026}"

MUNICIPALITIES_PER_CANTON_SQL = f"""
SELECT hist_code, name FROM communes
WHERE {REGISTER_2026} AND canton IN (SELECT code FROM cantons WHERE code = 'WS' OR name = 'WS')
"""

MUNICIPALITIES_PER_REGION_SQL = """
SELECT kanton, region, list_sort(list(DISTINCT gemeinde) FILTER (WHERE gemeinde IS NOT NULL)) AS municipalities
FROM fee_regions WHERE region IS NOT NULL GROUP BY kanton, region
"""

FIRST_REGION_CTE = f"""
WITH first_region AS (
    SELECT k, w.kanton, w.region FROM (
        SELECT {_key("gemeinde")} AS k, arg_min({{'kanton': kanton, 'region': region}}, sheet_row) AS w
        FROM fee_regions WHERE gemeinde IS NOT NULL GROUP BY 1
    )
), reg AS (
    SELECT hist_code, name, {_key("name")} AS k FROM communes WHERE {REGISTER_2026}
), lookup AS (
    SELECT reg.hist_code, reg.name, f.kanton, f.region::VARCHAR AS region
    FROM reg LEFT JOIN first_region f USING (k)
)
"""

MUNICIPALITY_REGION_LOOKUP_SQL = FIRST_REGION_CTE + "SELECT * FROM lookup"

MUNICIPALITY_PREMIUM_LOOKUP_SQL = FIRST_REGION_CTE + """
, offers AS (
    SELECT kanton, region, min(praemie) AS min_premium, arg_min(versicherer, (praemie, versicherer)) AS cheapest
    FROM premiums
    WHERE altersklasse = 'AKL-ERW' AND unfalleinschluss = 'MIT-UNF' AND tariftyp = 'TAR-BASE'
      AND franchise IN ('FRA-300', '300') AND gesch_jahr = 2026 AND praemie IS NOT NULL
    GROUP BY kanton, region
)
SELECT l.hist_code, l.name, l.kanton, 'PR-REG CH' || l.region AS region_code, o.min_premium,
       o.cheapest AS cheapest_insurer
FROM lookup l LEFT JOIN offers o ON o.kanton = l.kanton AND o.region = 'PR-REG CH' || l.region
"""

COMMUNE_CHANGES_BETWEEN_SQL = """
WITH a AS (
    SELECT bfs_nr, arg_min(name, hist_code) AS name, arg_min(canton, hist_code) AS canton FROM communes
    WHERE valid_from <= DATE '2015-01-01' AND (valid_to IS NULL OR valid_to >= DATE '2015-01-01') GROUP BY bfs_nr
), b AS (
    SELECT bfs_nr, arg_min(name, hist_code) AS name, arg_min(canton, hist_code) AS canton FROM communes
    WHERE valid_from <= DATE '2026-01-01' AND (valid_to IS NULL OR valid_to >= DATE '2026-01-01') GROUP BY bfs_nr
), j AS (
    SELECT coalesce(a.bfs_nr, b.bfs_nr) AS bfs_nr,
           CASE WHEN a.bfs_nr IS NULL THEN 'added' WHEN b.bfs_nr IS NULL THEN 'removed'
                WHEN a.canton IS DISTINCT FROM b.canton THEN 'moved'
                WHEN a.name IS DISTINCT FROM b.name THEN 'renamed' END AS change,
           a.name AS name_before, b.name AS name_after, a.canton AS canton_before, b.canton AS canton_after
    FROM a FULL OUTER JOIN b ON a.bfs_nr = b.bfs_nr
)
SELECT * FROM j WHERE change IS NOT NULL
"""

REGION_MAP_REGISTER_CHECK_SQL = f"""
WITH reg AS (
    SELECT bfs_nr, arg_min(name, hist_code) AS name, arg_min(canton, hist_code) AS canton
    FROM communes WHERE {REGISTER_2026} GROUP BY bfs_nr
)
SELECT f.sheet_row, f.bfs_nr,
       CASE WHEN r.bfs_nr IS NULL THEN 'missing_in_register'
            WHEN r.canton IS DISTINCT FROM f.kanton THEN 'canton_differs'
            WHEN f.gemeinde IS NULL OR {_key("f.gemeinde")} IS DISTINCT FROM {_key("r.name")} THEN 'name_differs'
            ELSE 'ok' END AS status,
       r.name AS register_name
FROM fee_regions f LEFT JOIN reg r ON r.bfs_nr = f.bfs_nr
"""

GEOCODED_CTE = f"""
WITH answers AS (
    SELECT request_id, {_key("search_text")} AS name, fetched_at,
           coalesce(http_status = 200 AND json_valid(body) AND json_type(body, '$.results') = 'ARRAY', false)
               AS usable,
           body
    FROM geocoder_responses
), hits AS (
    SELECT *, CASE WHEN usable THEN list_filter(
                 from_json(body, '{{"results": [{{"attrs": {{"featureId": "VARCHAR", "lat": "DOUBLE",
                                   "lon": "DOUBLE"}}}}]}}').results,
                 lambda r: r.attrs.featureId IS NOT NULL)[1].attrs END AS hit
    FROM answers
), geocoded AS (
    SELECT name,
           arg_max(request_id, (fetched_at, request_id)) FILTER (WHERE usable) AS request_id,
           arg_max(hit, (fetched_at, request_id)) FILTER (WHERE usable) AS hit
    FROM hits GROUP BY name
), positions AS (
    SELECT name, request_id, hit.featureId AS feature_id, hit.lat AS lat, hit.lon AS lon FROM geocoded
)
"""

MUNICIPALITY_GEOCODING_SQL = GEOCODED_CTE + "SELECT * FROM positions"

CANTON_MUNICIPALITY_COUNTS_SQL = GEOCODED_CTE + f"""
, names AS (SELECT DISTINCT kanton, {_key("gemeinde")} AS name FROM fee_regions WHERE gemeinde IS NOT NULL)
SELECT c.code AS canton,
       (SELECT count(*) FROM communes m WHERE m.canton = c.code AND {REGISTER_2026}) AS n_register,
       (SELECT count(*) FROM names n WHERE n.kanton = c.code) AS n_region_map,
       (SELECT count(*) FROM names n WHERE n.kanton = c.code
          AND n.name IN (SELECT name FROM positions WHERE lat IS NOT NULL)) AS n_geocoded,
       (SELECT count(DISTINCT region) FROM fee_regions f WHERE f.kanton = c.code) AS n_regions
FROM cantons c
"""

GEOCODE_FAILURES_SQL = GEOCODED_CTE + f"""
, names AS (
    SELECT {_key("gemeinde")} AS name FROM fee_regions WHERE gemeinde IS NOT NULL
    UNION SELECT {_key("name")} FROM communes WHERE {REGISTER_2026}
)
SELECT n.name,
       CASE WHEN p.name IS NULL THEN 'not_searched' WHEN p.request_id IS NULL THEN 'no_usable_response'
            ELSE 'no_feature' END AS reason
FROM names n LEFT JOIN positions p USING (name)
WHERE p.lat IS NULL
"""

PLACE_SEARCH_REGISTER_VERSIONS_SQL = f"""
SELECT g.request_id, c.hist_code, c.bfs_nr, c.canton
FROM geocoder_responses g LEFT JOIN communes c
  ON lower({sql_strip('g.search_text')}) = lower({sql_strip('c.name')})
 AND g.fetched_at::DATE >= c.valid_from AND (c.valid_to IS NULL OR g.fetched_at::DATE <= c.valid_to)
"""
