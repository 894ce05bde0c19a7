"""Station positions, municipality positions, interpolation and the canton
pollution reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from luftgeld.operators import pollution as pol
from luftgeld.operators import readings as rd
from luftgeld.operators import spatial as sp
from luftgeld.functions.text import name_key, sql_strip
from luftgeld.plans.readings import CALENDAR_CTE
from luftgeld.plans.registers import municipality_premium_lookup
from luftgeld.session import materialize, run_dir
from luftgeld.sources import json_landings as js
from luftgeld.sources.files import write_csv, write_table
from luftgeld.sources.landed import read_landed

ENRICHED_STATION_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("altitude_m", T.IntegerType()),
        T.StructField("location_type", T.StringType()),
        T.StructField("remarks", T.StringType()),
        T.StructField("series_name", T.StringType()),
        T.StructField("east", T.DoubleType()),
        T.StructField("north", T.DoubleType()),
        T.StructField("in_range", T.BooleanType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

# Pollution is interpolated for one pollutant and year unless a job says
# otherwise.
DEFAULT_POLLUTANT = "PM2.5"
DEFAULT_YEAR = 2025


def enriched_stations(spark: SparkSession, folder: str) -> DataFrame:
    return sp.station_enrichment(read_landed(spark, folder, "stations"))


def station_enrichment_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Parse and convert station coordinates and write the enriched register
    twice: as Parquet (the typed table later jobs read) and as a CSV export
    with a header.  Returns the Parquet table as written.

    CSV cannot tell an empty text from a missing one, so the CSV export reads
    back empty remarks as null; the Parquet table keeps them apart.
    """
    target = out_dir or run_dir(spark, "station_enrichment")
    enriched = materialize(enriched_stations(spark, folder))
    write_table(enriched, f"{target}/stations_enriched")
    write_csv(enriched, f"{target}/stations_enriched_csv")
    return spark.read.schema(ENRICHED_STATION_SCHEMA).parquet(f"{target}/stations_enriched")


def geocoded(spark: SparkSession, folder: str) -> DataFrame:
    return js.municipality_geocoding(read_landed(spark, folder, "geocoder_responses"))


def municipality_geocoding(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the municipality coordinate table and return it as written."""
    target = out_dir or run_dir(spark, "municipality_geocoding")
    write_table(geocoded(spark, folder), f"{target}/municipality_positions")
    return spark.read.parquet(f"{target}/municipality_positions")


def station_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Converted station positions, materialised once: the register is small
    and every spatial job probes it many times."""
    stations = enriched_stations(spark, folder).where(F.col("lat").isNotNull())
    return materialize(stations.select("station", "series_name", "lat", "lon"))


def municipality_positions(spark: SparkSession, folder: str) -> DataFrame:
    """The geocoded municipalities that have a position, written once: answers of
    the place search are large, and a report needs the positions several times."""
    return materialize(geocoded(spark, folder).where("lat is not null and lon is not null").select("name", "lat", "lon"))


def nearest_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The four nearest monitoring stations of every geocoded municipality."""
    found = sp.nearest_stations(municipality_positions(spark, folder), station_positions(spark, folder))
    return found.select("name", "rank", "station", "distance")


def _yearly(spark: SparkSession, folder: str, pollutant: str | None, year: int | None) -> DataFrame:
    readings = read_landed(spark, folder, "readings")
    if pollutant is not None:
        readings = readings.where(F.col("pollutant") == pollutant)
    cal = rd.reading_calendar(readings)
    if year is not None:
        cal = cal.where(F.col("year") == year)
    return materialize(rd.yearly_station_median(cal))


def pollution_surface(
    spark: SparkSession,
    folder: str,
    pollutant: str | None = None,
    year: int | None = None,
    yearly: DataFrame | None = None,
    positions: DataFrame | None = None,
) -> DataFrame:
    """IDW value of every (pollutant, year) yearly median at every geocoded
    municipality: ``name, pollutant, year, value, n_used``.

    Restricting ``pollutant``/``year`` filters the readings before the
    median aggregation (the pollutant filter reaches the Parquet scan).
    ``yearly`` passes yearly medians and ``positions`` municipality positions
    that were already computed.  The result is written once, as reports read it
    several times.
    """
    if positions is None:
        positions = municipality_positions(spark, folder)
    if yearly is None:
        yearly = _yearly(spark, folder, pollutant, year)
    values = yearly.select(F.col("station").alias("series_name"), "pollutant", "year", F.col("median_value").alias("value"))
    pairs = yearly.select("pollutant", "year").distinct()
    near = sp.nearest_stations(positions, station_positions(spark, folder)).select("name", "rank", "series_name", "distance")
    return materialize(sp.idw_from_neighbours(materialize(near), positions, values, pairs))


def municipality_pollution_idw(spark: SparkSession, folder: str) -> DataFrame:
    """Every yearly pollutant median interpolated to every geocoded municipality."""
    return pollution_surface(spark, folder)


def _members(spark: SparkSession, folder: str, years: DataFrame) -> DataFrame:
    members = pol.canton_members(
        read_landed(spark, folder, "cantons"),
        read_landed(spark, folder, "premiums"),
        read_landed(spark, folder, "fee_regions"),
        read_landed(spark, folder, "communes"),
        years,
    )
    return materialize(members)


def _one_year(spark: SparkSession, year: int) -> DataFrame:
    return spark.range(1).select(F.lit(year).alias("year"))


def canton_pollution_fee_report(
    spark: SparkSession, folder: str, pollutant: str = DEFAULT_POLLUTANT, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Canton median pollution beside the canton median adult base premium."""
    surface = pollution_surface(spark, folder, pollutant, year)
    members = _members(spark, folder, _one_year(spark, year))
    pollution = pol.canton_pollution(members, surface)
    premiums = pol.canton_premium_median(read_landed(spark, folder, "premiums"), read_landed(spark, folder, "cantons"))
    return pol.canton_pollution_fee_report(read_landed(spark, folder, "cantons"), pollution, premiums, pollutant, year)


def _all_canton_pollution(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    yearly = _yearly(spark, folder, None, None)
    surface = pollution_surface(spark, folder, yearly=yearly)
    pairs = yearly.select("pollutant", "year").distinct()
    members = _members(spark, folder, pairs.select("year").distinct())
    return pol.canton_pollution(members, surface), pairs


def pollution_heatmap_table(spark: SparkSession, folder: str) -> DataFrame:
    """Canton pollution medians, one row per pollutant and year, one column
    per canton code (codes read from the fixed 26-row canton table)."""
    pollution, pairs = _all_canton_pollution(spark, folder)
    codes = [r["code"] for r in read_landed(spark, folder, "cantons").select("code").collect()]
    return pol.pollution_heatmap_table(pollution, pairs, codes)


def pollution_fee_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of canton pollution with canton median premiums, for every
    pollutant and year that has pollution medians and any premiums."""
    pollution, pairs = _all_canton_pollution(spark, folder)
    release = read_landed(spark, folder, "premiums")
    years = release.select(F.col("gesch_jahr").alias("year")).distinct()
    premiums = pol.canton_premium_median(release, read_landed(spark, folder, "cantons"))
    return pol.pollution_fee_correlation(pairs.join(years, "year", "left_semi"), pollution, premiums)


def idw_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """The error of interpolated yearly medians at the stations themselves, by
    pollutant, number of neighbours and power."""
    yearly = _yearly(spark, folder, None, None)
    values = yearly.select(F.col("station").alias("series_name"), "pollutant", "year", F.col("median_value").alias("value"))
    return sp.idw_cross_validation(station_positions(spark, folder), values)


def station_series_map(spark: SparkSession, folder: str) -> DataFrame:
    """Register stations with the reading series that mean them."""
    return sp.station_series_map(read_landed(spark, folder, "stations"), read_landed(spark, folder, "readings"))


def premium_pollution_regression(
    spark: SparkSession, folder: str, pollutant: str = DEFAULT_POLLUTANT, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Least-squares fit of canton median premium against pollution."""
    report = canton_pollution_fee_report(spark, folder, pollutant, year)
    return pol.premium_pollution_regression(report, pollutant, year)


def top_polluted_municipalities(
    spark: SparkSession, folder: str, pollutant: str = DEFAULT_POLLUTANT, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Ten most polluted municipalities per canton."""
    surface = pollution_surface(spark, folder, pollutant, year)
    members = _members(spark, folder, _one_year(spark, year))
    return pol.top_polluted_municipalities(members, surface.select("name", "year", "value"))


def canton_pollution_rollup(
    spark: SparkSession, folder: str, pollutant: str = DEFAULT_POLLUTANT, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Municipality pollution by premium region, canton and overall."""
    surface = pollution_surface(spark, folder, pollutant, year).select("name", "value")
    return pol.canton_pollution_rollup(read_landed(spark, folder, "fee_regions"), surface)


def municipality_pollution_premium(
    spark: SparkSession, folder: str, pollutant: str = DEFAULT_POLLUTANT, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Current municipalities with interpolated pollution and cheapest premium."""
    lookup = municipality_premium_lookup(spark, folder).withColumn("name_key", name_key("name"))
    surface = pollution_surface(spark, folder, pollutant, year).select(
        F.col("name").alias("name_key"), F.col("value").alias("air_pollution")
    )
    return lookup.join(surface, "name_key", "left").select(
        "hist_code", "name", "kanton", "region_code", "min_premium", "cheapest_insurer", "air_pollution"
    )


def station_register_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stations with unusable coordinates or without a reading series."""
    stations = enriched_stations(spark, folder)
    counts = (
        read_landed(spark, folder, "readings")
        .groupBy(F.col("station").alias("series_name"))
        .agg(F.count("*").alias("n_readings"))
    )
    j = stations.join(counts, "series_name", "left")
    status = F.when(F.col("east").isNull(), "unparsed").when(~F.col("in_range"), "out_of_range").otherwise("ok")
    return j.select(
        "station",
        status.alias("coord_status"),
        F.col("n_readings").isNotNull().alias("has_series"),
        F.coalesce("n_readings", F.lit(0).cast("bigint")).alias("n_readings"),
    )


def station_kmeans_profiles(spark: SparkSession, folder: str, k: int = 3, seed: int = 7) -> DataFrame:
    """Cluster stations by their standardised multi-pollutant profile.

    A station's profile is the mean over years of its yearly median per
    pollutant; missing pollutants are filled with the pollutant mean after
    standardisation (zero).  Clustering is Spark ML's distributed k-means.
    """
    from luftgeld.operators.clustering import station_profile_clusters

    yearly = _yearly(spark, folder, None, None)
    return station_profile_clusters(yearly, enriched_stations(spark, folder), k=k, seed=seed)


def station_year_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched station register with one column of yearly medians per
    pollutant and year of the 2000-2025 span (``PM2.5_2011``, ...).

    Medians are computed once and kept; the pollutant list comes from that
    small table, the years from the span.
    """
    yearly = _yearly(spark, folder, None, None)
    pollutants = sorted(r["pollutant"] for r in yearly.select("pollutant").distinct().collect())
    years = list(range(int(rd.SPAN_START[:4]), int(rd.SPAN_END[:4]) + 1))
    return rd.station_median_matrix(enriched_stations(spark, folder), yearly, pollutants, years)


# Reference SQL (DuckDB dialect, landed tables as views under their own
# names).  The canton statements also read a view ``surface`` (name,
# pollutant, year, value): the interpolated municipality values, which are
# checked on their own against a brute-force computation; the statements
# state what the canton reports make of them.  The matrix statement gives
# its non-null cells in long form (station, cell, value).


def _sql_key(expr: str) -> str:
    return f"lower({sql_strip(expr)})"


CANTON_POLLUTION_CTE = f"""
multi AS (SELECT kanton FROM premiums GROUP BY kanton HAVING count(DISTINCT region) > 1),
years AS (SELECT DISTINCT year FROM surface),
members AS (
    SELECT DISTINCT f.kanton AS canton, y.year, {_sql_key("f.gemeinde")} AS name
    FROM fee_regions f, years y
    WHERE f.gemeinde IS NOT NULL AND f.kanton IN (SELECT kanton FROM multi) AND f.kanton IN (SELECT code FROM cantons)
    UNION
    SELECT DISTINCT m.canton, y.year, {_sql_key("m.name")}
    FROM communes m, years y
    WHERE m.canton IN (SELECT code FROM cantons) AND m.canton NOT IN (SELECT kanton FROM multi)
      AND m.valid_from <= make_date(y.year + 1, 1, 1)
      AND (m.valid_to IS NULL OR m.valid_to >= make_date(y.year + 1, 1, 1))
),
canton_pollution AS (
    SELECT m.canton, s.pollutant, s.year, median(s.value) AS air_pollution
    FROM members m JOIN surface s ON s.name = m.name AND s.year = m.year
    GROUP BY ALL
)
"""

CANTON_POLLUTION_FEE_REPORT_SQL = "WITH " + CANTON_POLLUTION_CTE + """
, prem AS (
    SELECT kanton AS canton, median(praemie::DOUBLE) AS premium_median FROM premiums
    WHERE kanton IN (SELECT code FROM cantons) AND altersklasse = 'AKL-ERW' AND unfalleinschluss = 'MIT-UNF'
      AND tariftyp = 'TAR-BASE' AND franchise IN ('FRA-300', '300') AND gesch_jahr = 2025
    GROUP BY 1 HAVING median(praemie) IS NOT NULL
)
SELECT p.canton, c.name AS canton_name, cp.air_pollution, p.premium_median
FROM prem p JOIN cantons c ON c.code = p.canton
LEFT JOIN canton_pollution cp ON cp.canton = p.canton AND cp.pollutant = 'PM2.5' AND cp.year = 2025
"""

TOP_POLLUTED_MUNICIPALITIES_SQL = "WITH " + CANTON_POLLUTION_CTE + """
, ranked AS (
    SELECT m.canton, s.value, m.name,
           row_number() OVER (PARTITION BY m.canton ORDER BY s.value DESC, m.name) AS rank
    FROM members m JOIN surface s ON s.name = m.name AND s.year = m.year
    WHERE s.pollutant = 'PM2.5' AND s.year = 2025 AND s.value IS NOT NULL
)
SELECT canton, rank::INTEGER AS rank, name, value FROM ranked WHERE rank <= 10
"""

CANTON_POLLUTION_ROLLUP_SQL = f"""
WITH members AS (
    SELECT DISTINCT kanton, region, {_sql_key("gemeinde")} AS name FROM fee_regions
    WHERE gemeinde IS NOT NULL AND region IS NOT NULL
), v AS (
    SELECT m.*, s.value FROM members m
    LEFT JOIN surface s ON s.name = m.name AND s.pollutant = 'PM2.5' AND s.year = 2025
)
SELECT CASE grouping(kanton, region) WHEN 0 THEN 'region' WHEN 1 THEN 'canton' ELSE 'all' END AS level,
       kanton, region, count(*) AS n_members, median(value) AS median_value
FROM v GROUP BY ROLLUP (kanton, region)
"""


STATION_YEAR_MATRIX_CELLS_SQL = CALENDAR_CTE + """
, yearly AS (
    SELECT station, pollutant, year, median(value) AS median_value FROM calendar GROUP BY ALL
)
SELECT s.station, y.pollutant || '_' || CAST(y.year AS VARCHAR) AS cell, y.median_value AS value
FROM stations s JOIN yearly y ON y.station = s.series_name
WHERE y.median_value IS NOT NULL
"""
