"""Landed API answers stored as JSON text: place search, air pollution and
the station asset catalogue.

Bodies are parsed with declared schemas (``from_json``) or, where a field's
JSON type matters, as VARIANT; both run in the JVM per row, so a large
landing is parsed in parallel across its Parquet splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from luftgeld.functions.text import name_key

GEOCODER_BODY = (
    "results array<struct<id bigint, weight bigint, attrs struct<origin string, featureId string, "
    "label string, lat string, lon string, detail string>>>"
)

AIR_QUALITY_BODY = (
    "coord struct<lon double, lat double>, list array<struct<main struct<aqi int>, "
    "components struct<co double, no double, no2 double, o3 double, so2 double, pm2_5 double, "
    "pm10 double, nh3 double>, dt bigint>>, cod string, message string"
)

COMPONENTS = ["co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"]


def geocoder_answers(geocoder_responses: DataFrame) -> DataFrame:
    """One row per response: name key, usability and the first hit that
    carries a feature id (``hit`` is null when there is none)."""
    parsed = F.from_json("body", GEOCODER_BODY)
    results = parsed["results"]
    usable = (F.col("http_status") == 200) & results.isNotNull()
    hit = F.get(F.filter(results, lambda r: r["attrs"]["featureId"].isNotNull()), 0)
    return geocoder_responses.select(
        "request_id",
        name_key("search_text").alias("name"),
        "fetched_at",
        F.coalesce(usable, F.lit(False)).alias("usable"),
        hit["attrs"].alias("hit"),
    )


def municipality_geocoding(geocoder_responses: DataFrame) -> DataFrame:
    """One WGS84 position per searched name.

    The latest usable response per name counts (ties: larger request id);
    its first result with a feature id gives the position, whether sent as
    numbers or as text.  Names without a
    usable response keep a row with nulls.
    """
    answers = geocoder_answers(geocoder_responses)
    chosen = F.when(F.col("usable"), F.struct("request_id", "hit"))
    order = F.when(F.col("usable"), F.struct("fetched_at", "request_id"))
    best = answers.groupBy("name").agg(F.max_by(chosen, order).alias("b"))
    return best.select(
        "name",
        F.col("b.request_id").alias("request_id"),
        F.col("b.hit.featureId").alias("feature_id"),
        F.col("b.hit.lat").try_cast("double").alias("lat"),
        F.col("b.hit.lon").try_cast("double").alias("lon"),
    )


def air_quality_landing(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flatten air-pollution answers into one row per measurement.

    Returns ``(measurements, quarantine)``; quarantine holds every response
    that is not usable (status other than 200, no body, or no ``list``).
    """
    parsed = responses.withColumn("p", F.from_json("body", AIR_QUALITY_BODY))
    reason = (
        F.when(F.col("http_status") != 200, F.concat(F.lit("http_status_"), F.col("http_status").cast("string")))
        .when(F.col("body").isNull(), "no_body")
        .when(F.col("p").isNull() | F.col("p.list").isNull(), "no_measurement_list")
    )
    parsed = parsed.withColumn("reason", reason)
    quarantine = parsed.where(F.col("reason").isNotNull()).select(
        "response_id", "lat", "lon", "fetched_at", "http_status", "reason"
    )
    usable = parsed.where(F.col("reason").isNull())
    items = usable.select(
        "response_id",
        "lat",
        "lon",
        "fetched_at",
        F.col("p.coord").alias("coord"),
        F.posexplode("p.list").alias("item_no", "item"),
    )
    measurements = items.select(
        "response_id",
        F.col("item_no").cast("int").alias("item_no"),
        "lat",
        "lon",
        F.col("coord.lat").alias("coord_lat"),
        F.col("coord.lon").alias("coord_lon"),
        F.col("item.main.aqi").alias("aqi"),
        *[F.col(f"item.components.{c}").alias(c) for c in COMPONENTS],
        F.timestamp_seconds(F.col("item.dt")).alias("measured_at"),
        "fetched_at",
    )
    return measurements, quarantine


def latest_catalog_features(asset_catalog: DataFrame) -> DataFrame:
    """Per feature id the latest fetched body (ties: the larger body text)."""
    return asset_catalog.groupBy("feature_id").agg(
        F.max_by("body", F.struct("fetched_at", "body")).alias("body")
    )


def catalog_assets(asset_catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Explode the latest catalogue features into one row per asset.

    ``station_id`` is ``properties.station`` when that is a non-empty JSON
    string, else the feature's ``id``; the target file name is
    ``<station_id>_<asset>.csv``.  Returns ``(assets, unparsable)``.
    """
    latest = latest_catalog_features(asset_catalog).withColumn("v", F.try_parse_json("body"))
    unparsable = latest.where(F.col("v").isNull()).select("feature_id", F.lit("unparsable_body").alias("reason"))
    station = F.try_variant_get("v", "$.properties.station", "string")
    station_is_text = F.schema_of_variant(F.variant_get("v", "$.properties.station", "variant")) == "STRING"
    station_id = F.when(station_is_text & (station != ""), station).otherwise(
        F.try_variant_get("v", "$.id", "string")
    )
    assets = F.try_variant_get("v", "$.assets", "map<string, struct<href string, type string>>")
    rows = latest.where(F.col("v").isNotNull()).select(
        "feature_id", station_id.alias("station_id"), F.explode(assets).alias("asset_name", "asset")
    )
    out = rows.select(
        "feature_id",
        "asset_name",
        F.col("asset.href").alias("href"),
        F.concat("station_id", F.lit("_"), "asset_name", F.lit(".csv")).alias("file_name"),
    )
    return out, unparsable
