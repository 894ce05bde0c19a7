"""Current air-quality measurements per requested location and municipality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from luftgeld.functions.dates import utc_date


def air_quality_latest_per_location(measurements: DataFrame) -> DataFrame:
    """Latest measurement per requested (lat, lon).

    Ties on ``measured_at`` go to the later fetch, then the larger response
    id, then the smaller item number.  ``max_by`` is partially aggregated, so
    a location that is asked far more often than others costs one small
    buffer per task, not a hot partition of raw rows.
    """
    order = F.struct("measured_at", "fetched_at", "response_id", (-F.col("item_no")).alias("neg_item"))
    winner = F.struct("measured_at", "aqi", "pm2_5", "pm10", "no2", "o3", "response_id")
    agg = measurements.groupBy("lat", "lon").agg(
        F.max_by(winner, order).alias("w"),
        F.count_distinct("response_id").alias("n_responses"),
    )
    return agg.select(
        "lat",
        "lon",
        "w.measured_at",
        "w.aqi",
        "w.pm2_5",
        "w.pm10",
        "w.no2",
        "w.o3",
        "w.response_id",
        "n_responses",
    )


def municipality_current_air_quality(geocoded: DataFrame, latest: DataFrame) -> DataFrame:
    """Attach the latest measurement whose location equals the municipality's
    position rounded to 4 decimals."""
    targets = geocoded.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "name", F.round("lat", 4).alias("lat"), F.round("lon", 4).alias("lon")
    )
    return targets.join(latest, ["lat", "lon"], "left").select("name", "aqi", "pm2_5", "pm10", "measured_at")


def air_quality_api_vs_idw(current: DataFrame, idw: DataFrame) -> DataFrame:
    """API fine dust beside the interpolated yearly median per municipality.

    ``idw``: ``name, value`` for PM2.5 and the chosen year.
    """
    api = current.where(F.col("pm2_5").isNotNull()).select("name", F.col("pm2_5").alias("api_pm2_5"))
    est = idw.where(F.col("value").isNotNull()).select("name", F.col("value").alias("idw_pm2_5"))
    return api.join(est, "name").select(
        "name", "api_pm2_5", "idw_pm2_5", (F.col("api_pm2_5") - F.col("idw_pm2_5")).alias("difference")
    )


def aqi_daily_partials(measurements: DataFrame) -> DataFrame:
    """Mergeable per-(location, UTC day) partial sums of measurements."""
    return measurements.groupBy("lat", "lon", utc_date("measured_at").alias("day")).agg(
        F.count("*").alias("n_items"),
        F.max("aqi").alias("max_aqi"),
        F.sum("pm2_5").alias("sum_pm2_5"),
        F.count("pm2_5").alias("n_pm2_5"),
        F.sum("no2").alias("sum_no2"),
        F.count("no2").alias("n_no2"),
    )


def aqi_daily_summary(partials: DataFrame) -> DataFrame:
    """Combine partial sums into the daily summary per location."""
    agg = partials.groupBy("lat", "lon", "day").agg(
        F.sum("n_items").alias("n_items"),
        F.max("max_aqi").alias("max_aqi"),
        F.sum("sum_pm2_5").alias("sum_pm2_5"),
        F.sum("n_pm2_5").alias("n_pm2_5"),
        F.sum("sum_no2").alias("sum_no2"),
        F.sum("n_no2").alias("n_no2"),
    )
    return agg.select(
        "lat",
        "lon",
        "day",
        "n_items",
        "max_aqi",
        F.try_divide(F.col("sum_pm2_5"), F.col("n_pm2_5")).alias("mean_pm2_5"),
        F.try_divide(F.col("sum_no2"), F.col("n_no2")).alias("mean_no2"),
    )
