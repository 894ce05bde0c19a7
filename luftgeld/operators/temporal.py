"""Joins in time: rows with the intervals that hold them, and days with the last
reading that was there by then.  Both cut time into buckets, so that they are
joins and windows on (key, bucket) and no task holds a key's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from luftgeld.functions.text import name_key

BUCKET_DAYS = 365


def _bucket(day: Column | str, days: int) -> Column:
    return F.floor(F.unix_date(day) / days)


def interval_join(points: DataFrame, intervals: DataFrame, key: str, at: str, start: str, end: str, bucket_days: int = BUCKET_DAYS) -> DataFrame:
    """Every row of ``points`` with every row of ``intervals`` that has the same
    ``key`` and is valid on the day ``at``; without one, nulls stand beside it.

    Both border days belong to an interval, and a null ``end`` leaves it open.
    An interval is cut into buckets only as far as the days of ``points`` reach,
    so that an open or very long one takes few rows.  An interval without a
    ``start`` and one that ends before it starts hold no day."""
    span = points.agg(F.min(at).alias("_first"), F.max(at).alias("_last"))
    reached = intervals.crossJoin(F.broadcast(span)).withColumns(
        {"_from": F.greatest(start, "_first"), "_to": F.least(end, "_last")}
    )
    reached = reached.where(F.col(start).isNotNull() & (F.col("_from") <= F.col("_to")))
    buckets = F.explode(F.sequence(_bucket("_from", bucket_days), _bucket("_to", bucket_days)))
    cut = reached.withColumn("_bucket", buckets).drop("_first", "_last").alias("cut")
    asked = points.withColumn("_bucket", _bucket(at, bucket_days)).alias("asked")
    same = (F.col(f"asked.{key}") == F.col(f"cut.{key}")) & (F.col("asked._bucket") == F.col("cut._bucket"))
    valid = F.col(f"asked.{at}").between(F.col("cut._from"), F.col("cut._to"))
    others = [F.col(f"cut.{c}") for c in intervals.columns if c != key]
    return asked.join(cut, same & valid, "left").select(*[F.col(f"asked.{c}") for c in points.columns], *others)


def last_by_day(asked: DataFrame, daily: DataFrame, key: str, bucket_days: int = BUCKET_DAYS) -> DataFrame:
    """For each distinct (``key``, day) of ``asked`` the last row of ``daily``
    (``key``, day, value) on or before that day: (``key``, day, last_day, value),
    with nulls if there is none.

    ``daily`` has one row per key and day.  The last row of each bucket is carried
    to the later ones; within a bucket, both sides are merged in the order of
    days.  So a task sorts at most a bucket's days at a time."""
    bucket = _bucket("day", bucket_days).alias("bucket")
    have = daily.select(key, "day", bucket, F.struct("day", "value").alias("held"))
    want = asked.select(key, "day").where(F.col(key).isNotNull() & F.col("day").isNotNull()).distinct().select(key, "day", bucket)

    ends = have.groupBy(key, "bucket").agg(F.max("held").alias("held"))
    steps = ends.unionByName(want.select(key, "bucket").distinct(), allowMissingColumns=True).groupBy(key, "bucket").agg(F.max("held").alias("held"))
    before = Window.partitionBy(key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = steps.select(key, "bucket", F.last("held", ignorenulls=True).over(before).alias("held")).where("held is not null")

    rank = lambda n: F.lit(n).alias("turn")  # carried rows first, a day's reading before its question
    events = (
        carried.select(key, "bucket", F.col("held.day").alias("day"), "held", rank(0))
        .unionByName(have.select(key, "bucket", "day", "held", rank(1)))
        .unionByName(want.select(key, "bucket", "day", rank(2)), allowMissingColumns=True)
    )
    so_far = Window.partitionBy(key, "bucket").orderBy("day", "turn").rowsBetween(Window.unboundedPreceding, 0)
    merged = events.withColumn("last", F.last("held", ignorenulls=True).over(so_far)).where("turn = 2")
    return merged.select(key, "day", F.col("last.day").alias("last_day"), F.col("last.value").alias("value"))


def place_search_register_versions(searches: DataFrame, communes: DataFrame) -> DataFrame:
    """The register versions of the municipality that each place search named, as
    valid on the day of its answer."""
    asked = searches.select("request_id", name_key("search_text").alias("name"), F.to_date("fetched_at").alias("day"))
    versions = communes.withColumn("name", name_key("name"))
    valid = interval_join(asked, versions, "name", "day", "valid_from", "valid_to")
    return valid.select("request_id", "hist_code", "bfs_nr", "canton")


def measurement_last_station_reading(measurements: DataFrame, nearest: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each air-quality measurement with the last reading that its station had by
    that day, however old.

    ``nearest`` has the station and its series (lat, lon, station, series_name) of
    every requested point, ``calendar`` the readings of one pollutant.  Of several
    values on a day the one received last counts, then the larger one."""
    daily = calendar.where("value is not null").groupBy(F.col("station").alias("series_name"), "day").agg(
        F.max_by("value", F.struct("received_at", "value")).alias("value")
    )
    placed = measurements.join(nearest, ["lat", "lon"], "left").withColumn("day", F.to_date("measured_at"))
    last = last_by_day(placed, daily, "series_name")
    return placed.join(last, ["series_name", "day"], "left").select(
        "response_id", "item_no", "measured_at", "pm2_5", "station", F.col("last_day").alias("reading_day"), F.col("value").alias("reading")
    )
