"""Municipality register (dated versions), premium-region sheet and checks.

The register keeps one row per municipality version with an inclusive
validity interval; "as of D" is a plain filter that Parquet can push down.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from luftgeld.functions.text import name_key

DEFAULT_REGISTER_DATE = "2026-01-01"


def _as_date(d: str | dt.date) -> Column:
    return F.lit(str(d)).cast("date")


def valid_on(d: str | dt.date) -> Column:
    """Predicate: the version is valid on day ``d`` (both ends inclusive)."""
    day = _as_date(d)
    return (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") >= day))


def commune_register_asof(communes: DataFrame, d: str | dt.date = DEFAULT_REGISTER_DATE) -> DataFrame:
    """Register versions valid on ``d``, fields as recorded."""
    return communes.where(valid_on(d)).select("hist_code", "bfs_nr", "name", "canton")


def municipalities_per_canton(
    communes: DataFrame,
    cantons: DataFrame,
    canton: str = "WS",
    d: str | dt.date = DEFAULT_REGISTER_DATE,
) -> DataFrame:
    """Register names of one canton, given by code or by name, on ``d``."""
    resolved = cantons.where((F.col("code") == canton) | (F.col("name") == canton)).select(
        F.col("code").alias("canton")
    )
    return (
        communes.where(valid_on(d))
        .join(F.broadcast(resolved), "canton", "left_semi")
        .select("hist_code", "name")
    )


def municipalities_per_region(fee_regions: DataFrame) -> DataFrame:
    """Sorted distinct municipality names per canton and premium region."""
    return (
        fee_regions.where(F.col("region").isNotNull())
        .groupBy("kanton", "region")
        .agg(F.sort_array(F.collect_set("gemeinde")).alias("municipalities"))
    )


def first_region_by_name(fee_regions: DataFrame) -> DataFrame:
    """Per name key, canton and region of the earliest sheet row."""
    return (
        fee_regions.where(F.col("gemeinde").isNotNull())
        .groupBy(name_key("gemeinde").alias("name_key"))
        .agg(F.min_by(F.struct("kanton", "region"), F.col("sheet_row")).alias("w"))
        .select("name_key", F.col("w.kanton").alias("kanton"), F.col("w.region").alias("region"))
    )


def municipality_region_lookup(
    communes: DataFrame, fee_regions: DataFrame, d: str | dt.date = DEFAULT_REGISTER_DATE
) -> DataFrame:
    """Canton and premium region (as text) for every register version."""
    register = communes.where(valid_on(d)).select("hist_code", "name", name_key("name").alias("name_key"))
    first = first_region_by_name(fee_regions)
    return register.join(first, "name_key", "left").select(
        "hist_code", "name", "kanton", F.col("region").cast("string").alias("region")
    )


def commune_changes_between(
    communes: DataFrame, d1: str | dt.date = "2015-01-01", d2: str | dt.date = "2026-01-01"
) -> DataFrame:
    """Municipalities added, removed, moved or renamed between two dates.

    Both register states come out of one aggregation per ``bfs_nr``, so the
    history is shuffled once and never joined with itself.
    """
    v1, v2 = valid_on(d1), valid_on(d2)
    rows = communes.where(v1 | v2)
    state = F.struct("name", "canton")
    agg = rows.groupBy("bfs_nr").agg(
        F.min_by(F.when(v1, state), F.when(v1, F.col("hist_code"))).alias("before"),
        F.min_by(F.when(v2, state), F.when(v2, F.col("hist_code"))).alias("after"),
    )
    b, a = F.col("before"), F.col("after")
    change = (
        F.when(b.isNull(), "added")
        .when(a.isNull(), "removed")
        .when(b["canton"] != a["canton"], "moved")
        .when(~b["name"].eqNullSafe(a["name"]), "renamed")
    )
    return (
        agg.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select(
            "bfs_nr",
            "change",
            b["name"].alias("name_before"),
            a["name"].alias("name_after"),
            b["canton"].alias("canton_before"),
            a["canton"].alias("canton_after"),
        )
    )


def region_map_register_check(
    fee_regions: DataFrame, communes: DataFrame, d: str | dt.date = DEFAULT_REGISTER_DATE
) -> DataFrame:
    """Status of each premium-region sheet row against the register."""
    register = (
        communes.where(valid_on(d))
        .groupBy("bfs_nr")
        .agg(F.min_by(F.struct("name", "canton"), F.col("hist_code")).alias("r"))
    )
    j = fee_regions.join(register, "bfs_nr", "left")
    r = F.col("r")
    status = (
        F.when(r.isNull(), "missing_in_register")
        .when(~r["canton"].eqNullSafe(F.col("kanton")), "canton_differs")
        .when(F.col("gemeinde").isNull() | ~name_key("gemeinde").eqNullSafe(name_key(r["name"])), "name_differs")
        .otherwise("ok")
    )
    return j.select("sheet_row", "bfs_nr", status.alias("status"), r["name"].alias("register_name"))


def canton_municipality_counts(
    cantons: DataFrame,
    communes: DataFrame,
    fee_regions: DataFrame,
    geocoded: DataFrame,
    d: str | dt.date = DEFAULT_REGISTER_DATE,
) -> DataFrame:
    """Municipality counts per canton in register, sheet and geocoded set."""
    reg = communes.where(valid_on(d)).groupBy(F.col("canton")).agg(F.count("*").alias("n_register"))
    names = (
        fee_regions.where(F.col("gemeinde").isNotNull())
        .select(F.col("kanton").alias("canton"), name_key("gemeinde").alias("name"))
        .distinct()
    )
    located = geocoded.where(F.col("lat").isNotNull()).select("name").distinct()
    sheet = (
        names.join(located.withColumn("_hit", F.lit(1)), "name", "left")
        .groupBy("canton")
        .agg(F.count("*").alias("n_region_map"), F.count("_hit").alias("n_geocoded"))
    )
    regions = (
        fee_regions.where(F.col("region").isNotNull())
        .groupBy(F.col("kanton").alias("canton"))
        .agg(F.count_distinct("region").alias("n_regions"))
    )
    out = (
        cantons.select(F.col("code").alias("canton"))
        .join(reg, "canton", "left")
        .join(sheet, "canton", "left")
        .join(regions, "canton", "left")
    )
    return out.select(
        "canton",
        *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ["n_register", "n_region_map", "n_geocoded", "n_regions"]],
    )


def geocode_failures(
    fee_regions: DataFrame,
    communes: DataFrame,
    geocoded: DataFrame,
    d: str | dt.date = DEFAULT_REGISTER_DATE,
) -> DataFrame:
    """Municipality names without a usable position, with the reason.

    ``geocoded`` is the per-name position table built from all place-search
    answers: a name without a row there was never searched, a row without
    a request id had no usable answer, and a row without a position had no
    result carrying a feature id.
    """
    names = (
        fee_regions.where(F.col("gemeinde").isNotNull())
        .select(name_key("gemeinde").alias("name"))
        .unionByName(communes.where(valid_on(d)).select(name_key("name").alias("name")))
        .distinct()
    )
    geo = geocoded.select("name", "request_id", "feature_id", "lat")
    j = names.join(geo.withColumn("_searched", F.lit(True)), "name", "left")
    reason = (
        F.when(F.col("_searched").isNull(), "not_searched")
        .when(F.col("request_id").isNull(), "no_usable_response")
        .otherwise("no_feature")
    )
    return j.where(F.col("lat").isNull()).select("name", reason.alias("reason"))


def scd_merge_register(history: DataFrame, snapshot: DataFrame, snapshot_date: str | dt.date) -> DataFrame:
    """Merge a register snapshot taken on ``snapshot_date`` into the history.

    ``snapshot`` holds ``bfs_nr, name, canton`` (one row per municipality).
    Versions valid on the snapshot date whose name or canton changed, or
    whose municipality is no longer listed, are closed the day before;
    changed and new municipalities get a new open version starting on the
    snapshot date, which ends before the municipality's next version if there
    is one.  A changed version that started on the snapshot date itself is
    replaced.  All other versions pass through untouched.  A new
    version's ``hist_code`` is the largest existing code plus its
    ``bfs_nr``, which is unique within a snapshot and needs no global
    numbering pass.
    """
    day = _as_date(snapshot_date)
    current_cond = (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") >= day))
    current = history.where(current_cond)
    others = history.where(~current_cond)
    snap = snapshot.select("bfs_nr", F.col("name").alias("new_name"), F.col("canton").alias("new_canton"))
    cmp = current.join(snap, "bfs_nr", "full_outer")
    unchanged = (
        F.col("hist_code").isNotNull()
        & F.col("new_name").isNotNull()
        & F.col("name").eqNullSafe(F.col("new_name"))
        & F.col("canton").eqNullSafe(F.col("new_canton"))
    )
    kept = cmp.where(unchanged).select(*history.columns)
    closed = cmp.where(F.col("hist_code").isNotNull() & ~unchanged & (F.col("valid_from") < day)).select(
        "hist_code", "bfs_nr", "name", "canton", "valid_from", F.date_sub(day, 1).alias("valid_to")
    )
    later = history.where(F.col("valid_from") > day).groupBy("bfs_nr").agg(F.min("valid_from").alias("next_from"))
    base = history.agg(F.max("hist_code")).first()[0] or 0
    opened = cmp.where(F.col("new_name").isNotNull() & ~unchanged).join(later, "bfs_nr", "left").select(
        (F.lit(base) + F.col("bfs_nr")).alias("hist_code"),
        "bfs_nr",
        F.col("new_name").alias("name"),
        F.col("new_canton").alias("canton"),
        day.alias("valid_from"),
        F.date_sub("next_from", 1).alias("valid_to"),
    )
    return others.unionByName(kept).unionByName(closed).unionByName(opened)
