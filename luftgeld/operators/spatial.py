"""Station positions, k-nearest-station search and inverse distance weighting.

Nearest-station search never pairs every target with every station.  Both
sides are bucketed into square grid cells at a ladder of levels (cell size
doubling from level to level).  For each target, per-cell station counts
give the finest level M whose 3x3 block of cells around the target holds
at least k stations; those stations lie within 2*sqrt(2) cells of the
target.  Two levels up the cells are four times larger, so every station
outside that coarser 3x3 block is farther than all of them: the k nearest,
ties included, are inside it.  The search then joins each target with the
stations of that one block only.  Everything is two equi-joins on cell keys;
there is no loop and no global pairing.  Distances are Euclidean in degrees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from luftgeld.functions.geo import in_lv95_range, parse_coordinates, with_wgs84
from luftgeld.functions.text import series_key

def station_enrichment(stations: DataFrame) -> DataFrame:
    """Parsed LV95 metres, an inside-the-country flag and WGS84 degrees.

    Rows whose coordinates fail to parse are kept with null coordinates;
    positions are converted only for points inside the national box.
    """
    parsed = stations.withColumn("xy", parse_coordinates("easting", "northing")).select(
        "station",
        "tag",
        "altitude_m",
        "location_type",
        "remarks",
        "series_name",
        F.col("xy.east").alias("east"),
        F.col("xy.north").alias("north"),
    )
    parsed = parsed.withColumn("in_range", in_lv95_range("east", "north"))
    converted = with_wgs84(parsed, lat="_lat", lon="_lon")
    return converted.select(
        "station",
        "tag",
        "altitude_m",
        "location_type",
        "remarks",
        "series_name",
        "east",
        "north",
        "in_range",
        F.when(F.col("in_range"), F.col("_lat")).alias("lat"),
        F.when(F.col("in_range"), F.col("_lon")).alias("lon"),
    )


# Grid ladder: cells from 1/1024 degree up to 512 degrees; at the top one
# 3x3 block covers the globe, so every target is settled there at the latest.
_FINEST_CELL = 1.0 / 1024.0
_LEVELS = 20


def _cell_size(level: Column) -> Column:
    return F.lit(_FINEST_CELL) * F.pow(F.lit(2.0), level)


def _with_cells(points: DataFrame, lat: str, lon: str) -> DataFrame:
    """One row per point and level with the point's cell ``cx, cy``."""
    levelled = points.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(_LEVELS - 1))))
    g = _cell_size(F.col("level"))
    return levelled.withColumns({"cx": F.floor(F.col(lon) / g), "cy": F.floor(F.col(lat) / g)})


def _block() -> Column:
    """Offsets of the 3x3 block of cells around a cell."""
    return F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])


def _around(cells: DataFrame, keep: list[str]) -> DataFrame:
    """Replace each row's cell by the 9 cells of its 3x3 block."""
    return cells.select(*keep, "level", "cx", "cy", F.explode(_block()).alias("o")).select(
        *keep, "level", (F.col("cx") + F.col("o.dx")).alias("cx"), (F.col("cy") + F.col("o.dy")).alias("cy")
    )


def nearest_stations(
    targets: DataFrame,
    candidates: DataFrame,
    k: int = 4,
    target_key: str = "name",
    candidate_key: str = "station",
) -> DataFrame:
    """The ``k`` nearest candidates of every target.

    ``targets`` carries ``target_key, lat, lon``; ``candidates`` carries
    ``candidate_key, lat, lon`` plus any payload columns, which are passed
    through.  Returns ``target_key, rank, <candidate columns>, distance``;
    ties are ordered by the candidate key; fewer than k candidates give
    fewer rows.
    """
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    cand = candidates.where(located)
    cand_cols = [c for c in cand.columns if c not in ("lat", "lon")]
    tgt = targets.where(located).select(target_key, F.col("lat").alias("t_lat"), F.col("lon").alias("t_lon"))

    station_cells = _with_cells(
        cand.select(*cand_cols, F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon")), "c_lat", "c_lon"
    )
    cell_counts = station_cells.groupBy("level", "cx", "cy").agg(F.count("*").alias("n"))

    # finest level whose 3x3 block holds k stations, then two levels up
    block_counts = (
        _around(_with_cells(tgt, "t_lat", "t_lon"), [target_key])
        .join(cell_counts, ["level", "cx", "cy"])
        .groupBy(target_key, "level")
        .agg(F.sum("n").alias("n"))
    )
    enough = block_counts.where(F.col("n") >= k).groupBy(target_key).agg(F.min("level").alias("m"))
    top = _LEVELS - 1
    chosen = tgt.join(enough, target_key, "left").withColumn(
        "level", F.least(F.coalesce(F.col("m") + 2, F.lit(top)), F.lit(top))
    )
    g = _cell_size(F.col("level"))
    own = chosen.withColumns({"cx": F.floor(F.col("t_lon") / g), "cy": F.floor(F.col("t_lat") / g)})
    probes = _around(own, [target_key, "t_lat", "t_lon"])
    pairs = probes.join(station_cells, ["level", "cx", "cy"]).withColumn(
        "distance",
        F.sqrt(F.pow(F.col("t_lat") - F.col("c_lat"), 2) + F.pow(F.col("t_lon") - F.col("c_lon"), 2)),
    )
    w = Window.partitionBy(target_key).orderBy("distance", candidate_key)
    return (
        pairs.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(target_key, F.col("rank").cast("int").alias("rank"), *cand_cols, "distance")
    )


def idw_from_neighbours(
    neighbours: DataFrame,
    targets: DataFrame,
    station_values: DataFrame,
    pairs: DataFrame,
    power: float = 2.0,
) -> DataFrame:
    """Inverse-distance-weighted value per target and (pollutant, year).

    ``neighbours``: ``name, rank, series_name, distance`` (k nearest).
    ``targets``: ``name`` of every target to report.
    ``station_values``: ``series_name, pollutant, year, value``.
    ``pairs``: the ``pollutant, year`` pairs to report for every target.

    Rules: a neighbour at distance 0 decides alone (the first by rank, its
    value even when null, ``n_used`` 1); otherwise the neighbours with a
    value are weighted by ``1 / d^power``.  Targets with no usable
    neighbour get a null value and ``n_used`` 0.

    Every target gets a row for every pair, so the target list is crossed
    with the pair list.  Pairs are (pollutant, year) combinations, bounded by
    the pollutant vocabulary and the 26-year span.
    """
    zero = (
        neighbours.where(F.col("distance") == 0)
        .groupBy("name")
        .agg(F.min("rank").alias("zero_rank"))
    )
    contrib = (
        neighbours.join(zero, "name", "left")
        .join(station_values, "series_name")
        .select("name", "pollutant", "year", "rank", "zero_rank", "distance", "value")
    )
    v, d = F.col("value"), F.col("distance")
    weight = F.lit(1.0) / F.pow(d, F.lit(power))
    agg = contrib.groupBy("name", "pollutant", "year").agg(
        F.max(F.when(F.col("rank") == F.col("zero_rank"), v)).alias("zero_value"),
        F.sum(F.when(v.isNotNull() & (d > 0), v * weight)).alias("wv"),
        F.sum(F.when(v.isNotNull() & (d > 0), weight)).alias("w"),
        F.count(F.when(d > 0, v)).alias("n"),
    )
    names = targets.select("name").distinct().join(zero, "name", "left")
    grid = names.crossJoin(pairs)
    j = grid.join(agg, ["name", "pollutant", "year"], "left")
    has_zero = F.col("zero_rank").isNotNull()
    return j.select(
        "name",
        "pollutant",
        "year",
        F.when(has_zero, F.col("zero_value")).otherwise(F.try_divide(F.col("wv"), F.col("w"))).alias("value"),
        F.when(has_zero, F.lit(1)).otherwise(F.coalesce(F.col("n"), F.lit(0))).cast("int").alias("n_used"),
    )


def station_series_map(stations: DataFrame, readings: DataFrame) -> DataFrame:
    """For every station the names of its reading series, whatever their case,
    umlauts, accents and hyphens; an empty list if there are none."""
    names = readings.select(F.col("station").alias("name")).distinct().withColumn("key", series_key("name"))
    series = names.where("key <> ''").groupBy("key").agg(F.array_sort(F.collect_list("name")).alias("series"))
    keyed = stations.select("station", series_key("station").alias("key"))
    return keyed.join(series, "key", "left").select("station", F.coalesce("series", F.array().cast("array<string>")).alias("series"))


def _one_letter_less(key: str) -> Column:
    """A key and all that it can become by losing one letter."""
    shorter = F.transform(
        F.sequence(F.lit(1), F.length(key)),
        lambda i: F.concat(F.substring(key, F.lit(1), i - 1), F.substring(key, i + 1, F.length(key))),
    )
    return F.explode(F.array_distinct(F.concat(F.array(key), shorter)))


def misspelt_series_match(stations: DataFrame, series: DataFrame) -> DataFrame:
    """(station, series) for names exactly one typing error apart: one character
    inserted, removed or replaced, whatever their case, umlauts and accents.

    ``stations`` has a column station, ``series`` a column series.  Two keys one
    error apart are equal after each loses at most one letter, so both are
    indexed by these forms; pairs that meet there are compared exactly."""
    named = stations.select("station").distinct().withColumn("station_key", series_key("station")).where("station_key <> ''")
    written = series.select("series").distinct().withColumn("key", series_key("series")).where("key <> ''")
    left = named.select("station_key").distinct().select("station_key", _one_letter_less("station_key").alias("form"))
    right = written.select("key").distinct().select("key", _one_letter_less("key").alias("form"))
    near = left.join(right, "form").where(F.levenshtein("station_key", "key", 1) == 1).select("station_key", "key").distinct()
    return near.join(named, "station_key").join(written, "key").select("station", "series")


def idw_cross_validation(
    stations: DataFrame, yearly: DataFrame, neighbours: tuple[int, ...] = (2, 4, 8), powers: tuple[int, ...] = (1, 2, 3)
) -> DataFrame:
    """How well the other stations predict a station's yearly values, for each
    number of neighbours and power of the distance.

    ``stations``: station, series_name, lat, lon.  ``yearly``: series_name,
    pollutant, year, value.  A single search for one station more than the most
    neighbours serves all settings, as the station itself is among them or has
    enough others at its place.  The rules are those of
    :func:`idw_from_neighbours`; missing estimates do not count."""
    located = stations.where("lat is not null and lon is not null")
    targets = located.select(F.col("station").alias("target"), "lat", "lon")
    found = nearest_stations(targets, located, k=max(neighbours) + 1, target_key="target").where("station <> target")
    order = Window.partitionBy("target").orderBy("rank")
    ranked = found.select(
        "target", "series_name", "distance", F.row_number().over(order).alias("rank"), (F.min("distance").over(Window.partitionBy("target")) == 0).alias("exact")
    )
    known = yearly.where("value is not null")
    own = located.select(F.col("station").alias("target"), "series_name").join(known.withColumnRenamed("value", "own"), "series_name").drop("series_name")
    compared = ranked.join(known, "series_name").join(own, ["target", "pollutant", "year"])

    settings = [(k, power) for k in neighbours for power in powers]
    estimates = []
    for k, power in settings:
        weight = F.when((F.col("rank") <= k) & (F.col("distance") > 0), F.pow("distance", F.lit(-float(power))))
        estimate = F.try_divide(F.sum(weight * F.col("value")), F.sum(weight))
        at_place = F.max(F.when((F.col("rank") == 1) & F.col("exact"), F.col("value")))
        estimates.append(F.struct(F.lit(k).alias("k"), F.lit(power).alias("power"), F.when(F.col("exact"), at_place).otherwise(estimate).alias("estimate")))
    per_value = compared.groupBy("target", "pollutant", "year", "own", "exact").agg(F.array(*estimates).alias("e"))
    errors = per_value.select("pollutant", "own", F.explode("e").alias("e")).select("pollutant", "e.k", "e.power", (F.col("e.estimate") - F.col("own")).alias("error"))
    return errors.where("error is not null").groupBy("pollutant", "k", "power").agg(
        F.count("*").alias("n_estimates"), F.avg(F.abs("error")).alias("mean_abs_error"), F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse")
    )
