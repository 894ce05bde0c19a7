"""Daily air-quality readings: calendar, station statistics and quality checks.

All reductions are keyed by (station, pollutant, ...) and use built-in
aggregates.  Exact medians use ``median`` (Spark's exact percentile), whose
partial buffer is a value -> count map, so a busy station does not pull its
raw rows into one task before the shuffle.  Windows only ever run over one
station's daily series, which is bounded by the number of days in the span.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from luftgeld.functions.dates import DAY_PATTERN, utc_date
from luftgeld.functions.numbers import nan_to_null
from luftgeld.functions.stats import dense_rank_in_groups, group_median, with_group_median

SPAN_START = "2000-01-01"
SPAN_END = "2025-12-31"
SENTINEL = 9999.0


def _day_in_span(datum: Column) -> Column:
    """Parsed day when it falls in 2000-2025, else null.

    The span is whole years, so it is checked on the (validated) four-digit
    year text before the date is parsed; the parse then appears once in the
    plan instead of once per bound.
    """
    year_text = F.substring(datum, -4, 4)
    in_span = year_text.between(SPAN_START[:4], SPAN_END[:4])
    return F.when(datum.rlike(DAY_PATTERN) & in_span, F.try_to_date(datum, "d.M.yyyy"))


def reading_calendar(readings: DataFrame) -> DataFrame:
    """Readings with a real ``d.M.yyyy`` day in 2000-2025, NaN as null.

    Repeated and re-sent rows are kept; rows without a day are dropped.
    """
    day = _day_in_span(F.col("datum"))
    return (
        readings.select(
            "station",
            "pollutant",
            day.alias("day"),
            nan_to_null("value").alias("value"),
            "received_at",
        )
        .where(F.col("day").isNotNull())
        .select(
            "station",
            "pollutant",
            "day",
            F.year("day").alias("year"),
            F.month("day").alias("month"),
            "value",
            "received_at",
        )
    )


def _median_stats(df: DataFrame, keys: list[str]) -> DataFrame:
    """Count and exact median per group.

    The exact median's partial buffer is a value -> count map, so each scan
    task combines its rows of a group before the shuffle: a station that
    re-sends or holds a large share of the rows ships its distinct values,
    not its raw rows, to the reducer.
    """
    return df.groupBy(*keys).agg(
        F.count("value").alias("n_values"),
        F.median("value").alias("median_value"),
    )


def yearly_station_median(calendar: DataFrame) -> DataFrame:
    """Exact median of the values per station, pollutant and year."""
    return _median_stats(calendar, ["station", "pollutant", "year"])


def monthly_station_median(calendar: DataFrame) -> DataFrame:
    """Exact median of the values per station, pollutant, year and month."""
    return _median_stats(calendar, ["station", "pollutant", "year", "month"])


def approx_yearly_station_median(calendar: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Yearly station medians from a quantile sketch.

    ``percentile_approx`` keeps a bounded summary per group; with
    ``accuracy`` A the rank error is at most n / A, i.e. 0.1 % of the group
    for the default, well inside a 1 % budget.
    """
    return calendar.groupBy("station", "pollutant", "year").agg(
        F.count("value").alias("n_values"),
        F.percentile_approx("value", 0.5, accuracy).alias("approx_median"),
    )


def approx_distinct_stations_per_pollutant(calendar: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct stations per pollutant and year."""
    return calendar.groupBy("pollutant", "year").agg(
        F.approx_count_distinct("station", rsd).cast("double").alias("approx_stations")
    )


def pollutant_annual_summary(yearly: DataFrame) -> DataFrame:
    """Network view per pollutant and year over station yearly medians."""
    keys = ["pollutant", "year"]
    ends = yearly.groupBy(*keys).agg(
        F.count("median_value").alias("n_stations"),
        F.min("median_value").alias("min_median"),
        F.max("median_value").alias("max_median"),
    )
    return with_group_median(ends, yearly, keys, "median_value", "median_median").select(
        *keys, "n_stations", "min_median", "median_median", "max_median"
    )


def pollutant_seasonality(monthly: DataFrame) -> DataFrame:
    """Median of monthly station medians per pollutant and calendar month."""
    return group_median(monthly, ["pollutant", "month"], "median_value", "n_groups", "median_of_medians")


def station_trend_slope(yearly: DataFrame, min_years: int = 3) -> DataFrame:
    """Least-squares slope of the yearly median against the year."""
    return (
        yearly.where(F.col("median_value").isNotNull())
        .groupBy("station", "pollutant")
        .agg(
            F.count("*").cast("int").alias("n_years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.regr_slope("median_value", "year").alias("slope"),
        )
        .where(F.col("n_years") >= min_years)
    )


def pollution_forecast_next_year(yearly: DataFrame, min_years: int = 3) -> DataFrame:
    """Extrapolate each station's fitted linear trend one year ahead."""
    fitted = (
        yearly.where(F.col("median_value").isNotNull())
        .groupBy("station", "pollutant")
        .agg(
            F.count("*").alias("n_years"),
            F.max("year").alias("last_year"),
            F.regr_intercept("median_value", "year").alias("intercept"),
            F.regr_slope("median_value", "year").alias("slope"),
        )
        .where(F.col("n_years") >= min_years)
    )
    next_year = (F.col("last_year") + 1).cast("int")
    return fitted.select(
        "station",
        "pollutant",
        next_year.alias("forecast_year"),
        "intercept",
        "slope",
        (F.col("intercept") + F.col("slope") * next_year).alias("forecast"),
    )


def station_ranking_per_pollutant_year(yearly: DataFrame) -> DataFrame:
    """Dense rank of stations by yearly median, highest first."""
    ranked = dense_rank_in_groups(yearly, ["pollutant", "year"], "median_value")
    return ranked.select("pollutant", "year", "station", "median_value", "rank")


def unmatched_series(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Reading series whose name matches no station's ``series_name``."""
    day = _day_in_span(F.col("datum"))
    per_series = readings.groupBy("station").agg(
        F.count("*").alias("n_rows"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )
    known = stations.where(F.col("series_name").isNotNull()).select(F.col("series_name").alias("station"))
    return per_series.join(known, "station", "left_anti")


def reading_outliers_mad(calendar: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Rows more than ``threshold`` median absolute deviations from the
    month's median of their station and pollutant.

    Both medians come from one table of distinct values per station-month
    with their counts (combined map-side, so repeats and busy stations
    shrink before the shuffle): the median is the count-weighted 50th
    percentile of the values, the MAD that of their distances to it.  A
    month's values stay beside its median for the second step, so the
    readings are counted once.  The rows then meet the small per-month
    statistics in a single join, which AQE broadcasts once its size is known
    or splits when a month is skewed; no window has to hold one
    station-month's rows in one task.
    """
    keys = ["station", "pollutant", "year", "month"]
    rows = calendar.where(F.col("value").isNotNull())
    counted = rows.groupBy(*keys, "value").agg(F.count("*").alias("_c"))
    medians = counted.groupBy(*keys).agg(
        F.percentile("value", F.lit(0.5), F.col("_c")).alias("group_median"),
        F.collect_list(F.struct("value", "_c")).alias("_values"),
    )
    distances = medians.select(*keys, "group_median", F.inline("_values")).withColumn(
        "_d", F.abs(F.col("value") - F.col("group_median"))
    )
    stats = (
        distances.groupBy(*keys)
        .agg(F.first("group_median").alias("group_median"), F.percentile("_d", F.lit(0.5), F.col("_c")).alias("mad"))
        .where(F.col("mad") > 0)
    )
    dev = F.abs(F.col("value") - F.col("group_median"))
    return (
        rows.join(stats, keys)
        .where(dev > F.lit(threshold) * F.col("mad"))
        .select(
            "station",
            "pollutant",
            "day",
            "value",
            "received_at",
            "group_median",
            "mad",
            (dev / F.col("mad")).alias("score"),
        )
    )


def late_readings(calendar: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Share of rows whose landing date (UTC) is more than L days after the day."""
    delay = F.datediff(utc_date("received_at"), F.col("day"))
    return (
        calendar.withColumn("delay_days", delay)
        .groupBy("station", "pollutant", "year")
        .agg(
            F.count("*").alias("n_rows"),
            F.count(F.when(F.col("delay_days") > late_after_days, 1)).alias("n_late"),
            F.max("delay_days").cast("int").alias("max_delay_days"),
        )
        .select(
            "station",
            "pollutant",
            "year",
            "n_rows",
            "n_late",
            (F.col("n_late") / F.col("n_rows")).alias("late_share"),
            "max_delay_days",
        )
    )


def _days_in_year(year: Column) -> Column:
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return F.when(leap, F.lit(366)).otherwise(F.lit(365))


def station_data_coverage(calendar: DataFrame) -> DataFrame:
    """Share of a year's days with at least one value per station and pollutant."""
    agg = calendar.groupBy("station", "pollutant", "year").agg(
        F.count_distinct(F.when(F.col("value").isNotNull(), F.col("day"))).cast("int").alias("days_with_value")
    )
    diy = _days_in_year(F.col("year"))
    return agg.select(
        "station",
        "pollutant",
        "year",
        "days_with_value",
        diy.alias("days_in_year"),
        (F.col("days_with_value") / diy).alias("coverage"),
    )


def exceedance_days(calendar: DataFrame, pollutant: str = "PM10", threshold: float = 50.0) -> DataFrame:
    """Days per station and year with a value above ``threshold``."""
    rows = calendar.where((F.col("pollutant") == pollutant) & F.col("value").isNotNull())
    return rows.groupBy("station", "year").agg(
        F.count_distinct("day").cast("int").alias("days_with_value"),
        F.count_distinct(F.when(F.col("value") > threshold, F.col("day"))).cast("int").alias("exceed_days"),
    )


def daily_values(calendar: DataFrame) -> DataFrame:
    """Mean of a day's values per station and pollutant (days without a value
    are absent)."""
    return (
        calendar.where(F.col("value").isNotNull())
        .groupBy("station", "pollutant", "day")
        .agg(F.avg("value").alias("daily_value"))
    )


def pollutant_correlation_matrix(calendar: DataFrame) -> DataFrame:
    """Pearson correlation of the daily values of every two pollutants over the
    stations and days that have both.

    Sentinels and infinite values don't count.  The pollutants of a station's day
    meet in one small array, so the readings are not joined with themselves; each
    task adds up its pairs before they are shuffled.
    """
    valid = calendar.where((F.abs("value") < float("inf")) & (F.col("value") != SENTINEL) & F.col("pollutant").isNotNull())
    days = daily_values(valid).groupBy("station", "day").agg(F.sort_array(F.collect_list(F.struct("pollutant", "daily_value"))).alias("v"))
    later = lambda a, i: F.transform(F.slice("v", i + 2, F.size("v")), lambda b: F.struct(a.alias("a"), b.alias("b")))
    pairs = days.select(F.explode(F.flatten(F.transform("v", later))).alias("p")).select(
        F.col("p.a.pollutant").alias("pollutant_a"),
        F.col("p.b.pollutant").alias("pollutant_b"),
        F.col("p.a.daily_value").alias("a"),
        F.col("p.b.daily_value").alias("b"),
    )
    varied = (F.count("*") >= 3) & (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    return pairs.groupBy("pollutant_a", "pollutant_b").agg(F.count("*").alias("n_days"), F.when(varied, F.corr("a", "b")).alias("correlation"))


def station_rolling_30d_mean(daily: DataFrame, days: int = 30) -> DataFrame:
    """Trailing calendar-day window mean over each station's daily series."""
    w = (
        Window.partitionBy("station", "pollutant")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-(days - 1), 0)
    )
    return daily.select(
        "station",
        "pollutant",
        "day",
        "daily_value",
        F.count("daily_value").over(w).cast("int").alias("n_days"),
        F.avg("daily_value").over(w).alias("mean_30d"),
    )


def daily_gap_fill(daily: DataFrame) -> DataFrame:
    """Gap-free daily series by linear interpolation between known days.

    Each known day looks ahead to the next known day (one window over the
    series) and emits itself plus the missing days up to it, so no join with
    a calendar table is needed.
    """
    w = Window.partitionBy("station", "pollutant").orderBy("day")
    nxt = daily.select(
        "station",
        "pollutant",
        "day",
        "daily_value",
        F.lead("day").over(w).alias("next_day"),
        F.lead("daily_value").over(w).alias("next_value"),
    )
    last = F.coalesce(F.date_sub(F.col("next_day"), 1), F.col("day"))
    steps = nxt.select(
        "station",
        "pollutant",
        "day",
        "daily_value",
        "next_day",
        "next_value",
        F.explode(F.sequence(F.col("day"), last)).alias("fill_day"),
    )
    span = F.datediff("next_day", "day")
    offset = F.datediff("fill_day", "day")
    filled = offset > 0
    value = F.when(
        filled,
        F.col("daily_value") + (F.col("next_value") - F.col("daily_value")) * offset / span,
    ).otherwise(F.col("daily_value"))
    return steps.select(
        "station",
        "pollutant",
        F.col("fill_day").alias("day"),
        value.alias("value"),
        filled.alias("filled"),
    )


def invalid_readings_report(
    readings: DataFrame, store: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> tuple[DataFrame, DataFrame]:
    """Classify every readings row by the first rule it breaks.

    Rules in order: ``bad_date``, ``missing_value``, ``negative_value``,
    ``sentinel_value``, ``repeated_row`` (all copies of an identical row but
    one), else ``ok``.  Identical rows are first collapsed with a count, so
    the work is one map-side-combined aggregation.

    Returns ``(report, quarantine)``: counts per (station, reason), and the
    distinct offending rows with their reason and number of rows.  ``store``
    writes the offending rows and returns them as written.  The report counts
    those, and a station's other rows are ``ok``, so the readings are not
    collapsed a second time.
    """
    cols = readings.columns
    copies = readings.groupBy(*cols).agg(F.count("*").alias("n_copies"))
    day = _day_in_span(F.col("datum"))
    v = F.col("value")
    broken = (
        F.when(day.isNull(), "bad_date")
        .when(v.isNull() | F.isnan(v), "missing_value")
        .when(v < 0, "negative_value")
        .when(v == SENTINEL, "sentinel_value")
    )
    offending = copies.withColumn("_broken", broken).select(
        *cols,
        F.coalesce("_broken", F.lit("repeated_row")).alias("reason"),
        F.when(F.col("_broken").isNull(), F.col("n_copies") - 1).otherwise(F.col("n_copies")).alias("n_rows"),
    )
    quarantine = store(offending.where(F.col("n_rows") > 0))
    every_row = readings.select("station", F.lit("ok").alias("reason"), F.lit(1).cast("bigint").alias("n_rows"))
    moved = F.stack(F.lit(2), F.col("reason"), F.col("n_rows"), F.lit("ok"), -F.col("n_rows")).alias("reason", "n_rows")
    report = (
        every_row.union(quarantine.select("station", moved))
        .groupBy("station", "reason")
        .agg(F.sum("n_rows").alias("n_rows"))
        .where(F.col("n_rows") > 0)
    )
    return report, quarantine


def history_readings_reconcile(history_long: DataFrame, calendar: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Compare daily means of the history exports with the readings feed."""
    keys = ["station", "pollutant", "day"]
    hist = (
        history_long.where(F.col("day").isNotNull() & F.col("value").isNotNull())
        .groupBy(*keys)
        .agg(F.avg("value").alias("history_mean"))
    )
    feed = (
        calendar.where(F.col("value").isNotNull())
        .groupBy(*keys)
        .agg(F.avg("value").alias("feed_mean"))
    )
    diff = F.abs(F.col("history_mean") - F.col("feed_mean"))
    return (
        hist.join(feed, keys, "inner")
        .groupBy("station", "pollutant", F.year("day").alias("year"))
        .agg(
            F.count("*").alias("n_common"),
            F.count(F.when(diff > tolerance, 1)).alias("n_mismatch"),
            F.max(diff).alias("max_abs_diff"),
        )
    )


def matrix_column(pollutant: str, year: int) -> str:
    """Name of the matrix column holding one pollutant's median of one year."""
    return f"{pollutant}_{year}"


def station_median_matrix(stations: DataFrame, yearly: DataFrame, pollutants: list[str], years: list[int]) -> DataFrame:
    """Stations with one ``{pollutant}_{year}`` column of yearly medians per
    pollutant and year.

    ``stations`` carries ``series_name``, the series header its readings use;
    stations without a series, or without values in a year, get nulls.  The
    column list is fixed up front (``pollutants`` x ``years``), so the pivot
    needs no pass over the data to find its values, and it runs on the small
    yearly table, grouped by series, before the join to the register.
    """
    columns = [matrix_column(p, y) for p in pollutants for y in years]
    key = F.concat_ws("_", F.col("pollutant"), F.col("year").cast("string"))
    wide = (
        yearly.select(F.col("station").alias("series_name"), key.alias("_cell"), "median_value")
        .groupBy("series_name")
        .pivot("_cell", columns)
        .agg(F.first("median_value"))
    )
    return stations.join(wide, "series_name", "left").select(
        *stations.columns, *[F.col(f"`{c}`").cast("double").alias(c) for c in columns]
    )
