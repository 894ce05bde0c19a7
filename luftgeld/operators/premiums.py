"""Health-insurance premium release: validation, lookups and market views.

The release is the largest fact table after the readings; one insurer can
hold a fifth of its rows.  Every reduction here is a keyed aggregation with
map-side partial aggregation, and per-group arrays only ever hold insurers or
subgroups, whose number is bounded by the insurer register.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from luftgeld.functions.stats import group_median
from luftgeld.functions.text import strip_ws

# Age classes, accident cover options, tariff types and the deductibles
# offered per age class, in CHF (the published domain of the premium release).
AGE_CLASSES = ["AKL-KIN", "AKL-JUG", "AKL-ERW"]
ACCIDENT_COVER = ["MIT-UNF", "OHN-UNF"]
TARIFF_TYPES = ["TAR-BASE", "TAR-DIV", "TAR-HMO", "TAR-HAM"]
DEDUCTIBLES = {
    "AKL-KIN": [0, 100, 200, 300, 400, 500, 600],
    "AKL-JUG": [300, 500, 1000, 1500, 2000, 2500],
    "AKL-ERW": [0, 100, 200, 300, 400, 500, 600, 1000, 1500, 2000, 2500],
}

REGION_PREFIX = "PR-REG CH"
REQUIRED_PREMIUM_COLUMNS = (
    "versicherer",
    "kanton",
    "region",
    "gesch_jahr",
    "altersklasse",
    "altersuntergruppe",
    "unfalleinschluss",
    "franchise",
    "tariftyp",
    "tarif",
    "praemie",
)

CURATED_COLUMNS = [
    "insurer",
    "canton",
    "region_no",
    "business_year",
    "age_class",
    "age_subgroup",
    "accident_cover",
    "deductible",
    "tariff_type",
    "tariff",
    "premium",
]


def deductible_number(franchise: Column | str) -> Column:
    """Deductible in CHF from ``FRA-300`` or ``300``; null otherwise."""
    f = F.col(franchise) if isinstance(franchise, str) else franchise
    digits = F.regexp_extract(f, r"^(?:FRA-)?([0-9]+)\z", 1)
    return F.when(digits != "", digits.try_cast("int"))


def franchise_matches(franchise: Column | str, deductible: int) -> Column:
    """The franchise cell names ``deductible`` as ``FRA-n`` or ``n``."""
    f = F.col(franchise) if isinstance(franchise, str) else franchise
    return f.isin(f"FRA-{deductible}", str(deductible))


def region_code(region_no: Column | str) -> Column:
    """``PR-REG CH<n>`` from a region number; null stays null."""
    r = F.col(region_no) if isinstance(region_no, str) else region_no
    return F.concat(F.lit(REGION_PREFIX), r.cast("string"))


def region_number(code: Column | str) -> Column:
    """Region number from a code such as ``PR-REG CH2`` (its last character)."""
    c = F.col(code) if isinstance(code, str) else code
    return F.substring(c, -1, 1).try_cast("int")


def release_load(premiums: DataFrame, cantons: DataFrame, distinct: bool = True) -> tuple[DataFrame, DataFrame]:
    """Validate and normalise a premium release.

    Returns ``(curated, quarantine)``.  A row is quarantined with the first
    failing reason: ``bad_premium`` (null or not above zero),
    ``unknown_canton`` (cleaned code not in the canton table),
    ``bad_region`` (not ``PR-REG CH`` + one digit), ``bad_deductible``.
    Good rows are de-duplicated on the full landed row, then projected.  Pass
    ``distinct=False`` where repeats change nothing; it saves a wide shuffle.

    The canton table is a fixed list of 26 codes, so it is broadcast.
    """
    missing = [c for c in REQUIRED_PREMIUM_COLUMNS if c not in premiums.columns]
    if missing:
        raise ValueError(f"premium release lacks required column(s): {', '.join(missing)}")
    codes = F.broadcast(cantons.select(F.col("code").alias("_code")).distinct())
    cleaned = premiums.withColumn("_canton", F.upper(strip_ws("kanton")))
    checked = cleaned.join(codes, cleaned["_canton"] == codes["_code"], "left")
    reason = (
        F.when(F.col("praemie").isNull() | (F.col("praemie") <= 0), "bad_premium")
        .when(F.col("_code").isNull(), "unknown_canton")
        .when(~F.coalesce(F.col("region").rlike(r"^PR-REG CH[0-9]\z"), F.lit(False)), "bad_region")
        .when(deductible_number("franchise").isNull(), "bad_deductible")
    )
    checked = checked.withColumn("reason", reason)
    quarantine = checked.where(F.col("reason").isNotNull()).drop("_code", "_canton")
    good = checked.where(F.col("reason").isNull()).drop("_code", "reason")
    if distinct:
        good = good.dropDuplicates(premiums.columns)
    curated = good.select(
        F.col("versicherer").alias("insurer"),
        F.col("_canton").alias("canton"),
        region_number("region").alias("region_no"),
        F.col("gesch_jahr").alias("business_year"),
        F.col("altersklasse").alias("age_class"),
        F.when(F.col("altersuntergruppe") == "", None)
        .otherwise(F.col("altersuntergruppe"))
        .alias("age_subgroup"),
        F.col("unfalleinschluss").alias("accident_cover"),
        deductible_number("franchise").alias("deductible"),
        F.col("tariftyp").alias("tariff_type"),
        F.col("tarif").alias("tariff"),
        F.col("praemie").alias("premium"),
    )
    return curated, quarantine


def insurer_register_current(insurers: DataFrame) -> DataFrame:
    """One row per insurer number: the earliest sheet row wins."""
    clean = strip_ws("name")
    return insurers.groupBy("nummer").agg(
        F.min_by(F.struct(clean.alias("name"), "seat_canton", "licensed_since"), F.col("sheet_row")).alias("w"),
        F.count("*").alias("n_rows"),
        F.count_distinct(clean).alias("n_names"),
    ).select("nummer", "w.name", "w.seat_canton", "w.licensed_since", "n_rows", "n_names")


def insurer_names(insurers: DataFrame) -> DataFrame:
    """``(nummer, insurer_name)`` from the earliest sheet row per number."""
    return insurers.groupBy("nummer").agg(
        F.min_by(strip_ws("name"), F.col("sheet_row")).alias("insurer_name")
    )


def premium_profile_lookup(
    premiums: DataFrame,
    insurers: DataFrame,
    canton: str = "WS",
    region: str = "PR-REG CH1",
    age_class: str = "AKL-KIN",
    accident_cover: str = "MIT-UNF",
    deductible: int = 0,
    tariff_type: str = "TAR-BASE",
    age_subgroup: str | None = None,
    insurer: int | None = None,
) -> DataFrame:
    """Every insurer's premium for one profile, with the registered name."""
    missing = [c for c in REQUIRED_PREMIUM_COLUMNS if c not in premiums.columns]
    if missing:
        raise ValueError(f"premium release lacks required column(s): {', '.join(missing)}")
    cond = (
        (F.col("kanton") == canton)
        & (F.col("region") == region)
        & (F.col("altersklasse") == age_class)
        & (F.col("unfalleinschluss") == accident_cover)
        & (F.col("tariftyp") == tariff_type)
        & franchise_matches("franchise", deductible)
    )
    if age_class == "AKL-KIN" and age_subgroup:
        cond = cond & (F.col("altersuntergruppe") == age_subgroup)
    if insurer is not None:
        cond = cond & (F.col("versicherer") == insurer)
    rows = premiums.where(cond)
    names = insurer_names(insurers)
    return rows.join(names, rows["versicherer"] == names["nummer"], "left").select(
        F.col("versicherer").alias("insurer"),
        "insurer_name",
        F.col("altersuntergruppe").alias("age_subgroup"),
        F.col("tarif").alias("tariff"),
        F.col("gesch_jahr").alias("business_year"),
        F.col("praemie").alias("premium"),
    )


def regions_per_canton(premiums: DataFrame, cantons: DataFrame) -> DataFrame:
    """Sorted distinct premium regions per canton code (null when none)."""
    regions = (
        premiums.where(F.col("region").isNotNull())
        .groupBy(F.col("kanton").alias("canton"))
        .agg(F.sort_array(F.collect_set("region")).alias("regions"))
    )
    return cantons.select(F.col("code").alias("canton")).join(regions, "canton", "left")


def age_subgroups_per_insurer(premiums: DataFrame) -> DataFrame:
    """Sorted distinct non-empty age subgroups per selection and insurer."""
    keys = [
        "kanton",
        "region",
        "altersklasse",
        "unfalleinschluss",
        "franchise",
        "tariftyp",
        "gesch_jahr",
        "versicherer",
    ]
    sub = F.col("altersuntergruppe")
    return (
        premiums.where(sub.isNotNull() & (sub != ""))
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_set(sub)).alias("subgroups"))
    )


def sibling_tiers(premiums: DataFrame) -> DataFrame:
    """Child subgroup -> siblings: ``0`` for K1, ``2+`` for the insurer's
    highest tier that year, ``1`` for tiers in between."""
    sub = F.col("altersuntergruppe")
    tiers = (
        premiums.where((F.col("altersklasse") == "AKL-KIN") & sub.rlike(r"^K[0-9]+\z"))
        .select("versicherer", "gesch_jahr", sub.alias("subgroup"))
        .distinct()
        .withColumn("digits", F.regexp_replace("subgroup", "^K0*", ""))
        # Numbers of any length compare by their length, then by their digits.
        .withColumn("n", F.struct(F.length("digits"), "digits"))
    )
    top = F.max("n").over(Window.partitionBy("versicherer", "gesch_jahr"))
    siblings = F.when(F.col("digits") == "1", "0").when(F.col("n") == top, "2+").otherwise("1")
    return tiers.select("versicherer", "gesch_jahr", "subgroup", siblings.alias("siblings"))


def family_premium_comparison(curated: DataFrame, tiers: DataFrame, year: int = 2026) -> DataFrame:
    """What two adults and three children pay per month at each insurer.

    Adults have a deductible of 300, children none; all have the base tariff
    with accident cover.  A child has two siblings, so its premium is one for
    two or more, or one for an only child where an insurer has no such tier."""
    chosen = curated.where(
        (F.col("business_year") == year) & (F.col("accident_cover") == "MIT-UNF") & (F.col("tariff_type") == "TAR-BASE")
    )
    key = ["canton", "region_no", "insurer"]
    adults = chosen.where("age_class = 'AKL-ERW' and deductible = 300").groupBy(*key).agg(F.min("premium").alias("adult_premium"))
    tiers = tiers.where(F.col("gesch_jahr") == year).select(F.col("versicherer").alias("insurer"), F.col("subgroup").alias("age_subgroup"), "siblings")
    children = chosen.where("age_class = 'AKL-KIN' and deductible = 0").join(tiers, ["insurer", "age_subgroup"])
    cheapest = lambda siblings: F.min(F.when(F.col("siblings") == siblings, F.col("premium")))
    large = tiers.where("siblings = '2+'").select("insurer").distinct().withColumn("has_large", F.lit(True))
    children = children.groupBy(*key).agg(cheapest("2+").alias("large"), cheapest("0").alias("only")).join(large, "insurer", "left")
    child = F.when(F.col("has_large"), F.col("large")).otherwise(F.col("only"))
    both = adults.join(children.withColumn("child_premium", child).where("child_premium is not null"), key)
    total = (2 * F.col("adult_premium") + 3 * F.col("child_premium")).cast("decimal(12,2)")
    rank = F.rank().over(Window.partitionBy("canton", "region_no").orderBy("total"))
    return both.withColumn("total", total).select(*key, "adult_premium", "child_premium", "total", rank.alias("rank"))


def cheapest_insurer_per_profile(curated: DataFrame) -> DataFrame:
    """Cheapest insurers (all ties) per profile, canton, region and year."""
    group = [
        "canton",
        "region_no",
        "business_year",
        "age_class",
        "age_subgroup",
        "accident_cover",
        "deductible",
        "tariff_type",
    ]
    per_insurer = curated.groupBy(*group, "insurer").agg(F.min("premium").alias("p"))
    w = Window.partitionBy(*group)
    ranked = per_insurer.withColumn("min_premium", F.min("p").over(w)).withColumn(
        "n_insurers", F.count("*").over(w)
    )
    return (
        ranked.groupBy(*group)
        .agg(
            F.max("n_insurers").alias("n_insurers"),
            F.min("min_premium").alias("min_premium"),
            F.sort_array(F.collect_list(F.when(F.col("p") == F.col("min_premium"), F.col("insurer")))).alias(
                "cheapest"
            ),
        )
    )


def premium_year_over_year(curated: DataFrame) -> DataFrame:
    """Lowest premium per profile key and year against the previous year."""
    key = [
        "insurer",
        "canton",
        "region_no",
        "age_class",
        "age_subgroup",
        "accident_cover",
        "deductible",
        "tariff_type",
    ]
    low = curated.groupBy(*key, "business_year").agg(F.min("premium").alias("premium"))
    w = Window.partitionBy(*key).orderBy("business_year")
    with_prev = low.select(
        *key,
        "business_year",
        "premium",
        F.lag("business_year").over(w).alias("prev_year"),
        F.lag("premium").over(w).alias("premium_prev"),
    ).where(F.col("prev_year") == F.col("business_year") - 1)
    change = (F.col("premium") - F.col("premium_prev")).cast("decimal(11,2)")
    return with_prev.select(
        *key,
        "business_year",
        "premium_prev",
        "premium",
        change.alias("change"),
        (F.lit(100.0) * change.cast("double") / F.col("premium_prev").cast("double")).alias("change_pct"),
    )


def deductible_savings(curated: DataFrame) -> DataFrame:
    """Adult premium at the lowest versus the highest deductible per product."""
    group = ["insurer", "canton", "region_no", "business_year", "accident_cover", "tariff"]
    per_ded = (
        curated.where(F.col("age_class") == "AKL-ERW")
        .groupBy(*group, "deductible")
        .agg(F.min("premium").alias("p"))
    )
    agg = per_ded.groupBy(*group).agg(
        F.min("deductible").alias("low_deductible"),
        F.max("deductible").alias("high_deductible"),
        F.min_by("p", "deductible").alias("premium_low"),
        F.max_by("p", "deductible").alias("premium_high"),
        F.count("*").alias("n_deductibles"),
    )
    return agg.where(F.col("n_deductibles") >= 2).select(
        *group,
        "low_deductible",
        "high_deductible",
        "premium_low",
        "premium_high",
        (F.col("premium_low") - F.col("premium_high")).cast("decimal(11,2)").alias("monthly_difference"),
    )


def insurer_market_coverage(premiums: DataFrame, insurers: DataFrame) -> DataFrame:
    """Where each insurer offers premiums per year, with its registered name."""
    rows = premiums.where(F.col("praemie").isNotNull()).withColumn("_canton", F.upper(strip_ws("kanton")))
    agg = rows.groupBy("versicherer", "gesch_jahr").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("_canton").alias("n_cantons"),
        F.count_distinct("_canton", "region").alias("n_regions"),
        F.count_distinct("tarif").alias("n_tariffs"),
    )
    names = insurer_names(insurers)
    return agg.join(names, agg["versicherer"] == names["nummer"], "left").select(
        "versicherer", "gesch_jahr", "insurer_name", "n_rows", "n_cantons", "n_regions", "n_tariffs"
    )


def premium_conflicts_report(premiums: DataFrame) -> DataFrame:
    """Profile keys listed with more than one distinct premium."""
    key = [
        "versicherer",
        "kanton",
        "region",
        "gesch_jahr",
        "altersklasse",
        "altersuntergruppe",
        "unfalleinschluss",
        "deductible",
        "tarif",
    ]
    rows = premiums.where(F.col("praemie").isNotNull()).withColumn("deductible", deductible_number("franchise"))
    return (
        rows.groupBy(*key)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("praemie").alias("n_distinct"),
            F.min("praemie").alias("min_premium"),
            F.max("praemie").alias("max_premium"),
        )
        .where(F.col("n_distinct") >= 2)
    )


def tariff_type_discount(curated: DataFrame) -> DataFrame:
    """Median ratio of managed-care to base premium per canton and year."""
    key = [
        "insurer",
        "canton",
        "region_no",
        "business_year",
        "age_class",
        "age_subgroup",
        "accident_cover",
        "deductible",
    ]
    per_type = curated.groupBy(*key, "tariff_type").agg(F.min("premium").alias("p"))
    base = F.min(F.when(F.col("tariff_type") == "TAR-BASE", F.col("p"))).over(Window.partitionBy(*key))
    pairs = (
        per_type.withColumn("base", base)
        .where((F.col("tariff_type") != "TAR-BASE") & F.col("base").isNotNull())
        .withColumn("ratio", F.col("p").cast("double") / F.col("base").cast("double"))
    )
    return group_median(pairs, ["canton", "business_year", "tariff_type"], "ratio", "n_pairs", "median_ratio")


def sibling_discount(curated: DataFrame, tiers: DataFrame) -> DataFrame:
    """Median premium ratio of each child subgroup to K1 per insurer and year."""
    key = ["insurer", "canton", "region_no", "business_year", "accident_cover", "deductible", "tariff"]
    per_sub = (
        curated.where((F.col("age_class") == "AKL-KIN") & F.col("age_subgroup").isNotNull())
        .groupBy(*key, "age_subgroup")
        .agg(F.min("premium").alias("p"))
    )
    k1 = F.min(F.when(F.col("age_subgroup") == "K1", F.col("p"))).over(Window.partitionBy(*key))
    ratios = (
        per_sub.withColumn("k1", k1)
        .where((F.col("age_subgroup") != "K1") & F.col("k1").isNotNull())
        .withColumn("ratio", F.col("p").cast("double") / F.col("k1").cast("double"))
    )
    agg = group_median(
        ratios.withColumnRenamed("age_subgroup", "subgroup"),
        ["insurer", "business_year", "subgroup"],
        "ratio",
        "n_keys",
        "median_ratio",
    )
    t = tiers.select(
        F.col("versicherer").alias("insurer"), F.col("gesch_jahr").alias("business_year"), "subgroup", "siblings"
    )
    return agg.join(t, ["insurer", "business_year", "subgroup"], "left").select(
        "insurer", "business_year", "subgroup", "siblings", "n_keys", "median_ratio"
    )


def _adult_base_profile(
    curated: DataFrame,
    business_year: int,
    age_class: str,
    accident_cover: str,
    deductible: int,
    tariff_type: str,
) -> DataFrame:
    return curated.where(
        (F.col("business_year") == business_year)
        & (F.col("age_class") == age_class)
        & (F.col("accident_cover") == accident_cover)
        & (F.col("deductible") == deductible)
        & (F.col("tariff_type") == tariff_type)
    )


def insurer_premium_rank_per_canton(
    curated: DataFrame,
    business_year: int = 2026,
    age_class: str = "AKL-ERW",
    accident_cover: str = "MIT-UNF",
    deductible: int = 300,
    tariff_type: str = "TAR-BASE",
) -> DataFrame:
    """Rank insurers by their lowest premium per canton and region."""
    rows = _adult_base_profile(curated, business_year, age_class, accident_cover, deductible, tariff_type)
    per_insurer = rows.groupBy("canton", "region_no", "insurer").agg(F.min("premium").alias("premium"))
    w = Window.partitionBy("canton", "region_no")
    return per_insurer.select(
        "canton",
        "region_no",
        "insurer",
        "premium",
        F.rank().over(w.orderBy("premium")).cast("int").alias("rank"),
        F.count("*").over(w).alias("n_insurers"),
    )


def premium_rollup_canton_region(
    curated: DataFrame,
    business_year: int = 2026,
    age_class: str = "AKL-ERW",
    accident_cover: str = "MIT-UNF",
    deductible: int = 300,
    tariff_type: str = "TAR-BASE",
) -> DataFrame:
    """Region, canton and national subtotals of one premium profile."""
    rows = _adult_base_profile(curated, business_year, age_class, accident_cover, deductible, tariff_type)
    levels = F.array(
        F.struct(F.lit("region").alias("level"), F.col("canton").alias("c"), F.col("region_no").alias("r")),
        F.struct(F.lit("canton").alias("level"), F.col("canton").alias("c"), F.lit(None).cast("int").alias("r")),
        F.struct(F.lit("all").alias("level"), F.lit(None).cast("string").alias("c"), F.lit(None).cast("int").alias("r")),
    )
    expanded = rows.select("insurer", "premium", F.explode(levels).alias("g")).select(
        "g.level", F.col("g.c").alias("canton"), F.col("g.r").alias("region_no"), "insurer", "premium"
    )
    keys = ["level", "canton", "region_no"]
    agg = expanded.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("insurer").alias("n_insurers"),
        F.min("premium").alias("min_premium"),
        F.max("premium").alias("max_premium"),
    )
    med = group_median(expanded, keys, "premium", "_n", "median_premium").select(
        *[F.col(k).alias(f"_m_{k}") for k in keys], "median_premium"
    )
    on = [agg[k].eqNullSafe(med[f"_m_{k}"]) for k in keys]
    return agg.join(med, on, "left").select(
        "level", "canton", "region_no", "n_rows", "n_insurers", "min_premium", "max_premium", "median_premium"
    )


def tariff_domain_profiles() -> Column:
    """Array of every (age_class, deductible, accident_cover, tariff_type)
    profile of the published domain, as a literal column."""
    profiles = [
        F.struct(
            F.lit(age).alias("age_class"),
            F.lit(ded).alias("deductible"),
            F.lit(acc).alias("accident_cover"),
            F.lit(tar).alias("tariff_type"),
        )
        for age in AGE_CLASSES
        for ded in DEDUCTIBLES[age]
        for acc in ACCIDENT_COVER
        for tar in TARIFF_TYPES
    ]
    return F.array(*profiles)


def profile_grid_fees(curated: DataFrame, cantons: DataFrame) -> DataFrame:
    """Offer counts and price range for every domain profile, canton and year.

    The grid is cantons (a fixed list of 26) x business years present x the
    192 domain profiles; the years are a handful of values, so that tiny
    product is broadcast.  Offers are aggregated first and joined on the full
    profile key.
    """
    keys = ["canton", "business_year", "age_class", "deductible", "accident_cover", "tariff_type"]
    offers = curated.groupBy(*keys).agg(
        F.count("*").alias("n_offers"),
        F.count_distinct("insurer").alias("n_insurers"),
        F.min("premium").alias("min_premium"),
        F.max("premium").alias("max_premium"),
    )
    years = curated.select("business_year").distinct()
    grid = (
        cantons.select(F.col("code").alias("canton"))
        .crossJoin(F.broadcast(years))
        .select("canton", "business_year", F.explode(tariff_domain_profiles()).alias("p"))
        .select("canton", "business_year", "p.*")
    )
    return grid.join(offers, keys, "left").select(
        *keys,
        F.coalesce("n_offers", F.lit(0)).alias("n_offers"),
        F.coalesce("n_insurers", F.lit(0)).alias("n_insurers"),
        "min_premium",
        "max_premium",
    )


def canton_median_premium(
    premiums: DataFrame,
    cantons: DataFrame,
    age_class: str = "AKL-ERW",
    accident_cover: str = "MIT-UNF",
    deductible: int = 300,
    tariff_type: str = "TAR-BASE",
) -> DataFrame:
    """Exact median monthly premium of one profile per canton and year."""
    rows = premiums.where(
        (F.col("altersklasse") == age_class)
        & (F.col("unfalleinschluss") == accident_cover)
        & (F.col("tariftyp") == tariff_type)
        & franchise_matches("franchise", deductible)
        & F.col("praemie").isNotNull()
    )
    codes = F.broadcast(cantons.select(F.col("code").alias("kanton")))
    selected = rows.join(codes, "kanton", "left_semi").withColumnRenamed("kanton", "canton")
    return group_median(selected, ["canton", "gesch_jahr"], "praemie", "n_rows", "median_premium")


def approx_premium_quantiles(premiums: DataFrame, cantons: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Sketch-based deciles and median per canton, year and age class."""
    codes = F.broadcast(cantons.select(F.col("code").alias("kanton")))
    rows = premiums.where(F.col("praemie").isNotNull()).join(codes, "kanton", "left_semi")
    q = F.percentile_approx("praemie", [0.1, 0.5, 0.9], accuracy)
    return (
        rows.groupBy(F.col("kanton").alias("canton"), "gesch_jahr", "altersklasse")
        .agg(F.count("*").alias("n_rows"), q.alias("q"))
        .select(
            "canton",
            "gesch_jahr",
            "altersklasse",
            "n_rows",
            F.col("q")[0].alias("p10"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p90"),
        )
    )


PROFILE_KEY = [
    "insurer",
    "canton",
    "region_no",
    "business_year",
    "age_class",
    "age_subgroup",
    "accident_cover",
    "deductible",
    "tariff_type",
    "tariff",
]


def upsert_premiums(current: DataFrame, release: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge a curated ``release`` into the ``current`` curated table.

    Every profile key of the release replaces all current rows of that key
    (a key may carry several premiums); keys the release does not list are
    kept as they are.  Keys are compared null-safely (a missing subgroup is
    a value of its own).  Returns ``(merged, changes)`` where ``changes``
    has one row per touched key with ``change`` = ``inserted``,
    ``updated`` or ``unchanged`` and the premium lists before and after.
    """
    release_keys = release.select(*PROFILE_KEY).distinct()
    kept = current.join(
        release_keys, [current[c].eqNullSafe(release_keys[c]) for c in PROFILE_KEY], "left_anti"
    )
    merged = kept.unionByName(release.select(*CURATED_COLUMNS))
    before = current.groupBy(*PROFILE_KEY).agg(F.sort_array(F.collect_list("premium")).alias("before"))
    after = release.groupBy(*PROFILE_KEY).agg(F.sort_array(F.collect_list("premium")).alias("after"))
    j = after.join(before, [after[c].eqNullSafe(before[c]) for c in PROFILE_KEY], "left")
    change = (
        F.when(before["before"].isNull(), "inserted")
        .when(before["before"] == after["after"], "unchanged")
        .otherwise("updated")
    )
    changes = j.select(*[after[c] for c in PROFILE_KEY], change.alias("change"), "before", "after")
    return merged, changes
