"""Secrets in texts: three fixed forms and strings that look random, found
with Spark expressions only.

Long runs of key characters are scored by two character Markov models, one of
random strings and one of ordinary words and identifiers.  A run is reported where the random
model explains it better by a clear margin.  The models are bigram counts of
labelled samples.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from luftgeld.llm.tables import free_names, read_table

# In this order; ``assign`` needs a value of at least ASSIGN_VALUE characters.
PATTERNS = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
}
ASSIGN_VALUE = 6
RANDOM = "random"
KINDS = [*PATTERNS, RANDOM]

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
LONG_RUN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
# Log-likelihood ratio from which a run counts as random, in nats.
LEAST_RATIO = 10.0
SMOOTHING = 20.0
# The models are fitted on so many random strings and on the words of about so many documents.
RANDOM_STRINGS = 4000
SAMPLE_DOCUMENTS = 2000


def _identifiers(words: Column) -> Column:
    """Paths, file names, names from code and rulers, made of neighbouring words
    and of numbers that depend on them."""

    def made(word: Column, i: Column) -> Column:
        after = lambda n: F.coalesce(F.get(words, i + n), word)
        one, two, three = F.lower(word), F.lower(after(1)), F.lower(after(2))
        number = F.pmod(F.xxhash64(word, i), F.lit(1000)).cast("string")
        year = (F.pmod(F.xxhash64(word, i), F.lit(50)) + 1980).cast("string")
        month = F.lpad((F.pmod(F.xxhash64(i, word), F.lit(12)) + 1).cast("string"), 2, "0")
        forms = [
            F.concat(F.lit("/"), F.concat_ws("/", one, two, three)),
            F.concat_ws("_", one, two, year),
            F.concat(one, F.initcap(two), F.initcap(three)),
            F.concat_ws("/", one, year, month, F.concat_ws("-", two, three)),
            F.concat(F.initcap(one), F.initcap(two), number),
            F.concat_ws("-", one, F.concat(F.lit("v"), number), year, month),
            F.concat_ws("_", F.upper(one), F.upper(two), number),
            F.concat(F.lit("/"), F.concat_ws("/", one, number, F.concat(two, F.initcap(three)))),
            F.concat(F.initcap(one), F.initcap(two), F.initcap(three), F.initcap(after(3))),
            F.repeat(F.substring(F.lit("-=_/+"), F.pmod(F.xxhash64(word, i), F.lit(5)).cast("int") + 1, F.lit(1)), F.lit(8)),
        ]
        choice, form = F.pmod(F.xxhash64(i, word, F.lit(1)), F.lit(len(forms))), F.lit(None)
        for n, one_form in enumerate(forms):
            form = F.when(choice == n, one_form).otherwise(form)
        return form

    return F.transform(words, made)


def labelled_samples(documents: DataFrame) -> DataFrame:
    """(sample, random): hashes written in base 64, in hex and in capitals, and
    the ASCII words of a sample of documents, chosen by a hash of the text, with
    identifiers made of them."""
    spark = documents.sparkSession
    digest = F.unhex(F.sha2(F.concat(F.lit("sample "), F.col("id").cast("string")), 256))
    form = F.when(F.col("id") % 4 == 0, F.lower(F.hex(digest))).when(F.col("id") % 4 == 1, F.conv(F.substring(F.hex(digest), 1, 15), 16, 36))
    strings = spark.range(RANDOM_STRINGS).select(form.otherwise(F.base64(digest)).alias("sample"), F.lit(True).alias("random"))
    total = documents.count()
    chosen = documents.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < 1_000_003 * SAMPLE_DOCUMENTS / max(total, 1))
    words = F.regexp_extract_all("text", F.lit(r"(?<![\w+/=-])[A-Za-z_-]{3,}+(?![\w+/=])"), F.lit(0))
    chosen = chosen.select(words.alias("words")).withColumn("some", F.filter("words", lambda _, i: i % 4 == 0))
    ordinary = F.concat("words", _identifiers(F.col("some")))
    return strings.union(chosen.select(F.explode_outer(ordinary).alias("sample"), F.lit(False).alias("random")).where("sample is not null"))


def _places(run: Column) -> Column:
    """The characters of a run as numbers from 1; others are 0."""
    return F.transform(F.split(run, ""), lambda c: F.call_function("instr", F.lit(ALPHABET), c))


def likelihood_ratios(samples: DataFrame) -> list[float]:
    """For every pair of characters, how much likelier the second follows the
    first in random strings than in ordinary words (natural logarithm)."""
    size = len(ALPHABET) + 1
    places = samples.select("random", _places(F.col("sample")).alias("p")).where(F.size("p") > 1)
    pairs = F.zip_with(F.expr("slice(p, 1, size(p) - 1)"), F.expr("slice(p, 2, size(p) - 1)"), lambda a, b: a * size + b)
    counted = places.select("random", F.explode(pairs).alias("pair")).groupBy("random", "pair").count().collect()
    models = []
    for random in (True, False):
        counts, after, single = [0] * size**2, [0] * size, [1] * size
        for row in counted:
            if row.random == random:
                counts[row.pair] += row["count"]
                after[row.pair // size] += row["count"]
                single[row.pair % size] += row["count"]
        # Rare pairs fall back on how common the second character is.
        expected = [SMOOTHING * n / sum(single) for n in single]
        models.append([math.log((n + expected[i % size]) / (after[i // size] + SMOOTHING)) for i, n in enumerate(counts)])
    return [a - b for a, b in zip(*models)]


def ratio_of(run: Column, ratios: list[float]) -> Column:
    """The log-likelihood ratio of a run of characters."""
    table = F.split(F.lit(" ".join(f"{x:.3f}" for x in ratios)), " ").cast("array<double>")
    size = len(ALPHABET) + 1
    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))
    step = lambda state, place: F.struct(
        place.alias("last"),
        (state["sum"] + F.when(state["last"] >= 0, F.get(table, state["last"] * size + place)).otherwise(0.0)).alias("sum"),
    )
    return F.aggregate(_places(run), start, step, lambda state: state["sum"])


def _matches(kind: str, pattern: str, value: int = 0) -> Column:
    """(start, kind, end, part) of all matches, in code points, the end exclusive.
    ``part`` is the text of group ``value``."""
    order, group = F.lit(KINDS.index(kind)), lambda i: F.regexp_extract_all("text", F.lit(pattern), F.lit(i))
    spans = "array<struct<start:int,kind:int,end:int,part:string>>"
    found = F.arrays_zip(F.split("text", pattern, -1).alias("gap"), group(0).alias("match"), group(value).alias("part"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans"))

    def step(state, x):
        begin = state["at"] + F.length(x["gap"])
        end = begin + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), order.alias("kind"), end.alias("end"), x["part"].alias("part"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.when(x["match"].isNotNull(), F.array(span)).otherwise(F.array().cast(spans))).alias("spans"))

    return F.when(F.col("text").rlike(pattern), F.aggregate(found, start, step, lambda s: s["spans"])).otherwise(F.array().cast(spans))


def _listed(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_secrets(documents: DataFrame, ratios: list[float]) -> DataFrame:
    """Add base_spans and spans, sorted arrays of (start, kind, end, part), to
    (text, ...); kinds are places in KINDS.

    ``base_spans`` holds the fixed forms.  ``spans`` adds random runs that do
    not touch one of these.  Null and empty texts have none."""
    assign = F.when(F.contains("text", F.lit("=")) | F.contains("text", F.lit(":")), _matches("assign", PATTERNS["assign"], 2))
    access = F.when(F.contains("text", F.lit("AKIA")), _matches("access", PATTERNS["access"]))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,part:string>>")
    inner = free_names(documents, "_assign", "_access", "_hex", "_runs")
    found = documents.withColumns(dict(zip(inner, [
        F.filter(F.coalesce(assign, none), lambda s: F.length(s["part"]) >= ASSIGN_VALUE),
        F.coalesce(access, none),
        F.coalesce(_matches("hex", PATTERNS["hex"]), none),
        F.coalesce(_matches(RANDOM, LONG_RUN), none),
    ]))).withColumn("base_spans", F.array_sort(F.concat(*inner[:3])))
    apart = lambda run: ~F.exists("base_spans", lambda s: (s["start"] < run["end"]) & (s["end"] > run["start"]))
    random = F.filter(inner[3], lambda run: apart(run) & (ratio_of(run["part"], ratios) >= LEAST_RATIO))
    return found.withColumn("spans", F.array_sort(F.concat("base_spans", random))).drop(*inner)


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every landed document: counts by form and all places."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(documents, likelihood_ratios(labelled_samples(documents)))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(_listed(F.col("base_spans")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
