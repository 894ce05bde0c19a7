"""URL filters that change over time.

Dated list entries become intervals of validity.  An as-of join evaluates
every capture against the entries in force when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from luftgeld.llm.tables import free_names

BLOCK, ALLOW, REMOVED = "block", "allow", "removed"


def entry_intervals(entries: DataFrame) -> DataFrame:
    """(rule, effect, valid_from, valid_to) from dated entries (rule, effect,
    listed_at): an entry holds until the next one for its rule, exclusively.

    ``removed`` ends an entry.  Of several entries at one time, ``block`` holds
    before ``allow`` before ``removed``.  Entries with a null are ignored;
    rules are compared in lower case and without a final slash or dot."""
    known = entries.select(F.regexp_replace(F.lower("rule"), r"[./]+$", "").alias("rule"), "effect", "listed_at").dropna()
    strength = F.when(F.col("effect") == BLOCK, 2).when(F.col("effect") == ALLOW, 1).otherwise(0)
    dated = known.groupBy("rule", "listed_at").agg(F.max_by("effect", strength).alias("effect"))
    until = F.lead("listed_at").over(W.partitionBy("rule").orderBy("listed_at"))
    return dated.withColumn("valid_to", until).where(F.col("effect") != REMOVED).select("rule", "effect", F.col("listed_at").alias("valid_from"), "valid_to")


def url_rules():
    """The rules that can apply to a URL: its host, every parent domain, and
    the host with each leading part of the path."""
    address = F.regexp_replace(F.regexp_replace(F.lower("url"), r"^[a-z][a-z0-9+.-]*://(?:[^/@]*@)?", ""), r"[?#].*$", "")
    host = F.regexp_replace(F.substring_index(address, "/", 1), r"\.?(?::\d*)?$", "")
    labels = F.split(host, r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.filter(F.split(F.regexp_replace(address, r"^[^/]*", ""), "/"), lambda s: s != "")
    paths = F.when(F.size(steps) > 0, F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, 1, i), "/"))))
    return F.array_distinct(F.concat(parents, F.coalesce(paths, F.array().cast("array<string>"))))


def screen_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked`` and ``decided_by`` to captures (url, fetched_at, ...).

    Of the rules in force at that time the longest decides.  Without one, or
    without a URL or time, a capture is not blocked.  Repeated captures stay.

    Intervals are cut at month ends, and captures joined by rule and month, so
    that neither a rule with a long history nor a busy host makes one task
    compare all its captures with all its entries."""
    decision, = free_names(captures, "_decision")
    month = lambda time: F.trunc(time, "MM")
    last = captures.agg(F.max("fetched_at")).first()[0]
    months = F.sequence(month(F.col("valid_from")), month(F.coalesce("valid_to", F.lit(last))), F.expr("interval 1 month"))
    started = entry_intervals(entries).where(F.col("valid_from") <= F.lit(last))
    monthly = started.withColumn("month", F.explode_outer(months)).where("month is not null")
    distinct = captures.select("url", "fetched_at").dropna().distinct()
    asked = distinct.select("url", "fetched_at", F.explode_outer(url_rules()).alias("rule"), month(F.col("fetched_at")).alias("month"))
    decided = (
        asked.join(monthly, ["rule", "month"])
        .where((F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
        .groupBy("url", "fetched_at")
        .agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "effect")).alias(decision))
    )
    return captures.join(decided, ["url", "fetched_at"], "left").select(
        *[F.col(c) for c in captures.columns],
        F.coalesce(F.col(f"{decision}.effect") == BLOCK, F.lit(False)).alias("blocked"),
        F.col(f"{decision}.rule").alias("decided_by"),
    )
