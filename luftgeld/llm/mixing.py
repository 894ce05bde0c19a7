"""Mixing of text sources towards target weights.

Sizes are counted per source over all documents.  A source's repetition rate
is its target over its size.  Each document is taken floor(rate) times and
once more with a probability equal to the fraction, drawn from a hash of its
id and text, so that every run takes the same copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from luftgeld.llm.tables import broadcast_if_small, free_names, read_table, written
from luftgeld.llm.words import SPACED, word_count

# Weights of the sources in the order of their names, repeated as needed.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3


def text_size():
    """Words between white space; null has none."""
    return word_count("text", SPACED)


def source_targets(documents: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target) for every source, null included.

    The targets share the size of all documents by weight.  None exceeds
    ``most_repeats`` times its source; what is left over goes to the others by
    weight.  Sources count in code point order, null last.  The windows run
    over one row per source."""
    sizes = documents.select("source", text_size().alias("size")).groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(W.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights) + 1)
    capped = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(most_repeats)))
    # Sources reach their limit in the order of limit over weight.  With those
    # before a source at their limit, the rest shares what is left; the highest
    # such share per weight is the one at which everything is dealt out.
    order = W.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    before = F.coalesce(F.sum("most").over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, W.unboundedFollowing))
    share = (F.sum("source_size").over(order.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)) - before) / open_weight
    level = F.max("share").over(order.rowsBetween(W.unboundedPreceding, W.unboundedFollowing))
    return capped.withColumn("share", share).select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def with_copies(documents: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """The documents with three more columns: ``_source_size``, ``_target`` and the
    number of ``_copies`` that the mix takes.  Their names get underscores added
    where the documents have such columns.

    Rows that share both id and text are drawn alike; others, also with null or
    repeated ids, are drawn apart.  A source without words is not taken."""
    source, size, target, copies = free_names(documents, "_source", "_source_size", "_target", "_copies")
    targets = written(source_targets(documents, weights, most_repeats), "source-targets")
    targets = targets.toDF(source, size, target)
    rate = F.when(F.col(size) > 0, F.col(target) / F.col(size)).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.coalesce("doc_id", F.lit(-1)), "text"), 11) / F.lit(float(2**53))
    return documents.join(broadcast_if_small(targets), F.col("source").eqNullSafe(F.col(source))).select(
        *[documents[c] for c in documents.columns],
        size,
        target,
        (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("int").alias(copies),
    )


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: every document once per copy, with its columns."""
    taken = with_copies(documents)
    copy, = free_names(documents, "_copy")
    copies = F.explode(F.array_repeat(F.lit(0), F.col(taken.columns[-1]))).alias(copy)
    return taken.select(*documents.columns, copies).select(documents.columns)


def mixing_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every landed document the mix takes."""
    documents = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    taken = with_copies(documents).withColumn("size", text_size())
    return taken.select(
        "doc_id", "size", F.col("_source_size").alias("source_size"), F.col("_target").alias("target"), (F.col("size") * F.col("_copies")).alias("taken")
    )
