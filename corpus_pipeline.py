"""The corpus pipeline: documents in, training mix out.

Each stage takes (spark, documents, folder of landed tables) and returns the
documents that it keeps; what it returns is written as Parquet and read again
for the next one.  Run it with ``run(spark, folder)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from luftgeld.llm.decontamination import without_benchmark_passages
from luftgeld.llm.language_id import in_known_language
from luftgeld.llm.mixing import mixed_documents
from luftgeld.llm.near_duplicates import without_near_duplicates
from luftgeld.llm.surrogates import surrogate_key, with_surrogates
from luftgeld.llm.tables import read_table, written


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language."""
    return in_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the landed benchmark."""
    return without_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data."""
    return with_surrogates(docs, surrogate_key(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights."""
    return mixed_documents(docs)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the landed documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
