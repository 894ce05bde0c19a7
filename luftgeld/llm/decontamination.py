"""Benchmark passages in training documents, found by winnowing.

Of every run of k-word grams as long as a shared passage must at least be,
the gram with the smallest hash is kept as a fingerprint.  A document and a
benchmark item that share such a passage therefore share a fingerprint.
Fingerprints are joined; around each hit the words are compared, so that the
result is exact.

Words are runs of letters and digits; A-Z count as a-z and any character
beyond ASCII is a letter.  A passage is ten consecutive words of an item, or a
whole item that is shorter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luftgeld.llm.tables import broadcast_if_small, read_table, written
from luftgeld.llm.words import ALPHANUMERIC, shingles, word_count, word_hashes

PASSAGE_WORDS = 10
GRAM_WORDS = 5

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(65, 91)}


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").translate(_LOWER))


def fingerprints(words: np.ndarray, passage: int) -> np.ndarray:
    """The winnowed grams of a text, for shared passages of ``passage`` words."""
    if len(words) < passage:
        return np.empty(0, np.uint64)
    gram = min(GRAM_WORDS, passage)
    grams = shingles(words, gram)
    runs = np.lib.stride_tricks.sliding_window_view(grams, passage - gram + 1)
    return np.unique(grams[np.unique(runs.argmin(axis=1) + np.arange(len(runs)))])


def _item_fingerprints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for item, text in zip(batch["item_id"], batch["item"]):
            words = word_hashes(text, ALPHANUMERIC)
            if passage := min(PASSAGE_WORDS, len(words)):
                rows += [(item, passage, int(h)) for h in fingerprints(words, passage).view(np.int64)]
        yield pd.DataFrame(rows, columns=["item_id", "passage", "fingerprint"])


def _document_fingerprints(passages: list[int]):
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = []
            for text in batch["text"]:
                words = word_hashes(text, ALPHANUMERIC)
                kept.append(np.concatenate([fingerprints(words, n) for n in passages]).view(np.int64))
            yield pd.DataFrame({"text_key": batch["text_key"], "fingerprints": pd.Series(kept, dtype=object)})

    return found


@lru_cache(maxsize=4096)
def _item(text: str) -> tuple[int, frozenset, np.ndarray]:
    words = words_of(text)
    passage = min(PASSAGE_WORDS, len(words))
    windows = frozenset(tuple(words[i : i + passage]) for i in range(len(words) - passage + 1))
    return passage, windows, fingerprints(word_hashes(text, ALPHANUMERIC), passage)


def covered_words(text: str, items: list[str]) -> tuple[int, list[bool]]:
    """The number of words inside passages of the items, and which items occur."""
    words, hashes = words_of(text), word_hashes(text, ALPHANUMERIC)
    hit, occurs = np.zeros(len(words), bool), []
    for item in items:
        passage, windows, marks = _item(item)
        gram = min(GRAM_WORDS, passage)
        seeds = np.flatnonzero(np.isin(shingles(hashes, gram), marks))
        around = np.unique((seeds[:, None] - np.arange(passage - gram + 1)).ravel())
        starts = [i for i in around if 0 <= i <= len(words) - passage and tuple(words[i : i + passage]) in windows]
        for i in starts:
            hit[i : i + passage] = True
        occurs.append(bool(starts))
    return int(hit.sum()), occurs


def _extended(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for key, text, ids, items in zip(batch["text_key"], batch["text"], batch["item_ids"], batch["items"]):
            hit, occurs = covered_words(text, list(items))
            if hit:
                rows.append((key, hit, sorted({i for i, there in zip(ids, occurs) if there})))
        yield pd.DataFrame(rows, columns=["text_key", "n_hit", "item_ids"])


def _text_key():
    return F.unhex(F.md5("text"))


def contaminated_texts(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(text_key, n_hit, item_ids) for each distinct text that holds a passage
    of the benchmark; the key is the binary MD5 of the text."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.col("text").alias("item"))
    items = items.where("item is not null").distinct()
    marks = written(items.mapInPandas(_item_fingerprints, "item_id string, passage int, fingerprint long"), "benchmark-fingerprints")
    passages = [r.passage for r in marks.select("passage").distinct().collect()]  # ten lengths at most
    texts = documents.where("text is not null").select(_text_key().alias("text_key"), "text")
    if not passages:
        return texts.limit(0).selectExpr("text_key", "0L as n_hit", "array('') as item_ids")
    found = texts.mapInPandas(_document_fingerprints(passages), "text_key binary, fingerprints array<long>")
    hits = (
        found.select("text_key", F.explode("fingerprints").alias("fingerprint"))
        .join(broadcast_if_small(marks.select("item_id", "fingerprint").distinct()), "fingerprint")
        .select("text_key", "item_id")
        .distinct()
        .join(items, "item_id")
        .groupBy("text_key")
        .agg(F.collect_list(F.struct("item_id", "item")).alias("found"))
        .select("text_key", F.col("found.item_id").alias("item_ids"), F.col("found.item").alias("items"))
    )
    return texts.join(hits, "text_key").mapInPandas(_extended, "text_key binary, n_hit long, item_ids array<string>").distinct()


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For every row of (doc_id, text, ...): its words, those inside benchmark
    passages, and the items found.

    ``items_sha256`` is the digest of the item ids, sorted as strings and joined
    by commas.  A null text has no words.  An item without words is never
    found, one without an id has the empty id, and items that share an id count
    once.  Repeated documents stay repeated."""
    found = contaminated_texts(documents, benchmark)
    return (
        documents.select("doc_id", _text_key().alias("text_key"), word_count("text", ALPHANUMERIC).alias("n_words"))
        .join(found, "text_key", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
            F.sha2(F.coalesce(F.array_join("item_ids", ","), F.lit("")), 256).alias("items_sha256"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    found = contaminated_texts(documents, benchmark).select(F.col("text_key").alias("_contaminated"))
    found = broadcast_if_small(written(found, "contaminated-texts"))
    return documents.join(found, F.unhex(F.md5(documents["text"])) == found["_contaminated"], "left_anti")


def benchmark_overlap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every landed document."""
    return benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
