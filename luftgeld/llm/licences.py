"""Licence scan by canonical digest, in Spark expressions only.

Whole texts, and each line as a text of its own, are brought to a canonical
form: lower case, no punctuation, no copyright lines, one spelling, no names of
holders.  Their digests are joined with those of known licence texts: short
notices and the full texts in the folder licence_texts.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from luftgeld.llm.tables import read_table

# Licence identifiers with the notices and texts that state them.
KNOWN_LICENCES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    (
        "0BSD",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."
        "\n\nTHE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL"
        " IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,"
        " INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN"
        " ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF"
        " THIS SOFTWARE.",
    ),
]

# Spellings that mean the same, as pattern and replacement.
SPELLINGS = [("licenc", "licens"), ("sub licens", "sublicens"), ("merchantibility", "merchantability"), ("per cent", "percent"), ("copyright owner", "copyright holder")]
# Where the terms of short licences begin; titles and copyright notices stand before it.
TERMS = "permission is hereby granted|permission to use|redistribution and use in source"
# Parts of a canonical form that differ between copies of one licence, as pattern and replacement.
PARTS = [
    (rf"^.{{0,200}}?(?={TERMS})", ""),
    (r" (?:\d|[a-d]|[iv]+) (?=redistributions (?:of|in) |neither the name |the names? of )", " "),
    (r"neither the names? of .{1,150}? nor the names? of (?:its|their|the|any) contributors", "neither holder nor contributors"),
    (r"software is provided by .{1,150}? as is", "software is provided by the holder as is"),
    (r"in no event shall .{1,150}? be liable", "in no event shall the holder be liable"),
    (r" (?:51 franklin st(?:reet)?|59 temple pl(?:ace)?|675 mass ave)(?: fifth floor| suite \d+)? (?:boston|cambridge) ma \d{5}(?: \d{4})?(?: usa)?| https? (?:www )?fsf org", ""),
]
# Every licence text has one of these, whatever its punctuation or spelling.
STEMS = ("licen", "permission", "redistribut", "warrant")


def _has_stem(text: Column) -> Column:
    found = F.lit(False)
    for stem in STEMS:
        found = found | F.contains(F.lower(text), F.lit(stem))
    return found


def canonical(text: Column) -> Column:
    """The form in which texts that state the same licence are equal."""
    form = F.regexp_replace(F.lower(text), f"(?={TERMS})", "\n")
    # A longer line is a text without line breaks, not a notice.
    form = F.regexp_replace(form, r"(?m)^.{0,300}(?:copyright|©|\(c\)).{0,300}\d{4}.{0,300}$|^\W*all rights reserved\W*$", " ")
    form = F.trim(F.regexp_replace(form, r"[^\p{L}\p{N}]+", " "))
    for other, one in SPELLINGS:
        form = F.replace(form, F.lit(other), F.lit(one))
    for pattern, one in PARTS:
        form = F.regexp_replace(form, pattern, one)
    return F.trim(form)


def licence_texts() -> list[tuple[str, str]]:
    """(licence, text) of the full texts, also without what follows the terms,
    with the notice at their end filled in, and without line breaks."""
    found = []
    for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")):
        text = path.read_text("utf-8")
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        forms = {text, terms, terms + end, text.replace("Copyright [yyyy] [name of copyright owner]", "")}
        found += [(path.stem, form) for one in forms for form in (one, " ".join(one.split()))]
    return found


def licence_digests(spark: SparkSession, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """(digest, licence) of known texts; one that lacks every stem is refused,
    as the scan would not look at it."""
    known = [*KNOWN_LICENCES, *licence_texts()] if known is None else known
    if bad := [name for name, text in known if not any(stem in text.lower() for stem in STEMS)]:
        raise ValueError(f"no stem of a licence text in {bad}")
    texts = spark.createDataFrame(known, "licence string, known string")
    return texts.select(F.sha2(canonical(F.col("known")), 256).alias("digest"), "licence").distinct()


def scan_licences(documents: DataFrame, digests: DataFrame) -> DataFrame:
    """(doc_id, licences, whole_text) for every row of (doc_id, text, ...):
    the licences stated, sorted and joined by commas, and whether one is
    stated by the text as a whole rather than by a line of it.

    Null, empty and other texts without a licence have '' and false."""
    text_key = F.unhex(F.md5("text"))
    units = F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), F.col("text").alias("unit"))),
        F.transform(F.filter(F.split("text", "\n"), _has_stem), lambda line: F.struct(F.lit(False).alias("whole"), line.alias("unit"))),
    )
    texts = documents.where(_has_stem(F.col("text"))).select(text_key.alias("text_key"), F.explode_outer(units).alias("part"))
    digest = F.sha2(canonical(F.col("part.unit")), 256)
    stated = (
        texts.select("text_key", F.col("part.whole").alias("whole"), digest.alias("digest"))
        .join(digests, "digest")
        .groupBy("text_key")
        .agg(F.array_join(F.array_sort(F.collect_set("licence")), ",").alias("licences"), F.max("whole").alias("whole_text"))
    )
    return documents.select("doc_id", text_key.alias("text_key")).join(stated, "text_key", "left").select(
        "doc_id", F.coalesce("licences", F.lit("")).alias("licences"), F.coalesce("whole_text", F.lit(False)).alias("whole_text")
    )


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every landed document states."""
    return scan_licences(read_table(spark, folder, "documents"), licence_digests(spark))
