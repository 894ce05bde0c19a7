"""Spelling variants: words of a corpus that are one edit apart.

The words form a trie, held as a table of edges.  A frontier of states (word,
position, node, edits) is joined with the edges of one level after the other:

* A state without an edit stands on the word's own path.  It may follow the edge
  of another letter (a letter replaced), or skip its letter and follow the next
  one (a letter deleted).
* A state with an edit follows its next letter only.
* One that reaches the end of a word has found a neighbour.

Inserted letters are the deletions of the longer word.  Words that differ in one
place share the first or the last half of their letters.  So the trie is built of
the words and of the reversed words, and edits start at the middle: few words
share so much, and the wide top of the trie is never searched.  Each edge has a
Bloom filter of the endings that follow it; a state whose ending is not among
them is dropped at once.

The search takes a round per letter.  Words of LONG letters or more, such as
encoded data, are instead joined on what is left when one letter is deleted.
"""

from __future__ import annotations

from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from luftgeld.llm.tables import written

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 5
MIN_COUNT = 3
LONG = 64
# Stands behind the last letter of every path.
END = "."

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, word) for every maximal run of Latin letters in the texts, with
    A-Z in lower case.  Null and empty texts give none."""
    runs = documents.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"({LETTERS})"), F.lit(1))).alias("run"))
    plain = F.octet_length("run") == F.length("run")
    return runs.select("doc_id", F.when(plain, F.lower("run")).otherwise(F.translate("run", _UPPER, _LOWER)).alias("word"))


def _letter(path: str, at: Column | int) -> Column:
    """The code point at a place, from 0; 0 beyond the end."""
    return F.ascii(F.substring(path, at + F.lit(1), F.lit(1)))


def _ending(path: str, at: Column | int) -> Column:
    """One of 64 bits for all that follows from a place on."""
    hashed = F.xxhash64(F.substring(path, at + F.lit(1), F.lit(LONG + 1)))
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(hashed, F.lit(64)).cast("int"))


def _paths(words: DataFrame, depth: int) -> DataFrame:
    """The words whose search reaches a depth, once as they are and once
    reversed, with their node there."""
    reached = words.where(F.lit(depth).between(F.floor((F.length("word") - 1) / 2), F.length("word")))
    both = F.explode(F.array(F.struct(F.lit(0).alias("way"), F.concat("word", F.lit(END)).alias("path")), F.struct(F.lit(1).alias("way"), F.concat(F.reverse("word"), F.lit(END)).alias("path"))))
    paths = reached.select("word", "n", both.alias("p")).select("word", "n", "p.way", "p.path")
    return paths.withColumn("node", F.xxhash64("way", F.substring("path", 1, depth)))


def _edges(paths: DataFrame, depth: int) -> DataFrame:
    """The edges below the nodes of a depth.  An edge to the end has its word."""
    at = F.lit(depth)
    edges = paths.select(
        "node",
        _letter("path", at).alias("letter"),
        F.xxhash64("way", F.substring("path", 1, depth + 1)).alias("child"),
        _ending("path", at + 1).alias("endings"),
        F.when(F.length("path") == depth + 1, F.struct("word", "n")).alias("target"),
    )
    return edges.repartition("node").groupBy("node", "letter").agg(F.min("child").alias("child"), F.bit_or("endings").alias("endings"), F.max("target").alias("target"))


def _step(states: DataFrame, edges: DataFrame) -> DataFrame:
    """The states one level further down that can still end with one edit."""
    at = F.col("position")
    seeking = states.select(
        *["word", "n", "path", "position", "node", "edits"],
        _letter("path", at).alias("next"),
        _ending("path", at + 1).alias("rest"),
        _letter("path", at + 1).alias("after"),
        _ending("path", at + 2).alias("rest_after"),
    )
    can_end = lambda rest: F.col("endings").bitwiseAND(F.col(rest)) != 0
    follows = (F.col("edits") == 1) & (F.col("letter") == F.col("next")) & can_end("rest")
    # Of two words that differ in a letter, the one with the larger letter searches.
    replaces = (F.col("edits") == 0) & (F.col("letter") != ord(END)) & (F.col("letter") < F.col("next")) & can_end("rest")
    # Of equal letters in a row, only the last is deleted.
    deletes = (F.col("edits") == 0) & (F.col("letter") == F.col("after")) & (F.col("next") != F.col("after")) & can_end("rest_after")
    met = seeking.join(edges, "node").where(follows | replaces | deletes)
    further = F.explode(F.array_compact(F.array(F.when(follows | replaces, at + 1), F.when(deletes, at + 2))))
    return met.select("word", "n", "path", further.alias("position"), F.col("child").alias("node"), F.lit(1).alias("edits"), "target")


def _trie_neighbours(words: DataFrame, shortest: int, longest: int) -> DataFrame:
    """(word, n, target) for words that are one edit apart, once or more."""
    found, carried = [], None
    for depth in range((shortest - 1) // 2, longest + 1):
        paths = _paths(words, depth)
        states = paths.select("word", "n", "path", F.lit(depth).alias("position"), "node", F.lit(0).alias("edits"))
        if carried is not None:
            states = states.union(carried)
        stepped = written(_step(states, _edges(paths, depth)), "variant-states")
        found.append(stepped.where("target is not null").select("word", "n", "target"))
        carried = stepped.where("target is null").drop("target")
    return reduce(DataFrame.union, found)


def _long_neighbours(words: DataFrame) -> DataFrame:
    """The same for long words: two that are one edit apart have a form in
    common if each is taken as it is and with any one letter deleted."""
    without = lambda i: F.xxhash64(F.concat(F.substring("word", F.lit(1), i), F.substring("word", i + 2, F.length("word"))))
    forms = F.array_distinct(F.concat(F.array(F.xxhash64("word")), F.transform(F.sequence(F.lit(0), F.length("word") - 1), without)))
    formed = words.select("word", "n", F.explode(forms).alias("form"))
    other = formed.select("form", F.struct("word", "n").alias("target"))
    return formed.join(other, "form").where(F.col("word") < F.col("target.word")).select("word", "n", "target")


def neighbours(words: DataFrame) -> DataFrame:
    """(word, n, near) for the distinct words (word, n) that have others at one
    edit; ``near`` lists these as (less, word), less being minus their n."""
    shortest, longest = words.select(F.length("word").alias("n")).agg(F.min("n"), F.max("n")).first()
    if longest is None:
        shortest = longest = 1
    pairs = _trie_neighbours(words.where(F.length("word") < LONG), min(shortest, LONG - 1), min(longest, LONG - 1))
    if longest >= LONG:
        pairs = pairs.union(_long_neighbours(words.where(F.length("word") >= LONG - 1)))
    # Hashes stand for nodes, so what is found is checked letter by letter.
    pairs = pairs.where(F.levenshtein("word", "target.word", 1) == 1)
    entry = lambda n, word: F.struct((-F.col(n)).alias("less"), F.col(word).alias("word"))
    one = pairs.select("word", "n", entry("target.n", "target.word").alias("near"))
    two = pairs.select("target.word", "target.n", entry("n", "word").alias("near"))
    return one.union(two).groupBy("word", "n").agg(F.collect_set("near").alias("near"))


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """(word, root) for the words of (word, form), root being where the forms
    lead.  A form is at least twice as frequent as its word, so a chain has at
    most log2(most) steps; each pass doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(int(log2(log2(most + 1) + 1)) + 1):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        roots = written(roots, "variant-roots")
    return roots


def spelling_variants(runs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every frequent word of ``runs``,
    a table with one row and a column ``word`` per occurrence.

    ``n_near`` counts the frequent words one edit away.  ``form`` is the most
    frequent of them (of equals the first by code point) if it is at least twice
    as frequent as the word, else null.  ``root`` is where forms lead, the word
    itself if it has none.  Null words do not count; an empty table gives none."""
    counted = runs.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    words = written(counted.where(F.col("n") >= min_count), "frequent-words")
    best = F.array_min("near")
    near = neighbours(words).select("word", F.size("near").cast("long").alias("n_near"), best["word"].alias("form"), (-best["less"]).alias("form_n"), "n")
    leads = F.col("form_n") >= 2 * F.col("n")
    near = written(near.select("word", "n_near", *[F.when(leads, F.col(c)).alias(c) for c in ("form", "form_n")]), "word-neighbours")
    most = words.agg(F.max("n")).first()[0] or 1
    roots = _roots(near.where("form is not null"), most)
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"
    )
