"""Jaccard join of documents on their word shingles.

Two documents link when their sets of word shingles reach a Jaccard
similarity.  The join loses no such pair:

* Shingles are hashed into numbered segments; how many depends on the size
  band of the set.  Two linked sets of about n shingles differ in at most
  d = n * (1 - t) / t of them, and so in at most d segments.  In any fixed
  order of segments with their content, the first segment that both sets have
  is therefore among the first d + 1 of either.  Under these a set is indexed.
* That order is one of cost.  Segments with several shingles come first, as
  hardly any other text has the same; then single shingles.  Shingles that
  many documents share take no part.
* An equal segment takes one index row.  Where a set has too few segments, it
  is also indexed with one shingle deleted from each, which takes a row per
  shingle and covers a difference of two.  Where that is too little as well,
  it is also indexed under its first d + 1 single shingles, of which those that
  many documents share come last.
* Sets that share an index entry are compared with its smallest member only.
  Those that link with it are connected and need no comparison among
  themselves.  The others go through the same round once more.  Those that are
  near the centre, but do not link with it, are then compared with two of the
  sets that do.  Only what is still not connected is compared pair by pair,
  unless it is out of reach, as Jaccard distance is a metric.  This happens in
  tiles within tasks, which only pairs leave that may link.
* A comparison starts with parity sketches, whose size grows with the set, so
  that they are as sharp for long texts.  These differ in no more bits than the
  sets differ in shingles and rule pairs out safely.  The shingles of the
  remaining pairs are compared exactly.

Exact copies have the same set and count as one throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from luftgeld.llm.components import connected_components
from luftgeld.llm.tables import broadcast_if_small, read_table, small_batches, written
from luftgeld.llm.words import SPACED, mix, shingles, word_hashes

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75

# Segments per shingle of the largest set of a size band, which reaches from
# one power of two to the next.  At this density a set has enough of them even
# if many documents share two fifths of it.
SEGMENTS = 0.8
# A sketch has more than two bits per shingle, and at least so many.
SKETCH_BITS = 1024
ROUNDS = 2
# The sets of an entry are compared in tiles of about so many.
TILE_SETS = 500
# Pairs are compared in parts of so many numbers.
PAIR_LONGS = 1 << 20
# Sets of an entry that ask whether they link with those held; equals do both.
ASKING, HELD, EQUAL = 1, 0, 2
# A set carries so many of its entries, to tell whether a pair has met before.
FIRST_ENTRIES = 8
# Shingles are counted in blocks of so many; one in at least COMMON_SHARE of a
# block's documents counts as common.  This only steers the allocation.
COUNT_BLOCK = 1 << 21
COMMON_SHARE = 0.001

_SEGMENT, _SINGLE = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xE7037ED1A0B428DB)
NO_ENTRY = np.iinfo(np.int64).max
_BAND = np.arange(32, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F)


def shingle_set(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingles of a text as sorted hashes."""
    return np.unique(shingles(word_hashes(text, SPACED), words))


def set_key(hashes: np.ndarray) -> int:
    """A 64-bit key that equal sets share."""
    return int(mix(mix(hashes).sum(keepdims=True) + np.uint64(len(hashes))).view(np.int64)[0])


def parity_sketch(hashes: np.ndarray) -> np.ndarray:
    """One bit per residue class of hashes: whether an odd number falls there.
    The number of bits is a power of two; the halves of a sketch combine to the
    sketch of half the size by exclusive or."""
    bits = max(SKETCH_BITS, 2 << len(hashes).bit_length())
    odd = np.bincount((hashes >> np.uint64(32)).astype(np.int64) % bits, minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _common_rows(block: list[np.ndarray]) -> pd.DataFrame:
    tokens, count = np.unique(np.concatenate(block), return_counts=True)
    often = count >= max(4, COMMON_SHARE * len(block))
    return pd.DataFrame({"doc_id": None, "text_hash": None, "n_shingles": -count[often], "set_id": tokens[often].view(np.int64), "sketch": None})


def _describe(words: int):
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block: dict[int, np.ndarray] = {}
        held = 0
        for batch in small_batches(batches):
            sizes, keys, sketches = [], [], []
            for text in batch["text"]:
                found = shingle_set(text, words)
                sizes.append(len(found))
                keys.append(set_key(found) if len(found) else None)
                sketches.append(parity_sketch(found))
                if len(found) and keys[-1] not in block:
                    block[keys[-1]] = found
                    held += len(found)
                if held >= COUNT_BLOCK:
                    yield _common_rows([*block.values()])
                    block, held = {}, 0
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "n_shingles": sizes, "set_id": pd.array(keys, "Int64"), "sketch": pd.Series(sketches, dtype=object, index=batch.index)})
        if block:
            yield _common_rows([*block.values()])

    return sets


def index_entries(hashes: np.ndarray, common: np.ndarray, percent: int = SIMILARITY_PERCENT) -> np.ndarray:
    """The index entries of a set; sets that link have one in common."""
    size = len(hashes)
    need = size * (100 - percent) // percent + 1
    rare = hashes
    if len(common):
        rare = hashes[common[np.minimum(np.searchsorted(common, hashes), len(common) - 1)] != hashes]
    entries = []
    for band in {size.bit_length(), (-(-size * percent // 100)).bit_length()}:
        covered = 0
        if len(rare):
            segment = (rare >> np.uint64(8)) % np.uint64(SEGMENTS * 2**band + 1)
            order = np.argsort(segment, kind="stable")
            segment, members = segment[order], rare[order]
            first = np.flatnonzero(np.concatenate(([True], segment[1:] != segment[:-1])))
            place = segment * _SEGMENT + _BAND[band]
            sums = np.add.reduceat(members, first)
            equal = mix(sums + place[first])
            lengths = np.diff(np.append(first, len(members)))
            if len(first) >= need:
                entries.append(equal[np.argsort(lengths == 1, kind="stable")[:need]])
                continue
            several = np.repeat(lengths > 1, lengths)
            entries += [equal, mix(np.repeat(sums, lengths) - members + place)[several]]
            covered = np.minimum(lengths, 2).sum()
        if covered < need:
            single = np.concatenate([rare, np.setdiff1d(hashes, rare, assume_unique=True)])[:need]
            entries.append(mix(single + _SINGLE))
    return np.unique(np.concatenate(entries))


def _index(common, words: int, percent: int):
    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in small_batches(batches):
            keys, found = [], []
            for text in batch["text"]:
                hashes = shingle_set(text, words)
                if len(hashes) and (key := set_key(hashes)) not in seen:
                    seen.add(key)
                    keys.append(key)
                    found.append(index_entries(hashes, common.value, percent).view(np.int64))
            yield pd.DataFrame({"set_id": pd.Series(keys, dtype="int64"), "entries": pd.Series(found, dtype=object)})

    return entries


def _members(words: int):
    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_batches(batches):
            # An id may be repeated with another text, so the key decides.
            found = [shingle_set(text, words) for text in batch["text"]]
            right = np.array([len(x) > 0 and set_key(x) == key for key, x in zip(batch["set_id"], found)], bool)
            members = pd.Series([x.view(np.int64) for x in found], dtype=object)
            yield pd.DataFrame({"set_id": batch["set_id"].to_numpy(), "members": members})[right]

    return members


def _centred(members: DataFrame) -> DataFrame:
    """The entries (entry, set_id) of more than one set, with their smallest.

    Copies share most of their entries.  Entries of the same sets are one: each is
    named for its sets.  Should two names clash, more sets are compared, not less."""
    same = W.partitionBy("entry")
    name = F.bit_xor(F.xxhash64("set_id")).over(same).alias("entry")
    centred = members.select(name, "set_id", F.min("set_id").over(same).alias("centre"), F.max("set_id").over(same).alias("last"))
    return centred.where("centre < last").select("entry", "set_id", "centre").distinct()


def _different_bits(a: str, b: str) -> Column:
    """The number of bits in which two sketches differ.  One of twice the size
    is halved first; beyond that the sizes of the sets tell them apart."""
    half = lambda x: F.expr(f"zip_with(slice({x}, 1, size({x}) div 2), slice({x}, size({x}) div 2 + 1, size({x}) div 2), (x, y) -> x ^ y)")
    count = lambda x, y: F.aggregate(F.zip_with(x, y, lambda i, j: F.bit_count(i.bitwiseXOR(j))), F.lit(0), lambda n, i: n + i)
    size_a, size_b = F.size(a), F.size(b)
    return (
        F.when(size_a == size_b, count(a, b))
        .when(size_a == 2 * size_b, count(half(a), b))
        .when(size_b == 2 * size_a, count(a, half(b)))
        .otherwise(0)
    )


def _sketched(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) with the least distance that their sketches and sizes
    allow, and whether they may link at that."""
    side = lambda name: sets.select(F.col("set_id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}"))
    apart, total = F.greatest(_different_bits("sketch_a", "sketch_b"), F.abs(F.col("n_a") - F.col("n_b"))), F.col("n_a") + F.col("n_b")
    compared = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", apart.alias("apart"), total.alias("total"))
    return compared.select(
        "a",
        "b",
        (2 * F.col("apart") / (F.col("total") + F.col("apart"))).alias("distance"),
        ((100 + percent) * F.col("apart") <= (100 - percent) * F.col("total")).alias("may_link"),
    )


def _met_before(entry: np.ndarray, of_a: np.ndarray, of_b: np.ndarray) -> np.ndarray:
    """Whether two sets share one of their first entries below this one."""
    earlier = np.where(of_a < entry[:, None], of_a, NO_ENTRY)
    return ((earlier[:, :, None] == of_b[:, None, :]) & (earlier != NO_ENTRY)[:, :, None]).any(axis=(1, 2))


def _pairs_in(entry, side, set_id, root, n, sketches, first, percent: int) -> Iterator[np.ndarray]:
    """The pairs of sets in a cell that are not connected and may link, but for
    those that another entry yields."""
    most = lambda apart, total: (100 + percent) * apart <= (100 - percent) * total
    open_pairs = (side != HELD)[:, None] & (side != ASKING)[None, :] & (root[:, None] != root[None, :])
    order = np.arange(len(side))
    open_pairs &= (side != EQUAL)[:, None] | (order[:, None] < order[None, :])
    first = np.stack([np.pad(x, (0, FIRST_ENTRIES - len(x)), constant_values=NO_ENTRY) for x in first])
    a, b = np.nonzero(open_pairs & most(np.abs(n[:, None] - n[None, :]), n[:, None] + n[None, :]))
    longs = np.array([len(sketch) for sketch in sketches])
    common = np.minimum(longs[a], longs[b])
    for size in np.unique(common):
        x, y = a[common == size], b[common == size]
        used = np.union1d(x, y)
        # A larger sketch is halved until it has the size of the other.
        table = np.stack([np.bitwise_xor.reduce(sketches[i].reshape(-1, size)) for i in used]).view(np.uint64)
        x_row, y_row = np.searchsorted(used, x), np.searchsorted(used, y)
        for start in range(0, len(x), step := max(1, PAIR_LONGS // size)):
            part = slice(start, start + step)
            apart = np.bitwise_count(table[x_row[part]] ^ table[y_row[part]]).sum(axis=1, dtype=np.int64)
            near = most(apart, n[x[part]] + n[y[part]])
            near_x, near_y = x[part][near], y[part][near]
            new = ~_met_before(entry[near_x], first[near_x], first[near_y])
            yield np.stack([set_id[near_x[new]], set_id[near_y[new]]])


def _compare(percent: int):
    """Compare the sets of each cell; the rows of a cell follow each other."""

    def pairs(rows: pd.DataFrame) -> pd.DataFrame:
        cell = rows["cell"].to_numpy()
        columns = [rows[c].to_numpy() for c in ("entry", "side", "set_id", "root", "n_shingles", "sketch", "first")]
        ends = np.append(np.flatnonzero(cell[1:] != cell[:-1]) + 1, len(cell)) if len(cell) else []
        found, start = [np.empty((2, 0), np.int64)], 0
        for end in ends:
            found += _pairs_in(*[column[start:end] for column in columns], percent)
            start = end
        found = np.sort(np.concatenate(found, axis=1), axis=0)
        return pd.DataFrame({"a": found[0], "b": found[1]}).drop_duplicates()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch])
            open_cell = rows["cell"] == rows["cell"].iloc[-1]
            held = rows[open_cell]
            yield pairs(rows[~open_cell])
        if held is not None:
            yield pairs(held)

    return compare


def _near_in_groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that their sketches let link, among ``members``
    (entry, side, set_id, root): within an entry, those that ask with those held,
    and equals with each other.

    A large entry is dealt into tiles.  Each pair of tiles is a cell that one task
    compares; only pairs that may link leave it.  Near sets share many entries, but
    nearly always their smallest common one is among the first of both, and only
    there the pair is put out."""
    same = W.partitionBy("entry")
    apart = members.select("*", (F.min("root").over(same) < F.max("root").over(same)).alias("open"), F.count("*").over(same).alias("n")).where("open")
    apart = written(apart.drop("open"), "open-entries")
    ranked = apart.select("set_id", "side", "entry", F.row_number().over(W.partitionBy("set_id", "side").orderBy("entry")).alias("rank"))
    first = ranked.where(F.col("rank") <= FIRST_ENTRIES).groupBy("set_id", "side").agg(F.collect_list("entry").alias("first"))

    tiles = F.ceil(F.col("n") / TILE_SETS)
    other = F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1))
    tiled = apart.select("entry", "side", "set_id", "root", F.pmod(F.xxhash64("set_id"), tiles).alias("own"), other.alias("other"))
    # Equals of two tiles: those of the lower one ask.
    own_first = (F.col("side") == ASKING) | ((F.col("side") == EQUAL) & (F.col("own") <= F.col("other")))
    cell = F.when(own_first, F.xxhash64("entry", "own", "other")).otherwise(F.xxhash64("entry", "other", "own"))
    role = F.when((F.col("side") == EQUAL) & (F.col("own") != F.col("other")), F.when(own_first, ASKING).otherwise(HELD)).otherwise(F.col("side"))
    cells = tiled.join(first, ["set_id", "side"]).select(cell.alias("cell"), "entry", role.alias("side"), "set_id", "root", "first")
    dealt = cells.join(sets.select("set_id", "n_shingles", "sketch"), "set_id").repartition("cell").sortWithinPartitions("cell")
    return dealt.mapInPandas(_compare(percent), "a long, b long").distinct()


def _linked(pairs: DataFrame, sets: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the written pairs (a, b) that link, by their shingles."""
    wanted = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "set_id").join(sets, "set_id")
    chosen = texts.join(written(wanted.select("set_id", "doc_id"), "compared-sets"), "doc_id").select("set_id", "text")
    members = written(chosen.mapInPandas(_members(words), "set_id long, members array<long>"), "set-members")
    left = members.select(F.col("set_id").alias("a"), F.col("members").alias("of_a"))
    right = members.select(F.col("set_id").alias("b"), F.col("members").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    counted = pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", both.alias("both"), (F.size("of_a") + F.size("of_b")).alias("total"))
    return counted.where(100 * F.col("both") >= percent * (F.col("total") - F.col("both"))).select("a", "b")


def _grouped(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, text_hash, n_shingles, group_id) for every row of documents.  Rows
    of one group have the same ``group_id``; it is null for rows that link with
    nothing by definition."""
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text")
    hashed = texts.withColumn("text_hash", F.xxhash64("text"))
    schema = "doc_id long, text_hash long, n_shingles long, set_id long, sketch array<long>"
    described = written(hashed.mapInPandas(_describe(words), schema), "shingle-sets")
    docs = described.where("n_shingles >= 0").withColumn("set_id", F.expr("if(doc_id is null, null, set_id)"))
    total = docs.count()
    often = described.where("n_shingles < 0").groupBy("set_id").agg(F.sum("n_shingles").alias("n"))
    often = often.where(F.col("n") <= -max(4, COMMON_SHARE / 2 * total)).select("set_id")
    # Bounded by the mean size of a set over COMMON_SHARE / 2, however many documents there are.
    common = np.sort(often.toPandas()["set_id"].to_numpy(np.int64).view(np.uint64))
    common = spark.sparkContext.broadcast(common)

    entries = texts.where("doc_id is not null").select("text").mapInPandas(_index(common, words, percent), "set_id long, entries array<long>")
    shared = written(_centred(entries.select("set_id", F.explode("entries").alias("entry"))), "shared-entries")

    one = docs.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    compared = shared.select("set_id").distinct().join(one, "set_id").select("doc_id", "set_id")
    sets = written(docs.join(compared, ["doc_id", "set_id"]).select("doc_id", "set_id", "n_shingles", "sketch"), "sketches")

    # A member that links with the centre is out of reach for one at twice that distance.
    reach = 2 * (100 - percent) / 100 + 1e-9
    pair = lambda x, y: (F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
    links, near, held = [], [], []
    for _ in range(ROUNDS):
        to_centre = shared.where("set_id <> centre").select(F.col("centre").alias("a"), F.col("set_id").alias("b")).distinct()
        to_centre = written(_sketched(to_centre, sets, percent), "centre-distances")
        links.append(written(_linked(to_centre.where("may_link"), sets, texts, words, percent), "centre-links"))
        known = to_centre.join(links[-1].withColumn("linked", F.lit(True)), ["a", "b"], "left")
        known = known.select(F.col("a").alias("centre"), F.col("b").alias("set_id"), "distance", F.coalesce("linked", F.lit(False)).alias("linked"))
        placed = written(shared.where("set_id <> centre").join(known, ["centre", "set_id"]), "placed-entries")
        near.append(placed.where((~F.col("linked")) & (F.col("distance") <= reach)).select("entry", "centre", F.col("set_id").alias("x")))
        held.append(placed.where("linked").select("entry", "centre", "set_id"))
        shared = written(_centred(placed.where("not linked").select("entry", "set_id")), "shared-entries")
    near, held = reduce(DataFrame.union, near), reduce(DataFrame.union, held)

    chosen = held.groupBy("entry", "centre").agg(F.array(F.min("set_id"), F.max("set_id")).alias("two"))
    asked = near.join(chosen, ["entry", "centre"]).select("x", F.explode("two").alias("y")).select(*pair("x", "y")).distinct()
    asked = written(_sketched(asked, sets, percent).where("may_link"), "chosen-pairs")
    links.append(written(_linked(asked, sets, texts, words, percent), "chosen-links"))

    roots = written(connected_components(reduce(DataFrame.union, links)), "roots")
    rooted = lambda rows, name: rows.join(roots.select(F.col("node").alias(name), F.col("root").alias(f"root_{name}")), name, "left").withColumn(
        f"root_{name}", F.coalesce(f"root_{name}", name)
    )
    near = rooted(rooted(near, "x"), "centre").where("root_x <> root_centre").select("entry", "centre", F.col("x").alias("set_id"), F.col("root_x").alias("root"))
    of_near = held.join(near.select("entry", "centre").distinct(), ["entry", "centre"], "left_semi")
    group = lambda rows, side: rows.select(F.xxhash64("entry", "centre").alias("entry"), F.lit(side).alias("side"), "set_id", "root")
    with_root = lambda rows: rooted(rows, "set_id").withColumnRenamed("root_set_id", "root")
    members = group(near, ASKING).union(group(with_root(of_near), HELD))
    members = members.union(with_root(shared).select("entry", F.lit(EQUAL), "set_id", "root"))
    rest = written(_near_in_groups(members, sets, percent), "other-pairs")
    links = reduce(DataFrame.union, links, _linked(rest, sets, texts, words, percent))

    roots = connected_components(links)
    return docs.join(roots, docs.set_id == roots.node, "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("root", "set_id").alias("group_id")
    )


def near_duplicate_groups(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of (doc_id, text, ...).

    ``component_id`` is the smallest id that links lead to, the document's own
    included.  Texts without words, or null, have no shingles and stand alone.
    Rows without an id are linked with nothing.  Repeated rows stay repeated."""
    grouped = _grouped(documents, words, percent)
    smallest = grouped.where("group_id is not null").groupBy("group_id").agg(F.min("doc_id").alias("smallest"))
    return grouped.join(smallest, "group_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id")
    )


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one row of each group of near duplicates, with all columns: that with
    the smallest id, and of several texts with this id one.  An id may occur with
    other texts; each is judged by itself.  Rows without an id and texts without
    words stay."""
    grouped = written(_grouped(documents, SHINGLE_WORDS, SIMILARITY_PERCENT).where("group_id is not null"), "near-duplicate-groups")
    row = F.struct("doc_id", "text_hash")
    kept = grouped.groupBy("group_id").agg(F.min(row).alias("kept"))
    others = grouped.join(kept, "group_id").where(row != F.col("kept")).select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
    repeated = grouped.groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).count().where("count > 1")
    # These keys are broadcast where they are few, so that the texts are not shuffled.
    others = written(others.distinct(), "near-duplicates")
    repeated = written(repeated.select("id", "hash").join(others, ["id", "hash"], "left_anti"), "repeated-rows")
    dropped, repeated = broadcast_if_small(written(others.union(repeated), "rows-taken-out")), broadcast_if_small(repeated)

    is_row = lambda table: (documents["doc_id"] == table["id"]) & (F.xxhash64(documents["text"]) == table["hash"])
    once = documents.join(dropped, is_row(dropped), "left_anti")
    more = documents.join(repeated, is_row(repeated), "left_semi")
    return once.union(more.dropDuplicates(["doc_id", "text"]))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every landed document."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
