"""The trie of conversation prefixes: what conversations share from their start.

Every sequence of first turns is a node.  Most nodes belong to one conversation
alone, and these never leave its row:

* Turns are reduced to digests, and those of a conversation to one digest per
  prefix.
* A count-min sketch counts all prefixes.  It never counts too few, so where it
  says one, the prefix is of a single conversation, and so are all longer ones.
  These nodes are put out where they are.
* Only the other prefixes are shuffled and grouped exactly.

What a node sums up over its subtree is added up from its conversations.  Each
node is accounted for by the smallest conversation that has it, so that no pass
per level is needed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from luftgeld.llm.tables import written

ROOT = blake2b(digest_size=16).digest()
# The sketch has two rows of cells and about eight cells per prefix and row.  It
# stops growing at 2 x 16 MB of bits; then more prefixes are grouped exactly.
MAX_CELLS = 1 << 27
PIECE_CELLS = 1 << 20
# Ids are joined to text in blocks of so many numbers before they are hashed.
ID_BITS = 13
# A node with at least this share of all children is joined by a broadcast; there
# are at most so many.
BUSY_NODES = 10_000


def _chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The digests of all prefixes of each conversation, the empty one first."""
    for batch in batches:
        chains, sizes = [], []
        for turns in batch["turns"]:
            digest, chain = blake2b(digest_size=16), [ROOT]
            for turn in turns:
                digest.update(turn["digest"])
                chain.append(digest.digest())
            chains.append(chain)
            sizes.append([0, *(turn["bytes"] for turn in turns)])
        yield pd.DataFrame({"conv_id": batch["conv_id"], "prefixes": chains, "bytes": sizes})


def _cells(prefixes: list[bytes], cells: int) -> np.ndarray:
    """The places of prefixes in both rows of the sketch."""
    halves = np.frombuffer(b"".join(prefixes), "<u8").reshape(-1, 2)
    return (halves % np.uint64(cells)).astype(np.int64) + np.array([0, cells])


def _count(cells: int):
    """Counts up to two of the prefixes of a task, in compressed pieces."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sketch = np.zeros(2 * cells, np.uint8)
        for batch in batches:
            for prefixes in batch["prefixes"]:
                places = _cells(list(prefixes), cells)
                for row in places.T:
                    np.add.at(sketch, row, 1)
                    sketch[row] = np.minimum(sketch[row], 2)
        for start in range(0, len(sketch), PIECE_CELLS):
            piece = sketch[start : start + PIECE_CELLS]
            if piece.any():
                yield pd.DataFrame({"start": [start], "counts": [zlib.compress(piece.tobytes(), 1)]})

    return count


def _merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up the pieces; one bit per cell says whether it counts two or more."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for start, counts in zip(batch["start"], batch["counts"]):
            piece = np.frombuffer(zlib.decompress(counts), np.uint8)
            sums[start] = np.minimum(sums.get(start, 0) + piece, 2).astype(np.uint8)
    for start, piece in sums.items():
        yield pd.DataFrame({"start": [start], "counts": [np.packbits(piece > 1).tobytes()]})


def _screen(sketch, cells: int):
    def screen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = np.frombuffer(sketch.value, np.uint8)
        for batch in batches:
            shared = []
            for prefixes in batch["prefixes"]:
                places = _cells(list(prefixes), cells)
                often = ((bits[places >> 3] >> (7 - (places & 7))) & 1).all(axis=1)
                often[0] = True
                shared.append(len(often) if often.all() else int(np.argmin(often)))
            yield batch.assign(shared=shared)

    return screen


def _screened(chains: DataFrame) -> DataFrame:
    """Conversations with the number of their prefixes that others may share."""
    context = chains.sparkSession.sparkContext
    total = chains.agg(F.sum(F.size("prefixes"))).first()[0] or 1
    cells = min(MAX_CELLS, max(1 << 16, 1 << (8 * total - 1).bit_length()))
    partial = chains.select("prefixes").mapInPandas(_count(cells), "start long, counts binary")
    sketch = bytearray(2 * cells // 8)
    for start, bits in partial.repartition("start").mapInPandas(_merge, "start long, counts binary").collect():
        sketch[start // 8 : start // 8 + len(bits)] = bits
    schema = "conv_id long, prefixes array<binary>, bytes array<long>, shared int"
    return chains.mapInPandas(_screen(context.broadcast(bytes(sketch)), cells), schema)


def _shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What a conversation adds to its possibly shared prefixes: the children,
    leaves and saved bytes of the nodes that it accounts for."""
    for batch in batches:
        out = []
        for prefixes, sizes, shared, own in zip(batch["prefixes"], batch["bytes"], batch["shared"], batch["own"]):
            own = sorted((node["depth"], node["n_convs"], node["n_ends"]) for node in own) if own is not None else []
            alone = len(prefixes) > shared
            children, saved = np.zeros(shared, np.int64), np.zeros(shared, np.int64)
            for depth, n_convs, _ in own:
                saved[depth] = (n_convs - 1) * sizes[depth]
                if depth:
                    children[depth - 1] = 1
            if alone:
                children[-1] = 1
            leaves = int(alone or (len(own) > 0 and own[-1][1] == own[-1][2]))
            saved = saved[::-1].cumsum()[::-1]
            if leaves or own:
                out += zip(prefixes[:shared], children.tolist(), [leaves] * shared, saved.tolist())
        yield pd.DataFrame(out, columns=["prefix", "n_children", "n_leaves", "saved_tokens"])


def _id_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 over the ids of each prefix, whose blocks arrive in order."""
    current, digest = None, None
    for batch in batches:
        done = []
        for prefix, ids in zip(batch["prefix"], batch["ids"]):
            if prefix == current:
                digest.update(b"," + ids.encode())
                continue
            if current is not None:
                done.append((current, digest.hexdigest()))
            current, digest = prefix, sha256(ids.encode())
        yield pd.DataFrame(done, columns=["prefix", "ends_sha256"])
    if current is not None:
        yield pd.DataFrame([(current, digest.hexdigest())], columns=["prefix", "ends_sha256"])


def _end_digests(members: DataFrame) -> DataFrame:
    """(prefix, ends_sha256) of the conversations that end at a prefix.  They are
    joined to text in blocks, so that a task that hashes a frequent one reads few
    rows and holds one block at a time."""
    block = F.call_function("shiftright", F.col("conv_id"), F.lit(ID_BITS)).alias("block")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    blocks = members.where("ends").groupBy("prefix", block).agg(ids.alias("ids"))
    ordered = blocks.repartition("prefix").sortWithinPartitions("prefix", "block")
    return ordered.select("prefix", "ids").mapInPandas(_id_digests, "prefix binary, ends_sha256 string")


def _with_parents(nodes: DataFrame, shared: DataFrame) -> DataFrame:
    """Add the conversation of each node's parent, a row of ``shared``.  Parents
    of very many nodes are broadcast, the others joined by a shuffle."""
    parents = shared.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    total = parents.agg(F.sum("n_children")).first()[0] or 0
    busy = F.broadcast(parents.where(F.col("n_children") * BUSY_NODES > total).withColumnRenamed("parent_conv_id", "busy_conv_id").drop("n_children"))
    known = nodes.join(busy, "parent", "left")
    rest = known.where("busy_conv_id is null").join(parents.drop("n_children"), "parent", "left")
    return known.where("busy_conv_id is not null").withColumnRenamed("busy_conv_id", "parent_conv_id").unionByName(rest.drop("busy_conv_id")).drop("parent")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns (role, text) of the
    conversations in ``turns`` (conv_id, turn, role, text, ...).

    A node has its smallest conversation, ``depth``, the smallest conversation of
    its parent, the numbers of its conversations, children and leaves,
    ``saved_tokens``, which is what its subtree saves if every node is stored
    once instead of once per conversation, in bytes of text, and the digest of
    the ids that end there.

    Turns without a number come first, equal numbers are ordered by digest.  A
    null role or text is empty.  ``conversations`` (conv_id) may list ids that
    have no turns; these end at the root.  Rows without an id do not count.  No
    conversation, no root.  A conversation's digests must fit into one row."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType)))
    grouped = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    chains = grouped.mapInPandas(_chain, "conv_id long, prefixes array<binary>, bytes array<long>")
    screened = written(_screened(written(chains, "conversation-prefixes")), "screened-prefixes")

    at, last = F.col("depth"), F.size("prefixes") - 1
    placed = screened.select("*", F.posexplode(F.slice("prefixes", F.lit(1), F.col("shared"))).alias("depth", "prefix"))
    members = placed.select("conv_id", "prefix", "depth", F.when(at > 0, F.get("prefixes", at - 1)).alias("parent"), (at == last).alias("ends"))
    nodes = members.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.count("*").alias("n_convs"), F.count_if("ends").alias("n_ends")
    )
    nodes = written(nodes, "shared-prefixes")
    own = nodes.groupBy("conv_id").agg(F.collect_list(F.struct("depth", "n_convs", "n_ends")).alias("own"))
    shares = screened.join(own, "conv_id", "left").select("prefixes", "bytes", "shared", "own")
    shares = shares.mapInPandas(_shares, "prefix binary, n_children long, n_leaves long, saved_tokens long")
    sums = shares.groupBy("prefix").agg(*[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
    no_ids = F.sha2(F.lit(""), 256)
    shared = nodes.join(sums, "prefix").join(_end_digests(members), "prefix", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", no_ids))
    shared = written(shared, "shared-nodes")

    def tail(first: Column) -> DataFrame:
        """The nodes of single conversations from a depth on."""
        depths = F.explode(F.filter(F.sequence("shared", last), lambda d: first(d)))
        one = screened.where(F.size("prefixes") > F.col("shared")).select("*", depths.alias("depth"))
        ids = F.when(at == last, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(no_ids)
        counts = [F.lit(1).alias("n_convs"), (at < last).cast("long").alias("n_children"), F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_tokens")]
        return one.select("conv_id", "depth", F.get("prefixes", at - 1).alias("parent"), *counts, ids.alias("ends_sha256"))

    tops = tail(lambda d: d == F.col("shared"))
    below = tail(lambda d: d > F.col("shared")).withColumn("parent_conv_id", F.col("conv_id")).drop("parent")
    rows = _with_parents(shared.select(tops.columns).union(tops), shared).unionByName(below)
    longs = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return rows.select(*[F.col(c).cast("long").alias(c) for c in longs], "ends_sha256")
