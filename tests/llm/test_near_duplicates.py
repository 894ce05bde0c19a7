"""The Jaccard join against a comparison of all pairs."""

import random

import numpy as np
import pytest

from luftgeld.llm import near_duplicates
from luftgeld.llm.near_duplicates import ASKING, EQUAL, HELD, _different_bits, _near_in_groups, index_entries, near_duplicate_groups, parity_sketch, without_near_duplicates

SEPARATORS = " \t\n\v\f\r"


def words_of(text):
    out, word = [], ""
    for c in (text or "") + " ":
        if c in SEPARATORS:
            out += [word] if word else []
            word = ""
        else:
            word += c.lower() if "A" <= c <= "Z" else c
    return out


def shingles_of(text):
    words = words_of(text)
    if not words:
        return set()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def groups_of(rows):
    """Every pair is compared; groups grow until no link leaves them."""
    sets = [(i, shingles_of(text)) for i, text in rows]
    parent = {i: i for i, _ in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((top(i), top(j)))
                parent[high] = low
    return {i: (len(a), top(i)) for i, a in sets}


def made_up_texts():
    """Random words; copies with some words changed, a passage that many texts share, and odd rows."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(2, 7)))
    passage = " ".join(word() for _ in range(25))
    texts = [None, "", "  \n", "one", "One", "one two three", "one two three"]
    for size in (5, 6, 7, 8, 9, 12, 20, 45, 120, 400):
        for _ in range(4):
            base = [word() for _ in range(size)]
            texts.append(" ".join(base))
            for _ in range(5):
                copy = list(base)
                for _ in range(rng.randint(0, 1 + size // 30)):
                    copy[rng.randrange(size)] = word()
                if rng.random() < 0.4:
                    copy = copy[: max(1, int(size * rng.uniform(0.75, 1)))]
                texts.append("\t".join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
    texts += [" ".join([word() for _ in range(rng.randint(3, 60))]) + " " + passage for _ in range(60)]
    rng.shuffle(texts)
    return [(3 * i + 1, text) for i, text in enumerate(texts)]


def test_groups_equal_those_of_all_pairs(spark):
    rows = made_up_texts()
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_of(rows)


@pytest.mark.parametrize("share_common", [0.0, 0.5, 1.0])
def test_sets_at_the_limit_share_an_entry(share_common):
    rng = np.random.default_rng(3)
    for size in [*range(1, 40), 64, 255, 256, 257, 1000]:
        for _ in range(20):
            base = rng.integers(0, 2**64, size, dtype=np.uint64)
            common = np.sort(base[rng.random(size) < share_common])
            # Drop d and add e shingles such that the similarity is as close to 0.75 as it can be.
            d = int(rng.integers(0, size // 4 + 1))
            e = max(0, int((size - d) / 0.75 - size))
            other = np.concatenate([base[d:], rng.integers(0, 2**64, e, dtype=np.uint64)])
            a, b = np.unique(base), np.unique(other)
            both = len(np.intersect1d(a, b))
            if 100 * both >= 75 * (len(a) + len(b) - both):
                assert len(np.intersect1d(index_entries(a, common), index_entries(b, common)))


def test_one_document_of_each_group_stays(spark):
    text = "a b c d e f g h i j"
    rows = [(5, text, 1), (2, text.upper(), 2), (7, None, 3), (8, "", 4), (None, text, 5), (9, "x " + text, 6)]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, set_id int"))
    assert kept.columns == ["doc_id", "text", "set_id"]
    assert sorted(r.set_id for r in kept.collect()) == [2, 3, 4, 5]


def test_texts_are_not_shuffled_to_drop_near_duplicates(spark):
    texts = [" ".join(f"w{i // 2}x{j}" for j in range(10)) for i in range(20)]
    kept = without_near_duplicates(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As if the tables were too large for Spark to broadcast them by itself.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert sorted(r.doc_id for r in kept.collect()) == [*range(0, 20, 2)]


def test_no_documents(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sketches_never_differ_in_more_bits_than_the_sets_in_members(spark):
    rng = np.random.default_rng(5)
    rows = []
    for size, other in [(1, 1), (300, 300), (510, 515), (1000, 1100), (1100, 1000), (4000, 5000), (400, 9000), (9000, 400)]:
        pool = rng.integers(0, 2**64, size + other, dtype=np.uint64)
        a, b = np.unique(pool[:size]), np.unique(pool[size // 5 : size // 5 + other])
        apart = len(np.setxor1d(a, b))
        rows.append((parity_sketch(a).tolist(), parity_sketch(b).tolist(), apart))
    found = spark.createDataFrame(rows, "a array<long>, b array<long>, apart long")
    found = found.select(_different_bits("a", "b").alias("bits"), "apart").collect()
    assert all(r.bits is not None and r.bits <= r.apart for r in found)
    assert all(r.bits > r.apart / 2 for r in found[1:6])


def test_tiles_yield_every_pair_that_may_meet(spark, monkeypatch):
    """Made-up sets of equal sketches in random entries, with more entries than a set carries."""
    monkeypatch.setattr(near_duplicates, "TILE_SETS", 6)
    rng = random.Random(11)
    n, members = 40, []
    for entry in range(-30, 30):
        chosen = rng.sample(range(n), rng.choice([2, 5, 25]))
        equal = rng.random() < 0.5
        members += [(entry, EQUAL if equal else rng.choice([ASKING, HELD]), i, i // 3) for i in chosen]
    expected = set()
    for e, side, i, root in members:
        for f, other, j, other_root in members:
            if e == f and i < j and root != other_root and ({side, other} == {ASKING, HELD} or side == other == EQUAL):
                expected.add((i, j))
    rows = spark.createDataFrame(members, "entry long, side int, set_id long, root long")
    sets = spark.createDataFrame([(i, 100, [5] * 16) for i in range(n)], "set_id long, n_shingles long, sketch array<long>")
    assert {(r.a, r.b) for r in _near_in_groups(rows, sets, 75).collect()} == expected
