"""Prefix trie, packing and spelling variants against plain Python versions,
over small rows with nulls, empty and very long texts, ties and repeats.  All
turns, texts and misspelt words here are made up for the tests."""

import json
import os
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np

from luftgeld.llm import packing
from luftgeld.llm.prefix_trie import prefix_trie
from luftgeld.llm.spelling_variants import spelling_variants, word_runs


def expected_trie(conversations):
    members, children = defaultdict(list), Counter()
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]] += 1
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        leaves = sum(not children[n] for n in below)
        rows.append((min(ids), len(node), parent, len(ids), children[node], leaves, saved, sha256(ends.encode()).hexdigest()))
    return Counter(rows)


def test_prefix_trie(spark):
    hello, answer = ("user", "hällo"), ("assistant", "yes")
    conversations = {i: (hello, answer) for i in range(10_000, 10_030)}  # ids in two blocks
    conversations |= {i: (hello, answer, ("user", f"more {i % 3}")) for i in range(8)}
    conversations |= {20: (), 21: (hello,), 22: (("", ""),), 23: (("user", ""), ("", "user")), 24: (answer,) * 300, 25: (("user", "long " * 20_000),), -5: (answer, hello)}
    rows = [(i, turn, role or None, text or None, "x") for i, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, prefix string")
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    assert Counter(map(tuple, prefix_trie(turns.repartition(3), ids).collect())) == expected_trie(conversations)
    # A turn without a number is the first one.
    ties = [(1, None, "user", "b"), (1, 0, "user", "a"), (2, 0, "user", "b"), (2, 1, "user", "a")]
    rows = prefix_trie(spark.createDataFrame(ties, turns.drop("prefix").schema)).collect()
    assert sorted((r.depth, r.n_convs) for r in rows) == [(0, 2), (1, 2), (2, 2)]
    assert prefix_trie(turns.limit(0)).count() == 0


def test_packing_places_every_token_once(spark):
    texts = [(None, "no id"), (1, None), (2, ""), (3, "word"), (3, "word"), (4, "Long, words! " * 3000)]
    texts += [(i, f"Topic {i % 7} of naïve texts; it's about {'apples' if i % 2 else 'trains'}.\n" * (i % 40)) for i in range(10, 400)]
    documents = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, ids int").repartition(2)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    tokenizer = packing.Tokenizer.from_str(definition)
    pieces = packing.pack_documents(documents, definition, length=256).collect()

    packed, sequences = defaultdict(list), defaultdict(list)
    for piece in pieces:
        packed[piece.doc_id].append(piece)
        sequences[piece.sequence_id].append(piece)
    for doc_id, text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        own = sorted(packed[doc_id], key=lambda p: p.start)
        times = 2 if doc_id == 3 else 1
        assert np.frombuffer(b"".join(p.ids for p in own[::times]), "<u4").tolist() == ids
        assert {p.doc_tokens for p in own} == {len(ids)} and sum(p.length for p in own) == times * len(ids)
    lengths = Counter()
    for sequence in sequences.values():
        at = 0
        for piece in sorted(sequence, key=lambda p: p.offset):
            assert piece.offset == at
            at += piece.length
        lengths[at] += 1
    assert all(n & (n - 1) == 0 for n in lengths) and lengths[256] > 2 * sum(n for size, n in lengths.items() if size < 256)
    assert packing.pack_documents(documents.limit(0), definition).count() == 0


def test_texts_encoded_together_equal_those_encoded_alone():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    tokenizer = packing.Tokenizer.from_str(definition)
    texts = ["Word WORD word", "", " \n\n ", "it's O'Neill's; a.b,c!? (x) 12,345.6 foo.'s", "Größe ÇA façade ÀÉ. ß\xa0µ ª÷×", "Σίσυφος ΟΔΥΣΣΕΥΣ. Ёлка İstanbul", "漢字かな交じり文。 👍🏽 ok", "e\u0301te\u0301 n\u0303", "tab\tand\r\nline\x1c\x85end", "<|endoftext|> x<|endoftext|>Y <|ENDOFTEXT|> <|startoftext|>.", "word"]
    found = packing._encoder(definition)(texts)
    assert [ids.tolist() for ids in found] == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    # A word is encoded and remembered once, however it is written.
    by_word = packing.WordIds(tokenizer, packing._word_pattern(json.loads(definition)))
    by_word.of_texts(texts[:1])
    assert [*by_word] == ["word"]


def test_neighbours_share_a_window():
    # Two subjects with no token in common, dealt by turns.
    documents = [(i, np.arange(64, dtype="<u4") + 1000 * (i % 2), 0) for i in range(40)]
    for pieces in packing.Shard(documents).sequences(256, last=True):
        assert len({document % 2 for document, *_ in pieces}) == 1


def near(a, b):
    short, long = sorted((a, b), key=len)
    if len(long) == len(short):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants(spark):
    counts = {"letter": 40, "lettr": 9, "letttr": 4, "leter": 20, "betters": 80, "better": 80, "bettor": 3, "Straße": 7, "straßen": 3, "stràße": 14, "aaaaa": 3, "aaaaaa": 6}
    counts |= {"q" * 30 + "xyz" * n: 3 * n for n in (11, 12, 13)} | {"w" + "k" * 80: 5, "k" * 80: 10, "k" * 79: 20, "k" * 63: 3, "k" * 64: 3, "word": 9, "rarely": 2}
    texts = [(1, "; ".join(f"{word} " * n for word, n in counts.items())), (2, None), (3, ""), (None, "LETTER-letter2")]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    words = Counter(r.word for r in word_runs(documents).collect())
    assert words["letter"] == 42 and words["straße"] == 7
    words = {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}
    close = {w: [x for x in words if near(w, x)] for w in words}
    forms = {}
    for word, others in close.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        forms[word] = best if best and words[best] >= 2 * words[word] else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    expected = {(w, forms[w], root(w), n, len(close[w]), words.get(forms[w])) for w, n in words.items()}
    assert set(map(tuple, spelling_variants(word_runs(documents)).collect())) == expected
    assert spelling_variants(word_runs(documents).limit(0)).count() == 0
