"""Packing of documents into training sequences by lexical retrieval.

The documents of a task are taken in shards of bounded size.  A shard has an
inverted index with BM25 weights over its token ids.  Each sequence starts with
a seed document; the index returns the unused documents nearest to it, which fill
the rest of the window, best first.  One that does not fit whole is cut for the
last gap, and what is left of it seeds the next sequence.  What remains of a
shard joins the next one.  Only the last remainder of a task makes sequences
below full length; their lengths are powers of two, so none needs padding.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from luftgeld.llm.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 1
# A shard is packed once it has so many tokens.
SHARD_TOKENS = 4_000_000
# The rarest tokens of a seed make its query.
QUERY_TERMS = 32
K1, B = 1.2, 0.75
# Marks that often end a word.
CLOSING = tuple(".,;:!?")
# Encoded words that a Python worker remembers, in about 130 bytes each.
CACHED_WORDS = 1_500_000
# Texts are encoded together up to about so many characters.
ENCODED_CHARS = 4_000_000

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class _ByteLetters(dict):
    """The letters that stand for the UTF-8 bytes of a character, by its code."""

    def __init__(self):
        self.to_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = letters = self.to_bytes(chr(code))[0][0]
        return letters


class WordIds(dict):
    """Token ids of texts, by the parts of a tokenizer that drops white space.

    Its splitting takes most of the time when it encodes text, so each word is
    split and encoded once.  The words are numbered; the ids of all of them lie in
    one array, from which those of a text are taken together."""

    def __init__(self, tokenizer, pattern: str):
        self.tokenizer, self.pieces, self.letters = tokenizer, regex.compile(pattern).findall, _ByteLetters()
        self.special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self.normalized, self.tokenized = tokenizer.normalizer.normalize_str, tokenizer.model.tokenize
        self.clear()

    def clear(self) -> None:
        super().clear()
        self.ids, self.ends = array("I"), array("i", [0])

    def __missing__(self, word: str) -> int:
        self.ids.extend(self.encode(word))
        self[word] = number = len(self.ends) - 1
        self.ends.append(len(self.ids))
        return number

    def ids_of(self, word: str) -> array:
        number = self[word]
        return self.ids[self.ends[number] : self.ends[number + 1]]

    def encode(self, word: str) -> Iterable[int]:
        latin = _is_latin(word)
        if latin and word[-1:] in CLOSING and word[:-1].isalpha():
            return self.ids_of(word[:-1]) + self.ids_of(word[-1])
        if latin and word.isalpha():
            plain = word.lower()
            if plain != word:
                return self.ids_of(plain)
            pieces = [word]
        # Libraries differ over control characters and newer letters.
        elif max(word, default="") > "\u052f" or min(word, default="~") < " " or any(token in word for token in self.special):
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        else:
            pieces = self.pieces(word.lower() if latin else self.normalized(word))
        if pieces != [word]:
            return [i for piece in pieces for i in self.ids_of(piece)]
        return [token.id for token in self.tokenized(word if word.isascii() else word.translate(self.letters))]

    def of_texts(self, texts: list[str]) -> list[np.ndarray]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        split = pc.split_pattern(pa.array(map(self.plain, texts), pa.large_string()), " ")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        numbers = pa.array(np.fromiter(map(self.__getitem__, distinct), np.int32, len(distinct))).take(words.indices)
        encoded = pa.ListArray.from_arrays(np.frombuffer(self.ends, np.int32), np.frombuffer(self.ids, np.uint32)).take(numbers)
        return np.split(encoded.flatten().to_numpy(), encoded.offsets.to_numpy()[split.offsets.to_numpy()[1:-1]])

    def plain(self, text: str) -> str:
        """A text in lower case, where that splits it alike, with blanks alone
        between lines."""
        lower = text.lower() if _is_latin(text) else text
        return (text if any(token in lower for token in self.special) else lower).replace("\n", " ")


def _is_latin(text: str) -> bool:
    """Whether all characters are below U+0100."""
    return text.isascii() or len(text.encode("latin-1", "ignore")) == len(text)


def _word_pattern(definition: dict) -> str | None:
    """The pattern of words, if a tokenizer lower-cases text, keeps only what a
    pattern finds and encodes each find by itself."""
    steps = [definition[part] or {} for part in ("normalizer", "pre_tokenizer")]
    normal, split = steps[0].get("normalizers", []), steps[1].get("pretokenizers", [])
    if [step["type"] for step in normal] != ["NFC", "Replace", "Lowercase"] or [step["type"] for step in split] != ["Split", "ByteLevel"]:
        return None
    drops = split[0]["behavior"] == "Removed" and split[0]["invert"] and not split[1]["use_regex"]
    return split[0]["pattern"].get("Regex") if drops else None


@lru_cache(maxsize=1)
def _encoder(definition: str):
    tokenizer = Tokenizer.from_str(definition)
    pattern = _word_pattern(json.loads(definition))
    if pattern is None:
        return lambda texts: [np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32) for text in texts]
    return WordIds(tokenizer, pattern).of_texts


class Shard:
    """Documents with unused tokens, and the index that finds neighbours."""

    def __init__(self, documents: list[tuple]):
        self.documents = documents  # (id, all token ids, tokens used before)
        self.used = np.array([used for _, _, used in documents])
        self.left = np.array([len(ids) for _, ids, _ in documents]) - self.used
        sizes = self.left.copy()
        terms = np.concatenate([ids[used:] for _, ids, used in documents]).astype(np.int64)
        found, times = np.unique(terms * len(documents) + np.repeat(np.arange(len(documents)), sizes), return_counts=True)
        term, self.holder = np.divmod(found, len(documents))
        self.first = np.searchsorted(term, np.arange(term[-1] + 2))
        holders = np.diff(self.first)
        self.rarity = np.log1p((len(documents) - holders + 0.5) / (holders + 0.5))
        norm = K1 * (1 - B + B * sizes / sizes.mean())
        self.weight = self.rarity[term] * times * (K1 + 1) / (times + norm[self.holder])

    def neighbours(self, seed: int) -> np.ndarray:
        """The other unused documents by falling BM25 score for the seed."""
        terms = np.unique(self.documents[seed][1][self.used[seed] :])
        if len(terms) > QUERY_TERMS:
            terms = terms[np.argpartition(-self.rarity[terms], QUERY_TERMS)[:QUERY_TERMS]]
        scores = np.zeros(len(self.left))
        for term in terms:
            held = slice(self.first[term], self.first[term + 1])
            scores[self.holder[held]] += self.weight[held]
        unused = np.flatnonzero(self.left)
        unused = unused[unused != seed]
        return unused[np.argsort(-scores[unused], kind="stable")]

    def take(self, document: int, tokens: int, offset: int) -> tuple:
        """The next piece of a document: its number, start, length and offset."""
        piece = (document, int(self.used[document]), tokens, offset)
        self.used[document] += tokens
        self.left[document] -= tokens
        return piece

    def fill(self, seed: int, room: int) -> tuple[list[tuple], int]:
        """The pieces of one sequence of ``room`` tokens, and the document that
        was cut for its end (or the seed)."""
        size, cut = room, seed
        ranked = self.neighbours(seed) if self.left[seed] < room else None
        pieces = [self.take(seed, int(min(self.left[seed], room)), 0)]
        room -= pieces[0][2]
        if room:
            sizes, at = self.left[ranked], 0
            while room and len(fits := np.flatnonzero(sizes[at:] <= room)):
                at += fits[0] + 1
                pieces.append(self.take(ranked[at - 1], int(sizes[at - 1]), size - room))
                room -= pieces[-1][2]
            if room:
                cut = ranked[np.flatnonzero(self.left[ranked])[0]]
                pieces.append(self.take(cut, room, size - room))
        return pieces, cut

    def sequences(self, length: int, last: bool) -> Iterator[list[tuple]]:
        """Sequences until less than a full one is left, or with ``last``
        nothing."""
        total, seed, following = int(self.left.sum()), 0, 0
        while total >= length or (last and total):
            if not self.left[seed]:
                while not self.left[following]:
                    following += 1
                seed = following
            size = min(length, 1 << (total.bit_length() - 1))
            pieces, seed = self.fill(seed, size)
            total -= size
            yield pieces

    def rest(self) -> list[tuple]:
        return [(i, ids, int(used)) for (i, ids, _), used in zip(self.documents, self.used) if used < len(ids)]


def _pack(definition, length: int, end_id: int):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _encoder(definition.value)
        next_id = TaskContext.get().partitionId() << 32
        waiting: list[tuple] = []
        held = 0

        def packed(last: bool) -> pd.DataFrame:
            nonlocal next_id, waiting, held
            shard, rows = Shard(waiting), []
            for pieces in shard.sequences(length, last):
                for document, start, size, offset in pieces:
                    doc_id, ids, _ = waiting[document]
                    rows.append((doc_id, start, size, ids[start : start + size].tobytes(), len(ids), next_id, offset))
                next_id += 1
            waiting = shard.rest()
            held = sum(len(ids) - used for _, ids, used in waiting)
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            return out.astype({"doc_id": "Int64"})

        for batch in batches:
            texts = batch["text"].fillna("")
            for _, part in texts.groupby(texts.str.len().cumsum() // ENCODED_CHARS):
                for doc_id, ids in zip(batch["doc_id"].astype("Int64")[part.index], encode(part.tolist())):
                    waiting.append((doc_id, np.append(ids, end_id).astype("<u4"), 0))
                    held += len(ids) + 1
                    if held >= SHARD_TOKENS:
                        yield packed(last=False)
        if waiting:
            yield packed(last=True)

    return pack


def pack_documents(documents: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The pieces of all documents (doc_id, text, ...) and their places.

    A document's tokens are those of its text and ``end_id``; null and empty
    texts have that one alone.  Each piece has its ``start`` in the document, its
    ``length``, the ``ids`` as little-endian unsigned 32-bit numbers, the
    sequence and the ``offset`` there.  Every row is packed once, also repeated
    ones and those without an id.

    ``tokenizer`` is the definition of a tokenizer as JSON text, ``length`` a
    power of two.  Each task packs the rows of its own partition, so rows do not
    move between machines and a lost task is repeated alone."""
    definition = documents.sparkSession.sparkContext.broadcast(tokenizer)
    return documents.select("doc_id", "text").mapInPandas(_pack(definition, length, end_id), PIECES)


def packing_report(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every token of the landed documents went, with a checksum of each
    piece.  Tokenizers are read from ``tokenizer_dir``, by default TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        pieces = pack_documents(read_table(spark, folder, "documents"), file.read())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
