"""Words, shingles and their 64-bit hashes, computed with numpy from UTF-8
bytes.  One text costs a few array passes; no Python object is made per word.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_BYTES = np.array(
    [int.from_bytes(hashlib.blake2b(bytes([b]), digest_size=8).digest(), "little") for b in range(256)], dtype=np.uint64
)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _word_codes(is_word) -> np.ndarray:
    """One code per byte, 0 for separators; A-Z count as a-z."""
    codes = _BYTES.copy()
    codes[65:91] = codes[97:123]
    codes[[b for b in range(256) if not is_word(b)]] = 0
    return codes


# Words between white space, punctuation included.
SPACED = _word_codes(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
# Runs of letters and digits; every character beyond ASCII counts as a letter.
ALPHANUMERIC = _word_codes(lambda b: 48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _grown(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, for texts of n bytes."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, 1 << 16), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def _word_starts(inside: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    return np.concatenate(([0], starts)) if len(inside) and inside[0] else starts


def word_hashes(text: str | None, codes: np.ndarray) -> np.ndarray:
    """Hashes of the words of a text, in order; none for null or empty text.

    A word is hashed as a polynomial over its byte codes.  The terms of the
    whole text are summed word by word and shifted to position 0."""
    data = codes[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)]
    inside = data != 0
    starts = _word_starts(inside)
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _grown(len(data))
    return mix(np.add.reduceat(data * up[: len(data)], starts) * down[starts])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, in order.  A shorter text is one
    run of its own length; a text without words has none."""
    size = min(size, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + words[i : n + i]
    return mix(total)


def word_count(text: str, codes: np.ndarray) -> Column:
    """The number of words in a text column; 0 for null.  Counting bytes in
    numpy takes about a tenth of the time of a regular expression."""
    inside = codes != 0

    def count(texts: pd.Series) -> pd.Series:
        found = [len(_word_starts(inside[np.frombuffer((t or "").encode("utf-8", "surrogatepass"), np.uint8)])) for t in texts]
        return pd.Series(found, dtype="int64")

    return F.pandas_udf(count, "long")(text)
