"""Hashes of words and of runs of words, for whole texts at a time.

Rows with one key, such as a line that most pages have, would all meet in one
task. So keys that very many texts have are found in a sample first, and each is
dealt into parts. A key of ``KEY_BITS`` leaves room for the number of its part.
The sample decides only how rows are dealt, never which ones count.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kept bits of a hash that is a key.
KEY_BITS = 48
#: One text in so many is looked at for frequent keys.
SAMPLED = 64
#: A key in so many of them is frequent; these are at least two, which proves that it is shared.
FREQUENT = 100
#: So many frequent keys are dealt into parts, the most frequent ones.
MOST_KEYS = 10_000
PARTS = 256
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


@cache
def _digest():
    from xxhash import xxh3_64_intdigest

    return xxh3_64_intdigest


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_digest(), words), "u8", len(words))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash for every run of ``length`` consecutive words."""
    out = np.full(max(0, len(hashes) - length + 1), length, "u8")
    for i in range(length):  # the words' hashes are mixed already
        out *= _STEP
        out += hashes[i : i + len(out)]
    out ^= out >> np.uint64(31)
    out *= _MIX
    out ^= out >> np.uint64(32)
    return out


def shingle_set(text: bytes | None, length: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``length`` words; a shorter text is one run as a whole."""
    words = text.lower().split() if text else []
    return np.unique(run_hashes(word_hashes(words), min(length, len(words)))) if words else np.empty(0, "u8")


def sampled(texts: DataFrame) -> DataFrame:
    """The texts to look for frequent keys in: one in ``SAMPLED``, chosen by their content."""
    return texts.where(F.pmod(F.xxhash64("text"), F.lit(SAMPLED)) == 0)


def frequent_keys(rows: DataFrame, key: str, text: str) -> np.ndarray:
    """Sorted keys that many different texts of a sample have, ``MOST_KEYS`` at most."""
    counted = rows.select(key, text).distinct().groupBy(key).agg(F.count(F.lit(1)).alias("texts"))
    most = counted.where(F.col("texts") >= FREQUENT).orderBy(F.desc("texts"), key).limit(MOST_KEYS)
    return np.sort(np.array([row[0] for row in most.collect()], "i8"))


def dealt(keys: np.ndarray, texts: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Keys with the number of a part, by text, above the bits of each frequent one."""
    if not len(frequent):
        return keys
    at = np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)
    return np.where(frequent[at] == keys, keys | (texts % PARTS + 1) << KEY_BITS, keys)


def is_dealt(key: str) -> Column:
    """Whether a key is a part of a frequent one."""
    return F.shiftright(key, KEY_BITS) > 0


def whole_key(key: str) -> Column:
    """The key without its part."""
    return F.col(key).bitwiseAND(F.lit((1 << KEY_BITS) - 1))
