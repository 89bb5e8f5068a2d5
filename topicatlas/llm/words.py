"""Words, word hashes and shingles of a text.

A word is a maximal run of characters other than space and U+0009 to U+000D,
with A-Z lower-cased.  These are the rules of Python's `bytes.lower` and
`bytes.split`, which therefore do the work on the UTF-8 form.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

_MULTIPLIERS = np.random.default_rng(5).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").lower().split() if text else []


def hashes(items: list[bytes]) -> np.ndarray:
    """64-bit hash of each word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64, len(items))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of `n` successive words, in order."""
    last = len(word_hashes) - n + 1
    if last <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(last, np.uint64)
    for i in range(n):
        total += word_hashes[i : i + last] * _MULTIPLIERS[i]
    return mix(total)


def shingle_set(text: str | None, n: int = 5) -> np.ndarray:
    """Distinct hashed `n`-word shingles, ascending.

    A text with fewer words is one shingle, its whole sequence; a text
    without words has none.
    """
    found = words(text)
    if 0 < len(found) < n:
        return hashes([b" ".join(found) + b" "])
    return np.unique(ngrams(hashes(found), n))
