"""Document fingerprints by one-permutation MinHash with packed low-order bits.

Each five-word shingle is hashed once.  The hash chooses a bin and competes for the bin's
minimum.  A bin that no shingle fell into copies a non-empty one, chosen by a fixed random order
of its own, so copies are spread evenly (optimal densification).  Only the lowest bits of each
minimum are kept.  The share of equal bins of two fingerprints, corrected for bins that agree by
chance, estimates the Jaccard similarity of their shingles.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BINS = 256
BITS = 4  # kept of each bin: one hexadecimal digit


@lru_cache(maxsize=1)
def _borrow_order() -> np.ndarray:
    """For each bin, all bins in the order in which it looks for one to copy."""
    return np.argsort(np.random.default_rng(BINS).random((BINS, BINS)), axis=1)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_fingerprint(text: str) -> str:
    """``BINS`` hexadecimal digits for a text.

    Words are separated by white space and compared in lower case.  A text of fewer words than a
    shingle, or none, is a single shingle.
    """
    digest = xxhash.xxh64_intdigest
    words = np.array([digest(w) for w in text.lower().split()], dtype=np.uint64)
    size = max(1, len(words) - SHINGLE_WORDS + 1)
    hashes = np.full(size, len(words) if size == 1 else SHINGLE_WORDS, dtype=np.uint64)
    for place in range(min(SHINGLE_WORDS, len(words))):
        hashes = _mixed(hashes * np.uint64(0x9E3779B97F4A7C15) + words[place:place + size])
    # The upper bits name the bin, so the first of each bin in sorted order is its minimum.
    hashes.sort()
    bins = (hashes >> np.uint64(64 - 8)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    values, filled = np.zeros(BINS, dtype=np.uint64), np.zeros(BINS, dtype=bool)
    values[bins[first]], filled[bins[first]] = hashes[first], True
    empty = np.flatnonzero(~filled)
    if len(empty):
        order = _borrow_order()[empty]
        values[empty] = values[order[np.arange(len(empty)), filled[order].argmax(axis=1)]]
    digits = (_mixed(values) & np.uint64((1 << BITS) - 1)).astype(np.uint8)
    return (digits[::2] << BITS | digits[1::2]).tobytes().hex()


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text column; null counts as empty.  Equal texts have equal fingerprints."""
    @F.pandas_udf("string")
    def minhash(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t or "") for t in texts], dtype=object)

    return minhash(text)


def likeness(one: Column, other: Column) -> Column:
    """Estimated Jaccard similarity, 0 to 1, of the texts of two fingerprint columns."""
    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        digits = [np.frombuffer("".join(s).encode(), dtype=np.uint8).reshape(-1, BINS) for s in (a, b)]
        equal, chance = (digits[0] == digits[1]).mean(axis=1), 2.0 ** -BITS
        return pd.Series(np.clip((equal - chance) / (1 - chance), 0, 1))

    return compare(one, other)
