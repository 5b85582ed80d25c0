"""Words of a text, and 64-bit hashes of them that agree on all executors.

A word is a run of bytes without ASCII white space, with A-Z lowered; other letters and
punctuation stay as they are.
"""

from __future__ import annotations

import numpy as np
import xxhash

CACHED_WORDS = 500_000
SPREAD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().split()


def spread(x: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that each bit of the result depends on all bits."""
    x = (x + SPREAD[0]).astype(np.uint64)
    x = (x ^ x >> np.uint64(30)) * SPREAD[1]
    x = (x ^ x >> np.uint64(27)) * SPREAD[2]
    return x ^ x >> np.uint64(31)


class WordHashes:
    """Hashes of a text's words in order, from a bounded cache of words met before."""

    def __init__(self):
        self.cache: dict[bytes, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        found = words(text)
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        for w in set(found).difference(self.cache):
            self.cache[w] = xxhash.xxh3_64_intdigest(w)
        return np.fromiter(map(self.cache.__getitem__, found), np.uint64, len(found))


word_hashes = WordHashes()


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words, in order; of all words if there are fewer."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    out = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        out = spread(out ^ hashes[i:len(hashes) - size + 1 + i])
    return out
