"""Words and word shingles as 64-bit hashes.

A word is a run of characters other than space and the control characters 9 to 13,
which is how ``bytes.split`` cuts UTF-8 text.
"""

from __future__ import annotations

import numpy as np
import xxhash

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SHIFT = np.uint64(31)


class WordHashes(dict):
    """Hashes each word once; forgets all of them when the table is full."""

    limit = 500_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, text: bytes) -> np.ndarray:
        words = text.split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> _SHIFT)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive words; of the whole sequence if it is shorter."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    count = len(hashes) - size + 1
    value = np.full(count, size, np.uint64)
    for i in range(size):
        value = value * _MULTIPLIER + hashes[i:i + count]
    return np.unique(mixed(value))
