"""Repeated word sequences found with compressed full-text indexes, one per shard.

An index keeps the Burrows-Wheeler transform of its sequences in a wavelet matrix. A
backward search reads a pattern from its last symbol to its first and narrows the range
of sorted suffixes that start with what was read; the range's width is the number of
occurrences. A search ends as soon as only the pattern itself is left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.tables import written
from shelfspark.session import ship_code

# Sequences in an index, on average; bounds a task's memory, not results.
SHARD = 10_000


class BitRanks:
    """Counts the ones before any place of a bit sequence, held packed."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.zeros(len(self.words), np.int32)
        np.cumsum(np.bitwise_count(self.words[:-1]), out=self.before[1:])

    def __call__(self, places: np.ndarray) -> np.ndarray:
        word = places >> 6
        below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class PassageIndex:
    """Index of a text of small integers for patterns of at most ``depth`` symbols."""

    def __init__(self, text: np.ndarray, depth: int):
        self.suffixes = self._sorted_suffixes(text, depth)
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text))])
        column = text[self.suffixes - 1]
        self.levels = []
        for bit in reversed(range(int(text.max()).bit_length())):
            ones = (column >> bit & 1).astype(bool)
            self.levels.append((bit, len(ones) - np.count_nonzero(ones), BitRanks(ones)))
            column = np.concatenate([column[~ones], column[ones]])
        symbols = np.arange(len(self.starts) - 1)
        self.shift = self.starts[:-1] - self._descend(symbols, np.zeros_like(symbols))

    @staticmethod
    def _sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
        """Suffixes ordered by their first ``depth`` symbols or more, by doubling."""
        rank, length = text.astype(np.int64), 1
        while True:
            following = np.zeros_like(rank)
            following[:-length] = rank[length:] + 1
            pairs = rank * (len(text) + 2) + following
            order = np.argsort(pairs)
            pairs = pairs[order]
            rank[order] = np.concatenate([[0], np.cumsum(pairs[1:] != pairs[:-1])])
            length *= 2
            if length >= min(depth, len(text)):
                return order

    def _descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for bit, zeros, ranks in self.levels:
            ones = ranks(places)
            places = np.where(symbols >> bit & 1, zeros + ones, places - ones)
        return places

    def extend(self, symbols: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """The ranges (low, high) of patterns after one more symbol on their left."""
        return self.shift[symbols] + self._descend(symbols, ranges)


def repeated_windows(text: np.ndarray, starts: np.ndarray, window: int, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``starts`` whose window occurs again in ``text``, and the least owner of an occurrence.

    ``owners`` holds a number per symbol of the text.
    """
    index = PassageIndex(text, window)
    open_, ranges = np.arange(len(starts)), np.tile(np.array([[0], [len(text)]]), len(starts))
    for place in reversed(range(window)):
        ranges = index.extend(text[starts[open_] + place], ranges)
        again = ranges[1] - ranges[0] > 1
        open_, ranges = open_[again], ranges[:, again]
    if not len(open_):
        return open_, np.empty(0, np.int64)
    # Ranges of equally long patterns are equal or apart.
    low, which = np.unique(ranges[0], return_inverse=True)
    high = np.empty_like(low)
    high[which] = ranges[1]
    ordered = np.append(owners[index.suffixes], np.iinfo(np.int64).max)
    least = np.minimum.reduceat(ordered, np.stack([low, high]).T.ravel())[::2]
    return open_, least[which]


def _search_shard(window: int):
    schema = pa.schema([("content", pa.int64()), ("offset", pa.int32()), ("least", pa.int64()), ("symbols", pa.binary())])

    def run(shard: pa.Table) -> pa.Table:
        content, offset, least, split = (shard.column(x).to_numpy() for x in ("content", "offset", "least", "split"))
        sequences = [np.frombuffer(x, np.uint64) for x in shard.column("symbols").to_pylist()]
        sizes = np.array([len(x) for x in sequences])
        symbols = np.concatenate(sequences)
        codes = np.unique(symbols, return_inverse=True)[1] + 1
        # A zero ends every sequence, so no window runs across two.
        owner = np.repeat(np.arange(len(sizes)), sizes + 1)
        first = np.cumsum(sizes + 1) - sizes - 1
        text = np.zeros(len(owner), np.int64)
        place = np.arange(len(owner)) - first[owner]
        text[place < sizes[owner]] = codes
        starts = np.flatnonzero(place <= sizes[owner] - window)
        own = owner[starts]
        found, low = repeated_windows(text, starts, window, least[owner])
        earlier = np.zeros(len(starts), bool)
        earlier[found[low < least[own[found]]]] = True
        # Windows of a divided group that are first here may be later than one in another part.
        pending = split[own] & ~earlier
        chosen = np.flatnonzero(earlier | pending)
        source = starts[chosen] - own[chosen]
        kept = [symbols[at:at + window].tobytes() if more else None for at, more in zip(source, pending[chosen], strict=True)]
        return pa.table([content[own[chosen]], (offset[own] + place[starts])[chosen].astype(np.int32), least[own[chosen]],
                         pa.array(kept, pa.binary())], schema=schema)

    return run


def earlier_windows(passages: DataFrame, window: int, shard: int = SHARD) -> DataFrame:
    """(content, offset) of every window that also occurs in a passage with a smaller ``least``.

    ``passages`` has key, content, offset (of its first symbol), least and symbols
    (64-bit, packed). Equal windows must lie in passages of equal key. Passages are dealt
    to shards by key, and each shard is indexed and searched in one task. A key with more
    than ``shard`` passages is divided. Windows that are first in their part of it are
    searched once more among themselves, one for each ``least``, dealt by their content.
    """
    ship_code()
    sizes = passages.groupBy("key").agg(F.count("*").alias("rows"))
    shards = max(1, -(-passages.count() // shard))
    part = F.pmod(F.xxhash64("content", "offset"), F.ceil(F.col("rows") / shard))
    dealt = passages.join(sizes, "key").select(
        "content", "offset", "least", "symbols", (F.col("rows") > shard).alias("split"),
        F.pmod(F.xxhash64("key", part), F.lit(shards)).alias("shard"))
    found = written(dealt.groupBy("shard").applyInArrow(
        _search_shard(window), "content long, offset int, least long, symbols binary"))
    decided = found.where("symbols is null").select("content", "offset")
    pending = found.where("symbols is not null")
    if pending.isEmpty():
        return decided
    pending = pending.withColumn("key", F.xxhash64("symbols")).withColumn("first", F.xxhash64("key", "least"))
    firsts = written(pending.dropDuplicates(["first"]).select(
        "key", F.col("first").alias("content"), F.lit(0).alias("offset"), "least", "symbols"))
    later = earlier_windows(firsts, window, shard).select(F.col("content").alias("first"))
    return decided.unionByName(pending.join(later, "first", "left_semi").select("content", "offset"))
