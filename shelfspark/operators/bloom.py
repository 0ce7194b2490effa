"""Bloom filters as small tables, to drop rows before a join shuffles them.

A filter is a table of blocks, each a bitmap of 32,768 bits. A value sets three bits of
one block; a value whose bits are not all set is surely absent. The filter takes about
ten bits a value, far less than the values themselves, and is sent to every task, so
rows that the join would drop anyway go where they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.sources.tables import stored

BLOCK_BITS = 32_768
BITS_PER_VALUE = 10
PROBES = 3
# The largest filter that is sent to every task: about 200 million values.
MOST_BYTES = 256 << 20


def _places(value: Column) -> list[Column]:
    """The bits of a value within its block: 15-bit slices of one hash."""
    return [F.shiftrightunsigned(value, 15 * i).bitwiseAND(F.lit(BLOCK_BITS - 1)) for i in range(PROBES)]


def bloom_filter(values: DataFrame, column: str, most_bytes: int = MOST_BYTES) -> tuple[DataFrame, int] | None:
    """A filter over a column and its number of blocks, or None if it would exceed ``most_bytes``.

    ``values`` is read twice, so it should be a stored table. Nulls are not in the filter.
    """
    blocks = max(1, -(-values.count() * BITS_PER_VALUE // BLOCK_BITS))
    if blocks * BLOCK_BITS // 8 > most_bytes:
        return None
    hashed = values.where(F.col(column).isNotNull()).select(
        F.pmod(F.xxhash64(F.lit(1), column), F.lit(blocks)).alias("block"), F.explode(F.array(*_places(F.xxhash64(column)))).alias("place"))
    return stored(hashed.groupBy("block").agg(F.bitmap_construct_agg("place").alias("bits"))), blocks


def maybe_in(rows: DataFrame, column: str, found: tuple[DataFrame, int]) -> DataFrame:
    """The rows whose value is in the filter, and about two in a hundred of the others."""
    table, blocks = found

    def is_set(place: Column) -> Column:
        byte = F.conv(F.hex(F.substring("bits", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        return F.getbit(byte, place.bitwiseAND(F.lit(7)).cast("int")) == 1

    tests = [is_set(place) for place in _places(F.xxhash64(column))]
    same_block = F.pmod(F.xxhash64(F.lit(1), column), F.lit(blocks)) == F.col("block")
    return rows.join(F.broadcast(table), same_block & tests[0] & tests[1] & tests[2], "left_semi")
