"""Blocked Bloom filters as tables: a cheap first test before an exact join.

A filter grows with its entries up to a fixed number of blocks of 64 bits, so it is always safe to
broadcast. It never loses a member; the fuller it is, the more strangers pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_ENTRY = 4
ENTRIES_PER_BLOCK = 4
MIN_BLOCKS = 1 << 12
#: About 80 MB when broadcast.
MAX_BLOCKS = 1 << 21


def _block(entry: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(entry), F.lit(blocks))


def _bits(entry: Column) -> Column:
    """The bits an entry sets within its block, from a second hash."""
    mix = F.xxhash64(F.lit("bits"), entry)
    return reduce(lambda a, b: a.bitwiseOR(b), [
        F.call_function("shiftleft", F.lit(1).cast("bigint"),
                        F.shiftrightunsigned(mix, 6 * k).bitwiseAND(F.lit(63)).cast("int"))
        for k in range(BITS_PER_ENTRY)])


def blocks_for(entries: DataFrame) -> int:
    """How many blocks a filter of ``entries``, a stored table, should have."""
    wanted = max(MIN_BLOCKS, entries.count() // ENTRIES_PER_BLOCK)
    return min(MAX_BLOCKS, 1 << (wanted - 1).bit_length())


def keep_members(df: DataFrame, column: str, entries: DataFrame) -> DataFrame:
    """Rows of ``df`` whose value may be in the same column of ``entries``, a stored table."""
    blocks = blocks_for(entries)
    return maybe_in(df, column, bloom_filter(entries, column, blocks), blocks)


def bloom_filter(entries: DataFrame, column: str, blocks: int) -> DataFrame:
    """Filter of the values of a column: at most ``blocks`` rows (_block, _set)."""
    return entries.groupBy(_block(F.col(column), blocks).alias("_block")).agg(
        F.bit_or(_bits(F.col(column))).alias("_set"))


def maybe_in(df: DataFrame, column: str, members: DataFrame, blocks: int) -> DataFrame:
    """Rows of ``df`` whose value may be in the filter ``members`` of as many blocks."""
    names = df.columns
    return df.withColumns({"_block": _block(F.col(column), blocks), "_mask": _bits(F.col(column))}).join(
        F.broadcast(members), "_block").where(
        F.col("_set").bitwiseAND(F.col("_mask")) == F.col("_mask")).select(*names)
