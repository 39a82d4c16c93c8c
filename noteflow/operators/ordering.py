"""Ordered computations that stay balanced when one group holds much of the data.

A window partitioned only by a log partition or a key puts a whole group into one
task. These helpers split each group into *chunks* that are contiguous in the order
(for example ``offset div 65536`` within a log partition, whose offsets are unique, so
a chunk holds at most 65,536 rows). Work inside a chunk is an ordinary window; what
crosses chunk borders is carried by a per-chunk summary, which is small because it
has one row per chunk, and is joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per chunk when chunks are cut from unique offsets or sequence numbers.
CHUNK = 65_536


def chunk_of(col: Column, size: int = CHUNK) -> Column:
    """Chunk number of a unique, ordered integer column."""
    return F.floor(col / F.lit(size)).cast("bigint")


def _chunk_key(group: list[str], chunk: list[Column]) -> Column:
    """Group and chunk as one struct. It is never null itself and compares nulls as equal, so a
    plain equi-join matches null keys and keeps the rows where their window shuffled them."""
    return F.struct(*[F.col(g).alias(f"g{i}") for i, g in enumerate(group)],
                    *[c.alias(f"c{i}") for i, c in enumerate(chunk)])


def _over_chunks(group: list[str], chunk: list) -> tuple[list[Column], list[Column]]:
    """Partition and order columns of a window over a summary with the key ``_chunk_key``."""
    return ([F.col(f"_chunk_key.g{i}") for i in range(len(group))],
            [F.col(f"_chunk_key.c{i}") for i in range(len(chunk))])


def _join_summary(rows: DataFrame, summary: DataFrame) -> DataFrame:
    summary = summary.withColumnRenamed("_chunk_key", "_summary_key")
    return rows.join(summary, F.col("_chunk_key") == F.col("_summary_key"), "left").drop(
        "_chunk_key", "_summary_key")


def with_previous(df: DataFrame, group: list[str], chunk: list[str], order: list[str],
                  value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the previous row by ``order`` within ``group``.

    ``chunk`` columns must be non-decreasing along ``order`` inside a group. The first
    row of a group gets null. The last value of each chunk is carried to the next one.
    """
    w = Window.partitionBy("_chunk_key").orderBy(*order)
    rows = (df.withColumn("_chunk_key", _chunk_key(group, [F.col(c) for c in chunk]))
            .withColumn("_prev_in_chunk", F.lag(value).over(w))
            .withColumn("_first_in_chunk", F.row_number().over(w) == 1)
            .withColumn("_last_in_chunk", F.lead(F.lit(1)).over(w).isNull()))
    groups, chunks = _over_chunks(group, chunk)
    carry = rows.filter("_last_in_chunk").select(
        "_chunk_key", F.lag(value).over(Window.partitionBy(*groups).orderBy(*chunks)).alias("_carry"))
    return (_join_summary(rows, carry)
            .withColumn(out, F.when(F.col("_first_in_chunk"), F.col("_carry"))
                        .otherwise(F.col("_prev_in_chunk")))
            .drop("_prev_in_chunk", "_first_in_chunk", "_last_in_chunk", "_carry"))


def running_max(df: DataFrame, group: list[str], chunk: list[str], order: list[str],
                value: str, out: str) -> DataFrame:
    """Add ``out``: the largest ``value`` up to and with each row by ``order`` within ``group``.

    ``chunk`` columns are as in ``with_previous``; the largest value of each chunk is carried on.
    """
    keyed = df.withColumn("_chunk_key", _chunk_key(group, [F.col(c) for c in chunk]))
    groups, chunks = _over_chunks(group, chunk)
    before = Window.partitionBy(*groups).orderBy(*chunks).rowsBetween(Window.unboundedPreceding, -1)
    carry = keyed.groupBy("_chunk_key").agg(F.max(value).alias("_top")).select(
        "_chunk_key", F.max("_top").over(before).alias("_carry"))
    so_far = Window.partitionBy("_chunk_key").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return _join_summary(keyed.withColumn("_own", F.max(value).over(so_far)), carry).withColumn(
        out, F.greatest("_own", "_carry")).drop("_own", "_carry")


def rank_from(df: DataFrame, group: list[str], bucket: Column, order: list[str],
              out: str, counted: str | None = None) -> DataFrame:
    """Add ``out``: the 0-based rank of each row by ``order`` within ``group``.

    With ``counted``, a boolean column, it is the number of earlier rows for which that is true.

    ``bucket`` must be non-decreasing along ``order``. Rows are numbered inside each
    ``(group, bucket)``; bucket sizes, counted where the rows are read, give running starts.
    ``df`` is read twice, the second time for its keys only: pass a stored table when its rows
    are costly to make, and join long texts to the ranks afterwards.
    """
    keyed = df.withColumn("_chunk_key", _chunk_key(group, [bucket]))
    groups, chunks = _over_chunks(group, [bucket])
    before = (Window.partitionBy(*groups).orderBy(*chunks).rowsBetween(Window.unboundedPreceding, -1))
    one = F.lit(1) if counted is None else F.col(counted).cast("int")
    starts = keyed.groupBy("_chunk_key").agg(F.sum(one).alias("_n")).select(
        "_chunk_key", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    so_far = Window.partitionBy("_chunk_key").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = keyed.withColumn("_rn", F.sum(one).over(so_far) - one)
    return (_join_summary(rows, starts)
            .withColumn(out, (F.col("_start") + F.col("_rn")).cast("bigint")).drop("_start", "_rn"))
