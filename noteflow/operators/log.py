"""Message-log operators: partition assignment, bounds, gaps, retention, compaction,
sampling, seeking by time, and republishing with delivery receipts.

The log partition (``topic``, ``partition``) is a data column. It is not Spark's
partitioning: a log partition may hold a large share of all records, so no operator
here puts a whole log partition into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noteflow.functions.hashing import key_partition, sample_bucket
from noteflow.functions.timeutil import floor_to
from noteflow.operators.codec import MAX_RECORD_BYTES, record_size
from noteflow.operators.joins import broadcast_if_small, broadcast_summary
from noteflow.operators.ordering import CHUNK, chunk_of, rank_from, running_max, with_previous

LOG_PARTITION = ["topic", "partition"]


def assign_partitions(records: DataFrame, n: int = 3) -> DataFrame:
    """Add ``new_partition``: MD5 prefix of the key modulo ``n``; unkeyed records use
    their offset modulo ``n``. Equal keys share a partition; row order does not matter."""
    return records.withColumn("new_partition",
                              key_partition(F.col("key"), F.col("offset"), n))


def partition_stats(records: DataFrame) -> DataFrame:
    """``topic, partition, low, high, n_records`` for partitions holding records."""
    return records.groupBy(*LOG_PARTITION).agg(
        F.min("offset").alias("low"),
        (F.max("offset") + 1).alias("high"),
        F.count(F.lit(1)).alias("n_records"))


def log_bounds(records: DataFrame, partitions: DataFrame) -> DataFrame:
    """Low (earliest offset) and high (next offset) per partition; 0 and 0 when empty.

    ``high - low`` may exceed ``n_records``: offsets can skip values.
    """
    parts = broadcast_if_small(partitions.select(*LOG_PARTITION).dropDuplicates())
    stats = partition_stats(records)
    return (parts.join(stats, LOG_PARTITION, "left")
            .select(*LOG_PARTITION,
                    F.coalesce("low", F.lit(0)).cast("bigint").alias("low"),
                    F.coalesce("high", F.lit(0)).cast("bigint").alias("high"),
                    F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records")))


def offset_gaps(records: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Per partition with records: bounds, number of gap runs and missing offsets."""
    offs = records.select(*LOG_PARTITION, "offset").withColumn("_chunk",
                                                               chunk_of(F.col("offset"), chunk))
    prev = with_previous(offs, LOG_PARTITION, ["_chunk"], ["offset"], "offset", "_prev")
    return (prev.groupBy(*LOG_PARTITION).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("offset").alias("low"),
        (F.max("offset") + 1).alias("high"),
        F.count_if(F.col("offset") - F.col("_prev") > 1).alias("n_gaps"))
        .withColumn("n_missing", F.col("high") - F.col("low") - F.col("n_records"))
        .select(*LOG_PARTITION, "n_records", "low", "high", "n_gaps", "n_missing"))


def retain_by_time(records: DataFrame, as_of, retention: str = "7 days") -> DataFrame:
    """Records at or after ``as_of - retention``, read or not; offsets unchanged."""
    return records.filter(F.col("timestamp") >= as_of - F.expr(f"INTERVAL {retention}"))


def retain_by_size(records: DataFrame, max_bytes: int, chunk: int = CHUNK) -> DataFrame:
    """Each partition's newest records whose running size (own record plus all later
    ones) stays within ``max_bytes``; adds ``retained_bytes``.

    Chunks whose later chunks already exceed the budget are dropped before any
    ordering, so only the newest part of each partition is sorted.
    """
    sized = (records.select(*LOG_PARTITION, "offset", record_size().alias("_size"))
             .withColumn("_chunk", chunk_of(F.col("offset"), chunk)))
    totals = sized.groupBy(*LOG_PARTITION, "_chunk").agg(F.sum("_size").alias("_chunk_bytes"))
    later = (Window.partitionBy(*LOG_PARTITION).orderBy(F.col("_chunk").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    starts = (totals.withColumn("_later", F.coalesce(F.sum("_chunk_bytes").over(later), F.lit(0)))
              .filter(F.col("_later") <= max_bytes).select(*LOG_PARTITION, "_chunk", "_later"))
    w = (Window.partitionBy(*LOG_PARTITION, "_chunk").orderBy(F.col("offset").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (sized.join(starts, [*LOG_PARTITION, "_chunk"], "inner")
            .withColumn("retained_bytes", (F.col("_later") + F.sum("_size").over(w)).cast("bigint"))
            .filter(F.col("retained_bytes") <= max_bytes)
            .select(*LOG_PARTITION, "offset", "retained_bytes"))


def compact_log(records: DataFrame) -> DataFrame:
    """Keep the latest record per key in each partition, unkeyed records all kept.

    A kept keyed record with a null value is a tombstone. The per-key maximum is a
    hash aggregate with partial aggregation, so a hot key costs one row per task.
    """
    latest = (records.filter(F.col("key").isNotNull())
              .groupBy(*LOG_PARTITION, "key")
              .agg(F.max_by(F.struct("offset", "value"), F.col("offset")).alias("r"))
              .select(*LOG_PARTITION, "r.offset", "key", "r.value",
                      F.col("r.value").isNull().alias("tombstone")))
    unkeyed = (records.filter(F.col("key").isNull())
               .select(*LOG_PARTITION, "offset", "key", "value", F.lit(False).alias("tombstone")))
    return latest.unionByName(unkeyed)


def sample_records(records: DataFrame, one_in: int = 100) -> DataFrame:
    """A reproducible sample: records whose ``topic:partition:offset`` hash is a
    multiple of ``one_in``. Independent of row order and of other records."""
    bucket = sample_bucket(F.col("topic"), F.col("partition"), F.col("offset"))
    return records.filter(F.pmod(bucket, F.lit(one_in)) == 0)


def seek_offsets_by_time(records: DataFrame, partitions: DataFrame, t) -> DataFrame:
    """Per partition: the smallest offset whose timestamp is at or after ``t``.

    Timestamps can go back, so this is the smallest such offset, not the earliest
    timestamp; null when no record qualifies.
    """
    found = (records.filter(F.col("timestamp") >= t).groupBy(*LOG_PARTITION)
             .agg(F.min_by(F.struct("offset", "timestamp"), F.col("offset")).alias("r"))
             .select(*LOG_PARTITION, "r.offset", "r.timestamp"))
    parts = broadcast_if_small(partitions.select(*LOG_PARTITION).dropDuplicates())
    return parts.join(found, LOG_PARTITION, "left")


def partition_spread(records: DataFrame, partitions: DataFrame) -> DataFrame:
    """Records, distinct keys, unkeyed records and share of the topic per partition."""
    stats = records.groupBy(*LOG_PARTITION).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("key").alias("n_keys"),
        F.count_if(F.col("key").isNull()).alias("n_null_keys"))
    parts = broadcast_if_small(partitions.select(*LOG_PARTITION).dropDuplicates())
    joined = parts.join(stats, LOG_PARTITION, "left").select(
        *LOG_PARTITION, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                          for c in ("n_records", "n_keys", "n_null_keys")])
    total = F.sum("n_records").over(Window.partitionBy("topic"))
    return joined.withColumn("share", F.when(total > 0, F.col("n_records") / total)
                             .otherwise(F.lit(0.0)))


def receipts(source: DataFrame, target_bounds: DataFrame, n: int,
             max_bytes: int = MAX_RECORD_BYTES) -> DataFrame:
    """Number the records sent to a topic of ``n`` partitions and report each one.

    ``source`` has ``partition, offset, key, value, timestamp`` (the sender's
    position and the record). A record over ``max_bytes`` (key plus value) gets error
    ``too_large``. Others go to ``key_partition`` and get offset ``high + k``, where
    ``high`` comes from ``target_bounds`` (``partition, high``) and ``k`` ranks the
    accepted records of the target partition by timestamp, then source partition and
    offset. Ranks come from per-minute counts, so no window spans a whole partition.
    """
    src = source.select(F.col("partition").alias("source_partition"),
                        F.col("offset").alias("source_offset"), "key", "value", "timestamp",
                        (record_size() > max_bytes).alias("_too_large"))
    # Rejected records get a null partition and are numbered apart; their offset is
    # then cleared, so accepted and rejected records come from one pass.
    target = src.withColumn("partition", F.when(
        ~F.col("_too_large"), key_partition(F.col("key"), F.col("source_offset"), n)))
    ranked = rank_from(target, ["partition"], floor_to(F.col("timestamp"), 60_000_000),
                       ["timestamp", "source_partition", "source_offset"], "_k")
    highs = broadcast_summary(target_bounds.select("partition", "high"))
    return (ranked.join(highs, "partition", "left")
            .select("source_partition", "source_offset", "key", "partition",
                    F.when(~F.col("_too_large"), F.coalesce(F.col("high"), F.lit(0)) + F.col("_k"))
                    .cast("bigint").alias("offset"),
                    F.when(F.col("_too_large"), F.lit("too_large")).alias("error")))


def arrivals(records: DataFrame, n: int, chunk: int = CHUNK) -> DataFrame:
    """``partition, offset, new_partition, arrival`` of one topic's records for ``n`` new partitions.

    A record arrived when the latest record up to it was produced: timestamps may go back within
    a partition, arrivals never do.
    """
    placed = assign_partitions(records, n).select(
        "partition", "offset", "timestamp", "new_partition", chunk_of(F.col("offset"), chunk).alias("_chunk"))
    return running_max(placed, ["partition"], ["_chunk"], ["offset"], "timestamp", "arrival").drop(
        "timestamp", "_chunk")


def new_offsets(arrived: DataFrame) -> DataFrame:
    """Number the records of each new partition from 0 by arrival, old partition and old offset.

    Records of one old partition so keep their order. ``arrived`` is a stored result of ``arrivals``.
    """
    return rank_from(arrived, ["new_partition"], floor_to(F.col("arrival"), 60_000_000),
                     ["arrival", "partition", "offset"], "new_offset").select(
        "partition", "offset", "new_partition", "new_offset")


def resume_positions(places: DataFrame, positions: DataFrame, n: int) -> DataFrame:
    """``group_id, new_partition, position``: where each group goes on in each new partition.

    That is the first record the group has not read, or the end of the partition. ``places`` comes
    from ``new_offsets``, ``positions`` (group_id, partition, position) from the old partitions. A
    group misses nothing, but may read again what it had read from a faster partition.
    """
    old = broadcast_summary(positions.select("group_id", "partition", "position"))
    first = places.join(old, "partition").filter("offset >= position").groupBy("group_id", "new_partition").agg(
        F.min("new_offset").alias("first"))
    ends = places.groupBy("new_partition").agg((F.max("new_offset") + 1).alias("end"))
    return positions.select("group_id").distinct().select(
        "group_id", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("new_partition")).join(
        first, ["group_id", "new_partition"], "left").join(ends, "new_partition", "left").select(
        "group_id", "new_partition", F.coalesce("first", "end", F.lit(0)).cast("bigint").alias("position"))
