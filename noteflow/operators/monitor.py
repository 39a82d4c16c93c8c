"""Consumer-group monitoring over the log: committed positions, lag, unread records,
delivery audits, ordering checks, commit regressions and key sessions.

A group's *position* in a partition is the next offset it will read: the offset of
its deciding commit plus one. Without a commit it starts at ``low`` (reset
``earliest``) or ``high`` (reset ``latest``), and it is never below ``low``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noteflow.functions.timeutil import MICROS_PER_HOUR, floor_to
from noteflow.operators.joins import broadcast_if_small, broadcast_summary
from noteflow.operators.ordering import CHUNK, chunk_of, with_previous

LOG_PARTITION = ["topic", "partition"]
GROUP_PARTITION = ["group_id", "topic", "partition"]


def distinct_commits(commits: DataFrame) -> DataFrame:
    """Commits with repeated rows counted once (rows equal in ``commit_seq`` are copies)."""
    return commits.dropDuplicates(["commit_seq"])


def committed_offsets(commits: DataFrame) -> DataFrame:
    """Each group's position per partition: the commit of largest ``commit_seq`` wins,
    even when its offset is lower than an earlier one's."""
    deciding = F.max_by(F.struct("offset", "committed_at"), F.col("commit_seq"))
    return (distinct_commits(commits).groupBy(*GROUP_PARTITION)
            .agg(deciding.alias("c"), F.count(F.lit(1)).alias("n_commits"))
            .select(*GROUP_PARTITION, (F.col("c.offset") + 1).alias("next_offset"),
                    F.col("c.committed_at").alias("committed_at"), "n_commits"))


def group_positions(bounds: DataFrame, committed: DataFrame, groups: DataFrame) -> DataFrame:
    """``group_id, topic, partition, low, high, position`` for every group and partition
    of its topic. ``bounds`` is the result of ``log_bounds``."""
    g = broadcast_if_small(groups.select("group_id", "topic", "reset")
                           .dropDuplicates(["group_id", "topic"]))
    pairs = g.join(bounds, "topic", "inner")
    pos = committed.select(*GROUP_PARTITION, "next_offset")
    joined = pairs.join(pos, GROUP_PARTITION, "left")
    start = F.when(F.col("reset") == "latest", F.col("high")).otherwise(F.col("low"))
    position = F.greatest(F.coalesce(F.col("next_offset"), start), F.col("low"))
    return joined.select(*GROUP_PARTITION, "low", "high", position.alias("position"))


def consumer_lag(bounds: DataFrame, committed: DataFrame, groups: DataFrame) -> DataFrame:
    """Lag (``high - position``, at least 0) per group and partition, plus one total
    row per group and topic with a null partition. Lag counts offsets, not records."""
    per = group_positions(bounds, committed, groups).withColumn(
        "lag", F.greatest(F.col("high") - F.col("position"), F.lit(0)).cast("bigint"))
    rows = per.select(*GROUP_PARTITION, "high", "position", "lag")
    totals = (groups.select("group_id", "topic").dropDuplicates()
              .join(per.groupBy("group_id", "topic").agg(F.sum("lag").alias("lag")),
                    ["group_id", "topic"], "left")
              .select("group_id", "topic", F.lit(None).cast("int").alias("partition"),
                      F.lit(None).cast("bigint").alias("high"),
                      F.lit(None).cast("bigint").alias("position"),
                      F.coalesce(F.col("lag"), F.lit(0)).cast("bigint").alias("lag")))
    return rows.unionByName(totals)


def unread_records(records: DataFrame, positions: DataFrame) -> DataFrame:
    """For each group: the records of its topic at or after its position, per partition.

    ``positions`` (from ``group_positions``) has one row per group and partition, so
    it is broadcast after a size check; the log is never shuffled by partition.
    """
    pos = broadcast_summary(positions.select(*GROUP_PARTITION, "position"))
    return (records.join(pos, LOG_PARTITION, "inner")
            .filter(F.col("offset") >= F.col("position"))
            .drop("position"))


def delivery_audit(records: DataFrame, deliveries: DataFrame, committed: DataFrame,
                   group: str) -> DataFrame:
    """Label each record of the group's topics: ``once``, ``duplicated``, ``lost``
    (never delivered, behind the commit) or ``pending`` (never delivered, ahead)."""
    mine = deliveries.filter(F.col("group_id") == group)
    commits = committed.filter(F.col("group_id") == group)
    topics = broadcast_summary(mine.select("topic").union(commits.select("topic")).distinct())
    counts = mine.groupBy(*LOG_PARTITION, "offset").agg(F.count(F.lit(1)).alias("n_deliveries"))
    pos = broadcast_summary(commits.select(*LOG_PARTITION, F.col("next_offset").alias("position")))
    audited = (records.join(topics, "topic", "left_semi").select(*LOG_PARTITION, "offset")
               .join(counts, [*LOG_PARTITION, "offset"], "left")
               .join(pos, LOG_PARTITION, "left")
               .withColumn("n_deliveries", F.coalesce("n_deliveries", F.lit(0)).cast("bigint")))
    label = (F.when(F.col("n_deliveries") == 1, F.lit("once"))
             .when(F.col("n_deliveries") >= 2, F.lit("duplicated"))
             .when(F.col("offset") < F.col("position"), F.lit("lost"))
             .otherwise(F.lit("pending")))
    return audited.select(*LOG_PARTITION, "offset", "n_deliveries", label.alias("label"))


def check_order(records: DataFrame, chunk: int = CHUNK, by: str = "key",
                seq_col: str = "timestamp") -> DataFrame:
    """Per topic and key: records whose ``seq_col`` (the producer timestamp) is earlier
    than that of the previous record of the key in log order (partition, then offset).
    Null keys are left out. With ``by="partition"`` the scope is each partition, which
    holds a total order, and the result has one row per partition.

    Windows run per key, partition and offset chunk, so a hot key is spread over many
    tasks; the borders between chunks are bridged by a per-chunk summary.
    """
    if by == "partition":
        part = (records.select("topic", "partition", "offset", F.col(seq_col).alias("_seq"))
                .withColumn("_chunk", chunk_of(F.col("offset"), chunk)))
        prev = with_previous(part, LOG_PARTITION, ["_chunk"], ["offset"], "_seq", "_prev")
        return prev.groupBy(*LOG_PARTITION).agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_if(F.col("_seq") < F.col("_prev")).alias("n_violations"))
    if by != "key":
        raise ValueError("by must be 'key' or 'partition'")
    if seq_col != "timestamp":
        records = records.withColumn("timestamp", F.col(seq_col))
    keyed = (records.filter(F.col("key").isNotNull())
             .select("topic", "key", "partition", "offset", "timestamp")
             .withColumn("_chunk", chunk_of(F.col("offset"), chunk)))
    prev = with_previous(keyed, ["topic", "key"], ["partition", "_chunk"],
                         ["partition", "offset"], "timestamp", "_prev_ts")
    return prev.groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("timestamp") < F.col("_prev_ts")).alias("n_violations"),
        F.count_distinct("partition").alias("n_partitions"))


def commit_regressions(commits: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Commits whose offset is lower than the group's previous commit on the partition;
    ``reread`` is how many offsets will be read again."""
    c = distinct_commits(commits).withColumn("_chunk", chunk_of(F.col("commit_seq"), chunk))
    prev = with_previous(c, GROUP_PARTITION, ["_chunk"], ["commit_seq"], "offset",
                         "previous_offset")
    return (prev.filter(F.col("offset") < F.col("previous_offset"))
            .select(*GROUP_PARTITION, "commit_seq", "offset", "previous_offset",
                    (F.col("previous_offset") - F.col("offset")).alias("reread"),
                    "committed_at"))


def keys_split_across_partitions(records: DataFrame) -> DataFrame:
    """Keys found on two or more partitions of a topic, with their main partition
    (most records, ties to the lowest number) and the records outside it."""
    per = (records.filter(F.col("key").isNotNull())
           .groupBy("topic", "key", "partition").agg(F.count(F.lit(1)).alias("n")))
    main = F.max_by(F.col("partition"), F.struct(F.col("n"), -F.col("partition")))
    return (per.groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("n_partitions"), F.sum("n").alias("n_records"),
        main.alias("main_partition"), F.max("n").alias("_main_n"))
        .filter(F.col("n_partitions") >= 2)
        .select("topic", "key", "n_partitions", "n_records", "main_partition",
                (F.col("n_records") - F.col("_main_n")).alias("n_stray")))


def key_sessions(records: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Bursts of a key's records separated by more than ``gap_minutes`` of silence.

    Records are first summarised per key and cell of ``gap_minutes`` (two records in
    one cell are never a session apart), then sessions are cut between consecutive
    cells. A key has at most one cell per ``gap_minutes``, so the window over cells
    stays small however many records a key has.
    """
    gap = gap_minutes * 60_000_000
    cells = (records.filter(F.col("key").isNotNull())
             .groupBy("topic", "key", floor_to(F.col("timestamp"), gap).alias("_cell"))
             .agg(F.count(F.lit(1)).alias("_n"), F.min("timestamp").alias("_first"),
                  F.max("timestamp").alias("_last"),
                  F.collect_set("partition").alias("_parts")))
    w = Window.partitionBy("topic", "key").orderBy("_cell")
    gap_before = F.unix_micros(F.col("_first")) - F.unix_micros(F.lag("_last").over(w))
    flagged = cells.withColumn("_new", F.coalesce(gap_before > gap, F.lit(True)).cast("int"))
    sessions = flagged.withColumn("_session", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (sessions.groupBy("topic", "key", "_session").agg(
        F.min("_first").alias("session_start"),
        F.max("_last").alias("_end"),
        F.sum("_n").alias("n_records"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_parts")))).alias("n_partitions"))
        .select("topic", "key", "session_start",
                (F.col("_end") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("session_end"),
                F.col("n_records").cast("bigint"), F.col("n_partitions").cast("bigint")))


def unread_expiring(unread: DataFrame, cutoff) -> DataFrame:
    """Unread records older than ``cutoff`` (retention would remove them), per group."""
    return (unread.filter(F.col("timestamp") < cutoff).groupBy(*GROUP_PARTITION)
            .agg(F.count(F.lit(1)).alias("n_expiring"), F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset")))


def group_read_overlap(records: DataFrame, positions: DataFrame, first: str, second: str,
                       topic: str) -> DataFrame:
    """Per partition of ``topic`` with records: records read by both groups, by one
    only, or by neither (read means offset below the group's position)."""
    pos = positions.filter(F.col("topic") == topic)
    p1 = pos.filter(F.col("group_id") == first).select(*LOG_PARTITION, F.col("position").alias("_p1"))
    p2 = pos.filter(F.col("group_id") == second).select(*LOG_PARTITION, F.col("position").alias("_p2"))
    both = broadcast_summary(p1.join(p2, LOG_PARTITION, "full"))
    r = (records.filter(F.col("topic") == topic).select(*LOG_PARTITION, "offset")
         .join(both, LOG_PARTITION, "left"))
    read1 = F.coalesce(F.col("offset") < F.col("_p1"), F.lit(False))
    read2 = F.coalesce(F.col("offset") < F.col("_p2"), F.lit(False))
    return r.groupBy("partition").agg(
        F.count_if(read1 & read2).alias("n_both"),
        F.count_if(read1 & ~read2).alias("n_only_first"),
        F.count_if(~read1 & read2).alias("n_only_second"),
        F.count_if(~read1 & ~read2).alias("n_neither"))


def lag_over_time(records: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Hourly lag history of ``group`` per partition it has commits for.

    At each whole UTC hour ``E`` (from the first boundary after the partition's
    earliest record or commit to the first one at or after its latest), ``high`` is one
    more than the largest offset of records before ``E`` and ``position`` one more than
    the offset of the latest commit (by ``commit_seq``) made before ``E``.
    """
    mine = distinct_commits(commits).filter(F.col("group_id") == group)
    parts = mine.select(*LOG_PARTITION).distinct()
    recs = records.join(broadcast_summary(parts), LOG_PARTITION, "left_semi")

    def next_hour(ts):
        return floor_to(ts, MICROS_PER_HOUR) + F.expr("INTERVAL 1 HOUR")

    rec_h = recs.groupBy(*LOG_PARTITION, next_hour(F.col("timestamp")).alias("hour_end")).agg(
        F.max("offset").alias("_max_offset"), F.min("timestamp").alias("_t0"),
        F.max("timestamp").alias("_t1"))
    com_h = mine.groupBy(*LOG_PARTITION, next_hour(F.col("committed_at")).alias("hour_end")).agg(
        F.max_by(F.struct("commit_seq", "offset"), F.col("commit_seq")).alias("_commit"),
        F.min("committed_at").alias("_t0"), F.max("committed_at").alias("_t1"))
    span = (rec_h.select(*LOG_PARTITION, "_t0", "_t1").unionByName(
        com_h.select(*LOG_PARTITION, "_t0", "_t1"))
        .groupBy(*LOG_PARTITION).agg(F.min("_t0").alias("_t0"), F.max("_t1").alias("_t1")))
    last_hour = F.when(floor_to(F.col("_t1"), MICROS_PER_HOUR) == F.col("_t1"), F.col("_t1")) \
        .otherwise(next_hour(F.col("_t1")))
    # All events on one whole hour: there is no boundary after them to report.
    grid = span.where(next_hour(F.col("_t0")) <= last_hour).select(*LOG_PARTITION, F.explode(F.sequence(
        next_hour(F.col("_t0")), last_hour, F.expr("INTERVAL 1 HOUR"))).alias("hour_end"))
    w = (Window.partitionBy(*LOG_PARTITION).orderBy("hour_end")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = (grid.join(rec_h.select(*LOG_PARTITION, "hour_end", "_max_offset"),
                        [*LOG_PARTITION, "hour_end"], "left")
              .join(com_h.select(*LOG_PARTITION, "hour_end", "_commit"),
                    [*LOG_PARTITION, "hour_end"], "left"))
    high = F.coalesce(F.max("_max_offset").over(w) + 1, F.lit(0))
    position = F.coalesce(F.max("_commit").over(w).getField("offset") + 1, F.lit(0))
    return (joined.select(*LOG_PARTITION, "hour_end", high.alias("high"),
                          position.alias("position"))
            .withColumn("lag", F.greatest(F.col("high") - F.col("position"), F.lit(0)))
            .select(*LOG_PARTITION, "hour_end", F.col("high").cast("bigint"),
                    F.col("position").cast("bigint"), F.col("lag").cast("bigint")))


def lag_forecast(history: DataFrame, window_hours: int = 24) -> DataFrame:
    """Hours until each partition's lag is cleared at the recent consumption rate.

    ``history`` is the result of ``lag_over_time``. For each topic and partition the
    latest hour gives the lag; the rate is the position gained over the last
    ``window_hours`` hours (or since the first hour, if the history is shorter) per
    hour. ``hours_to_clear`` is lag divided by rate, 0 with no lag, and null when the
    group made no progress. Windows run over one partition's hours, which the time
    span bounds.
    """
    w = Window.partitionBy(*LOG_PARTITION).orderBy("hour_end")
    back = F.lag("position", window_hours).over(w)
    first = F.first("position").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    n_back = F.least(F.row_number().over(w) - 1, F.lit(window_hours))
    last = F.row_number().over(Window.partitionBy(*LOG_PARTITION).orderBy(F.col("hour_end").desc()))
    rated = (history
             .withColumn("_gain", F.col("position") - F.coalesce(back, first))
             .withColumn("_hours", n_back)
             .withColumn("_last", last))
    rate = F.when(F.col("_hours") > 0, F.col("_gain") / F.col("_hours"))
    return (rated.filter(F.col("_last") == 1)
            .withColumn("rate_per_hour", rate)
            .withColumn("hours_to_clear",
                        F.when(F.col("lag") == 0, F.lit(0.0))
                        .when(F.col("rate_per_hour") > 0, F.col("lag") / F.col("rate_per_hour")))
            .select(*LOG_PARTITION, "hour_end", "lag", "rate_per_hour", "hours_to_clear"))
