"""Jobs over the message log and consumer groups: bounds, lag, unread records,
audits, ordering, retention and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noteflow.operators import log as L
from noteflow.operators import monitor as M
from noteflow.plans.common import (AS_OF, MAIN_PARTITIONS, MAIN_TOPIC, MIRROR_GROUP,
                                   RETENTION, RETRY_TOPIC, SEEK_TIME, SIZE_BUDGET, WRITER_GROUP,
                                   instant, table)


def _records(spark, root):
    return table(spark, root, "records")


def log_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Low and high offsets and record count of every partition, empty ones too."""
    return L.log_bounds(_records(spark, root), table(spark, root, "topic_partitions"))


LOG_BOUNDS_SQL = """
SELECT p.topic, p.partition, coalesce(min(r."offset"), 0)::BIGINT AS low,
       coalesce(max(r."offset") + 1, 0)::BIGINT AS high, count(r."offset")::BIGINT AS n_records
FROM topic_partitions p LEFT JOIN records r ON r.topic = p.topic AND r.partition = p.partition
GROUP BY p.topic, p.partition
"""


def partition_spread(spark: SparkSession, root: str) -> DataFrame:
    """Records, distinct keys, unkeyed records and topic share of each partition."""
    return L.partition_spread(_records(spark, root), table(spark, root, "topic_partitions"))


PARTITION_SPREAD_SQL = """
WITH s AS (
  SELECT p.topic, p.partition, count(r."offset")::BIGINT AS n_records,
         count(DISTINCT r.key)::BIGINT AS n_keys,
         count(r."offset") FILTER (WHERE r.key IS NULL)::BIGINT AS n_null_keys
  FROM topic_partitions p LEFT JOIN records r ON r.topic = p.topic AND r.partition = p.partition
  GROUP BY p.topic, p.partition)
SELECT *, CASE WHEN sum(n_records) OVER (PARTITION BY topic) > 0
               THEN n_records / sum(n_records) OVER (PARTITION BY topic) ELSE 0.0 END AS share
FROM s
"""


def offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing offsets inside each partition."""
    return L.offset_gaps(_records(spark, root))


OFFSET_GAPS_SQL = """
WITH w AS (SELECT topic, partition, "offset",
                  lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev
           FROM records)
SELECT topic, partition, count(*)::BIGINT AS n_records, min("offset") AS low,
       max("offset") + 1 AS high, count(*) FILTER (WHERE "offset" - prev > 1)::BIGINT AS n_gaps,
       (max("offset") + 1 - min("offset") - count(*))::BIGINT AS n_missing
FROM w GROUP BY topic, partition
"""


def assign_partitions(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Keyed partition assignment of every record for a topic of ``n`` partitions."""
    return L.assign_partitions(_records(spark, root), n).select(
        "topic", "partition", "offset", "new_partition")


ASSIGN_PARTITIONS_SQL = """
SELECT topic, partition, "offset",
       CASE WHEN key IS NULL THEN "offset" % 3
            ELSE ('0x' || substr(md5(key), 1, 8))::BIGINT % 3 END::INTEGER AS new_partition
FROM records
"""


def retain_by_time(spark: SparkSession, root: str, as_of: str = AS_OF,
                   retention: str = RETENTION) -> DataFrame:
    """Records younger than the retention period at ``as_of``."""
    return L.retain_by_time(_records(spark, root), instant(as_of), retention).select(
        "topic", "partition", "offset", "timestamp")


RETAIN_BY_TIME_SQL = """
SELECT topic, partition, "offset", timestamp FROM records
WHERE timestamp >= TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 7 DAY
"""


def retain_by_size(spark: SparkSession, root: str, max_bytes: int = SIZE_BUDGET) -> DataFrame:
    """Each partition's newest records within a byte budget."""
    return L.retain_by_size(_records(spark, root), max_bytes)


RETAIN_BY_SIZE_SQL = """
WITH s AS (
  SELECT topic, partition, "offset",
         sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0))
           OVER (PARTITION BY topic, partition ORDER BY "offset" DESC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS retained_bytes
  FROM records)
SELECT * FROM s WHERE retained_bytes <= 1000000
"""


def compact_log(spark: SparkSession, root: str) -> DataFrame:
    """The latest record of each key per partition, plus all unkeyed records."""
    return L.compact_log(_records(spark, root))


COMPACT_LOG_SQL = """
SELECT topic, partition, "offset", key, value, (key IS NOT NULL AND value IS NULL) AS tombstone
FROM (SELECT *, row_number() OVER (PARTITION BY topic, partition, key ORDER BY "offset" DESC) AS rn
      FROM records)
WHERE key IS NULL OR rn = 1
"""


def sample_records(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible 1% sample of each partition."""
    return L.sample_records(_records(spark, root))


SAMPLE_RECORDS_SQL = """
SELECT * FROM records
WHERE ('0x' || substr(md5(topic || ':' || partition::VARCHAR || ':' || "offset"::VARCHAR), 1, 8))::BIGINT
      % 100 = 0
"""


def seek_offsets_by_time(spark: SparkSession, root: str, t: str = SEEK_TIME) -> DataFrame:
    """Per partition: the first offset at or after a point in time."""
    return L.seek_offsets_by_time(_records(spark, root), table(spark, root, "topic_partitions"),
                                  instant(t))


SEEK_OFFSETS_BY_TIME_SQL = """
WITH f AS (SELECT topic, partition, min("offset") AS "offset" FROM records
           WHERE timestamp >= TIMESTAMPTZ '2024-03-01 00:00:00+00' GROUP BY topic, partition)
SELECT p.topic, p.partition, f."offset", r.timestamp
FROM topic_partitions p
LEFT JOIN f ON f.topic = p.topic AND f.partition = p.partition
LEFT JOIN records r ON r.topic = f.topic AND r.partition = f.partition AND r."offset" = f."offset"
"""


def committed_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Each group's position per partition from its latest commit."""
    return M.committed_offsets(table(spark, root, "offset_commits"))


COMMITTED_OFFSETS_SQL = """
WITH c AS (SELECT DISTINCT * FROM offset_commits)
SELECT group_id, topic, partition, arg_max("offset", commit_seq) + 1 AS next_offset,
       arg_max(committed_at, commit_seq) AS committed_at, count(DISTINCT commit_seq)::BIGINT AS n_commits
FROM c GROUP BY group_id, topic, partition
"""


def _positions(spark, root):
    bounds = log_bounds(spark, root)
    committed = committed_offsets(spark, root)
    return M.group_positions(bounds, committed, table(spark, root, "consumer_groups"))


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """Lag per group and partition, with a total row per group and topic."""
    return M.consumer_lag(log_bounds(spark, root), committed_offsets(spark, root),
                          table(spark, root, "consumer_groups"))


_POSITIONS_SQL = """
WITH b AS (""" + LOG_BOUNDS_SQL + """),
c AS (""" + COMMITTED_OFFSETS_SQL + """),
pos AS (
  SELECT g.group_id, b.topic, b.partition, b.low, b.high,
         greatest(coalesce(c.next_offset,
                           CASE WHEN g.reset = 'latest' THEN b.high ELSE b.low END), b.low) AS position
  FROM (SELECT DISTINCT group_id, topic, reset FROM consumer_groups) g
  JOIN b ON b.topic = g.topic
  LEFT JOIN c ON c.group_id = g.group_id AND c.topic = b.topic AND c.partition = b.partition)
"""

CONSUMER_LAG_SQL = _POSITIONS_SQL + """
SELECT group_id, topic, partition, high, position, greatest(high - position, 0)::BIGINT AS lag FROM pos
UNION ALL
SELECT g.group_id, g.topic, NULL, NULL, NULL, coalesce(sum(greatest(p.high - p.position, 0)), 0)::BIGINT
FROM (SELECT DISTINCT group_id, topic FROM consumer_groups) g
LEFT JOIN pos p ON p.group_id = g.group_id AND p.topic = g.topic
GROUP BY g.group_id, g.topic
"""


def unread_records(spark: SparkSession, root: str) -> DataFrame:
    """What each group has yet to read."""
    return M.unread_records(_records(spark, root), _positions(spark, root)).select(
        "group_id", "topic", "partition", "offset")


UNREAD_RECORDS_SQL = _POSITIONS_SQL + """
SELECT p.group_id, r.topic, r.partition, r.offset
FROM records r JOIN pos p ON p.topic = r.topic AND p.partition = r.partition
WHERE r.offset >= p.position
"""


def unread_expiring(spark: SparkSession, root: str, as_of: str = AS_OF,
                    retention: str = RETENTION) -> DataFrame:
    """Unread records that time retention would remove, per group and partition."""
    unread = M.unread_records(_records(spark, root), _positions(spark, root))
    cutoff = instant(as_of) - F.expr(f"INTERVAL {retention}")
    return M.unread_expiring(unread, cutoff)


UNREAD_EXPIRING_SQL = _POSITIONS_SQL + """
SELECT p.group_id, r.topic, r.partition, count(*)::BIGINT AS n_expiring,
       min(r.offset) AS first_offset, max(r.offset) AS last_offset
FROM records r JOIN pos p ON p.topic = r.topic AND p.partition = r.partition
WHERE r.offset >= p.position AND r.timestamp < TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 7 DAY
GROUP BY p.group_id, r.topic, r.partition
"""


def group_read_overlap(spark: SparkSession, root: str, first: str = WRITER_GROUP,
                       second: str = MIRROR_GROUP, topic: str = MAIN_TOPIC) -> DataFrame:
    """Records read by both, one or neither of two groups, per partition."""
    return M.group_read_overlap(_records(spark, root), _positions(spark, root), first, second,
                                topic)


GROUP_READ_OVERLAP_SQL = _POSITIONS_SQL + """
, r AS (
  SELECT r.partition,
         coalesce(r.offset < p1.position, false) AS a, coalesce(r.offset < p2.position, false) AS b
  FROM records r
  LEFT JOIN pos p1 ON p1.group_id = 'notebook-writer' AND p1.topic = r.topic AND p1.partition = r.partition
  LEFT JOIN pos p2 ON p2.group_id = 'mirror-analytics' AND p2.topic = r.topic AND p2.partition = r.partition
  WHERE r.topic = 'notes.inbound')
SELECT partition, count(*) FILTER (WHERE a AND b)::BIGINT AS n_both,
       count(*) FILTER (WHERE a AND NOT b)::BIGINT AS n_only_first,
       count(*) FILTER (WHERE NOT a AND b)::BIGINT AS n_only_second,
       count(*) FILTER (WHERE NOT a AND NOT b)::BIGINT AS n_neither
FROM r GROUP BY partition
"""


def delivery_audit(spark: SparkSession, root: str, group: str = WRITER_GROUP) -> DataFrame:
    """Each record of the writer's topics labelled once, duplicated, lost or pending."""
    return M.delivery_audit(_records(spark, root), table(spark, root, "deliveries"),
                            committed_offsets(spark, root), group)


DELIVERY_AUDIT_SQL = """
WITH c AS (""" + COMMITTED_OFFSETS_SQL + """),
d AS (SELECT topic, partition, "offset", count(*) AS n FROM deliveries
      WHERE group_id = 'notebook-writer' GROUP BY ALL),
t AS (SELECT topic FROM deliveries WHERE group_id = 'notebook-writer'
      UNION SELECT topic FROM c WHERE group_id = 'notebook-writer')
SELECT r.topic, r.partition, r.offset, coalesce(d.n, 0)::BIGINT AS n_deliveries,
       CASE WHEN d.n = 1 THEN 'once' WHEN d.n >= 2 THEN 'duplicated'
            WHEN r.offset < c.next_offset THEN 'lost' ELSE 'pending' END AS label
FROM records r
LEFT JOIN d ON d.topic = r.topic AND d.partition = r.partition AND d.offset = r.offset
LEFT JOIN c ON c.group_id = 'notebook-writer' AND c.topic = r.topic AND c.partition = r.partition
WHERE r.topic IN (SELECT topic FROM t)
"""


def check_order(spark: SparkSession, root: str) -> DataFrame:
    """Per key: records whose producer timestamp goes back in log order."""
    return M.check_order(_records(spark, root))


CHECK_ORDER_SQL = """
WITH w AS (SELECT topic, key, partition, timestamp,
                  lag(timestamp) OVER (PARTITION BY topic, key ORDER BY partition, "offset") AS prev
           FROM records WHERE key IS NOT NULL)
SELECT topic, key, count(*)::BIGINT AS n_records,
       count(*) FILTER (WHERE timestamp < prev)::BIGINT AS n_violations,
       count(DISTINCT partition)::BIGINT AS n_partitions
FROM w GROUP BY topic, key
"""


def commit_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Commits that moved a group's position backwards."""
    return M.commit_regressions(table(spark, root, "offset_commits"))


COMMIT_REGRESSIONS_SQL = """
WITH c AS (SELECT DISTINCT * FROM offset_commits),
w AS (SELECT *, lag("offset") OVER (PARTITION BY group_id, topic, partition ORDER BY commit_seq) AS prev
      FROM c)
SELECT group_id, topic, partition, commit_seq, "offset", prev AS previous_offset,
       prev - "offset" AS reread, committed_at
FROM w WHERE "offset" < prev
"""


def keys_split_across_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Keys seen on more than one partition of a topic."""
    return M.keys_split_across_partitions(_records(spark, root))


KEYS_SPLIT_ACROSS_PARTITIONS_SQL = """
WITH per AS (SELECT topic, key, partition, count(*) AS n FROM records
             WHERE key IS NOT NULL GROUP BY ALL),
k AS (SELECT topic, key, count(*)::BIGINT AS n_partitions, sum(n)::BIGINT AS n_records,
             arg_max(partition, n * 100000 - partition) AS main_partition, max(n) AS main_n
      FROM per GROUP BY topic, key)
SELECT topic, key, n_partitions, n_records, main_partition, (n_records - main_n)::BIGINT AS n_stray
FROM k WHERE n_partitions >= 2
"""


def key_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Bursts of each key's records separated by more than 30 minutes of silence."""
    return M.key_sessions(_records(spark, root), gap_minutes)


KEY_SESSIONS_SQL = """
WITH w AS (SELECT topic, key, partition, timestamp,
                  CASE WHEN lag(timestamp) OVER (PARTITION BY topic, key ORDER BY timestamp) IS NULL
                         OR timestamp - lag(timestamp) OVER (PARTITION BY topic, key ORDER BY timestamp)
                            > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
           FROM records WHERE key IS NOT NULL),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY topic, key ORDER BY timestamp
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM w)
SELECT topic, key, min(timestamp) AS session_start, max(timestamp) + INTERVAL 30 MINUTE AS session_end,
       count(*)::BIGINT AS n_records, count(DISTINCT partition)::BIGINT AS n_partitions
FROM s GROUP BY topic, key, sid
"""


def lag_over_time(spark: SparkSession, root: str, group: str = WRITER_GROUP) -> DataFrame:
    """Hourly lag history of the writer group per partition."""
    return M.lag_over_time(_records(spark, root), table(spark, root, "offset_commits"), group)


def ingest_log(spark: SparkSession, root: str, topic: str = MAIN_TOPIC,
               start: str = "earliest", state: str | None = None) -> DataFrame:
    """Read one topic of the log from its earliest (or latest) position.

    ``latest`` saves the log's bounds in the folder ``state`` on the first run, which returns
    nothing; runs with the same folder return the records added since.
    """
    from noteflow.session import run_dir
    from noteflow.sources.log import read_log
    from noteflow.sources.tables import table_path
    if start == "latest":
        state = state or run_dir(spark, "ingest_log")
    return read_log(spark, table_path(root, "records"), topic, start, state=state)


def republish_batch(spark: SparkSession, records: DataFrame, out: str, batch_id: int = 0,
                    source_topic: str = RETRY_TOPIC, target_topic: str = MAIN_TOPIC,
                    n: int = MAIN_PARTITIONS) -> DataFrame:
    """Republish ``source_topic`` into ``target_topic``, continuing its offsets.

    Target bounds come from the log plus the batches republished before this one, so
    a replay of the batch gets the same numbers. Writes the receipts first, then the
    accepted records as a log batch under ``out``; returns the receipts.
    """
    from noteflow.sources import sinks
    earlier = sinks.read_log_batches(spark, f"{out}/log", before=batch_id)
    target = records.unionByName(earlier.drop("batch")).filter(F.col("topic") == target_topic)
    highs = L.partition_stats(target).select("partition", "high")
    source = records.filter(F.col("topic") == source_topic)
    rec = L.receipts(source, highs, n)
    path = sinks.write_batch(rec, f"{out}/receipts", batch_id)
    written = spark.read.parquet(path)
    accepted = (written.filter(F.col("error").isNull())
                .join(source.select(F.col("partition").alias("source_partition"),
                                    F.col("offset").alias("source_offset"), "value", "timestamp"),
                      ["source_partition", "source_offset"])
                .select(F.lit(target_topic).alias("topic"), "partition", "offset", "key", "value",
                        "timestamp"))
    sinks.publish(accepted, f"{out}/log", batch_id)
    return written


def republish_with_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Republish the retry topic into the main topic and report a receipt per record."""
    from noteflow.session import run_dir
    return republish_batch(spark, _records(spark, root), run_dir(spark, "republish"))


def lag_forecast(spark: SparkSession, root: str, group: str = WRITER_GROUP) -> DataFrame:
    """Hours until the writer group's lag clears at its consumption rate of the last day."""
    return M.lag_forecast(lag_over_time(spark, root, group))
