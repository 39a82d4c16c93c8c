"""Traffic, delivery and payload reports over the log and the writer's deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noteflow.operators import codec
from noteflow.operators import tasks as task_ops
from noteflow.operators import traffic as T
from noteflow.plans.common import MAIN_TOPIC, records_to_decode, table
from noteflow.plans.tasks import first_fetches


def _decoded(spark, root, keep=("timestamp",)):
    return codec.decode_records(records_to_decode(spark, root), keep=keep)


def hourly_topic_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Records, bytes, distinct keys and unkeyed records per topic and UTC hour."""
    return T.hourly_topic_throughput(table(spark, root, "records"))


HOURLY_TOPIC_THROUGHPUT_SQL = """
SELECT topic, time_bucket(INTERVAL 1 HOUR, timestamp) AS hour_start, count(*)::BIGINT AS n_records,
       sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0))::BIGINT AS n_bytes,
       count(DISTINCT key)::BIGINT AS n_keys, count(*) FILTER (WHERE key IS NULL)::BIGINT AS n_null_keys
FROM records GROUP BY ALL
"""


def dead_letter_summary(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined records per topic, UTC day and reason."""
    return T.dead_letter_summary(_decoded(spark, root))


def category_daily_volume(spark: SparkSession, root: str, topic: str = MAIN_TOPIC) -> DataFrame:
    """Notes and distinct tasks per category and UTC day on the main topic."""
    recs = records_to_decode(spark, root).filter(F.col("topic") == topic)
    defaulted = codec.apply_defaults(codec.decode_records(recs, keep=("timestamp",)))
    return T.category_daily_volume(defaulted)


def resent_notes(spark: SparkSession, root: str) -> DataFrame:
    """Task ids published more than once, across topics."""
    return T.resent_notes(_decoded(spark, root, keep=("value", "timestamp")))


def duplicate_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Values stored byte for byte more than once in the log."""
    return T.duplicate_payloads(table(spark, root, "records"))


DUPLICATE_PAYLOADS_SQL = """
SELECT md5(value) AS value_md5, count(*)::BIGINT AS n_copies, octet_length(value)::BIGINT AS n_bytes,
       count(DISTINCT topic)::BIGINT AS n_topics, min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM records WHERE value IS NOT NULL
GROUP BY value HAVING count(*) >= 2
"""


def top_keys(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The twenty busiest keys per topic."""
    return T.top_keys(table(spark, root, "records"), k)


TOP_KEYS_SQL = """
WITH t AS (SELECT topic, count(*) AS total FROM records GROUP BY topic),
c AS (SELECT topic, key, count(*)::BIGINT AS n_records FROM records WHERE key IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY n_records DESC, key) AS rank FROM c)
SELECT r.topic, r.rank::INTEGER AS rank, r.key, r.n_records, r.n_records / t.total AS share
FROM r JOIN t USING (topic) WHERE rank <= 20
"""


def heavy_hitter_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys holding at least 1% of their topic's records."""
    return T.heavy_hitter_keys(table(spark, root, "records"))


def approx_distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct keys and exact record count per partition."""
    return T.approx_distinct_keys(table(spark, root, "records"),
                                  table(spark, root, "topic_partitions"))


def approx_value_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of value sizes per topic."""
    return T.approx_value_size_quantiles(table(spark, root, "records"))


def approx_daily_active_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct tasks that produced notes, per UTC day."""
    return T.approx_daily_active(_decoded(spark, root))


def notebook_activity(spark: SparkSession, root: str) -> DataFrame:
    """Entries, distinct notes and repeated attempts per notebook and day."""
    return T.notebook_activity(table(spark, root, "deliveries"))


NOTEBOOK_ACTIVITY_SQL = """
WITH w AS (SELECT topic, partition, "offset", count(*) AS n,
                  arg_min_null(destination, delivered_at) AS destination,
                  arg_min_null(note_id, delivered_at) AS note_id, min(delivered_at) AS first
           FROM deliveries WHERE outcome = 'written' GROUP BY ALL)
SELECT destination, (first AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS n_entries,
       count(DISTINCT note_id)::BIGINT AS n_notes, sum(n - 1)::BIGINT AS n_repeat_attempts
FROM w GROUP BY ALL
"""


def redelivery_rate(spark: SparkSession, root: str) -> DataFrame:
    """Redelivered records per group, topic and day."""
    return T.redelivery_rate(table(spark, root, "deliveries"))


REDELIVERY_RATE_SQL = """
WITH per AS (SELECT group_id, topic, partition, "offset", min(delivered_at) AS first, count(*) AS n
             FROM deliveries GROUP BY ALL)
SELECT group_id, topic, (first AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS n_records,
       count(*) FILTER (WHERE n >= 2)::BIGINT AS n_redelivered, sum(n)::BIGINT AS n_attempts,
       count(*) FILTER (WHERE n >= 2) / count(*) AS rate
FROM per GROUP BY ALL
"""


def delivery_latency(spark: SparkSession, root: str) -> DataFrame:
    """Seconds from log to first notebook write, per destination, with percentiles."""
    return T.delivery_latency(table(spark, root, "records"), table(spark, root, "deliveries"))


DELIVERY_LATENCY_SQL = """
WITH f AS (SELECT topic, partition, "offset", min(delivered_at) AS first,
                  arg_min_null(destination, delivered_at) AS destination
           FROM deliveries WHERE outcome = 'written' GROUP BY ALL),
l AS (SELECT f.destination,
             (epoch_us(f.first) - epoch_us(r.timestamp)) / 1000000.0 AS s
      FROM f JOIN records r USING (topic, partition, "offset")),
r AS (SELECT destination, s, row_number() OVER (PARTITION BY destination ORDER BY s) AS k,
             count(*) OVER (PARTITION BY destination) AS n FROM l)
SELECT destination, any_value(n)::BIGINT AS n,
       min(s) FILTER (WHERE k = ceil(0.5 * n)) AS p50_seconds,
       min(s) FILTER (WHERE k = ceil(0.95 * n)) AS p95_seconds, max(s) AS max_seconds
FROM r GROUP BY destination
"""


def task_to_notebook_latency(spark: SparkSession, root: str) -> DataFrame:
    """Seconds from a task's first fetch to its note's first notebook write."""
    return T.task_to_notebook_latency(first_fetches(table(spark, root, "tasks")),
                                      table(spark, root, "deliveries"))


TASK_TO_NOTEBOOK_LATENCY_SQL = """
WITH w AS (SELECT note_id, min(delivered_at) AS first_written,
                  arg_min_null(destination, (delivered_at, destination IS NULL, destination))
                    AS destination
           FROM deliveries WHERE outcome = 'written' AND note_id IS NOT NULL GROUP BY note_id),
t AS (SELECT id, min(fetched_at) AS first_fetched FROM tasks GROUP BY id)
SELECT w.note_id, w.destination, t.first_fetched, w.first_written,
       (epoch_us(w.first_written) - epoch_us(t.first_fetched)) / 1000000.0 AS latency_seconds
FROM w JOIN t ON t.id = w.note_id
"""


def tasks_completed_unpublished(spark: SparkSession, root: str) -> DataFrame:
    """Completed tasks whose note never reached the log."""
    current = task_ops.latest_task_state(table(spark, root, "tasks"))
    return T.tasks_completed_unpublished(current, _decoded(spark, root))


def consumer_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Records handled per consumer group, topic and hour, by outcome."""
    return T.consumer_throughput(table(spark, root, "deliveries"))


CONSUMER_THROUGHPUT_SQL = """
SELECT group_id, topic, time_bucket(INTERVAL 1 HOUR, delivered_at) AS hour_start,
       count(*)::BIGINT AS n_attempts, count(DISTINCT (partition, "offset"))::BIGINT AS n_records,
       count(*) FILTER (WHERE outcome = 'written')::BIGINT AS n_written,
       count(*) FILTER (WHERE outcome = 'quarantined')::BIGINT AS n_quarantined,
       count(*) FILTER (WHERE outcome = 'unrouted')::BIGINT AS n_unrouted
FROM deliveries GROUP BY ALL
"""


def trace(tasks: DataFrame, notes: DataFrame, deliveries: DataFrame) -> DataFrame:
    """How far each task came on its way to a notebook; one row per task id.

    ``notes`` has ``google_task_id`` and ``record_timestamp`` of the decodable records. Each side
    is reduced to one row per id before they meet.
    """
    latest = F.max_by(F.struct("list_id", "status", "hidden"), F.struct("fetched_at", "seq"))
    current = tasks.groupBy(F.col("id").alias("task_id")).agg(
        latest.alias("now"), F.min("fetched_at").alias("fetched_at"))
    published = notes.where("google_task_id is not null").groupBy(F.col("google_task_id").alias("task_id")).agg(
        F.min("record_timestamp").alias("published_at"), F.lit(True).alias("published"))
    written = F.col("outcome") == "written"
    delivered = deliveries.where("note_id is not null").groupBy(F.col("note_id").alias("task_id")).agg(
        F.bool_or(written).alias("written"), F.bool_or(F.col("outcome") == "unrouted").alias("unrouted"),
        F.min(F.when(written, F.col("delivered_at"))).alias("written_at"),
        F.sort_array(F.collect_set(F.when(written, F.col("destination")))).alias("destinations"))
    stage = F.when(F.col("written"), "written").when(F.col("unrouted"), "unrouted").when(
        F.col("published"), "published").when(
        task_ops.is_pending(F.col("now.status"), F.col("now.hidden")), "waiting").otherwise("closed")
    return current.join(published, "task_id", "left").join(delivered, "task_id", "left").select(
        "task_id", "now.list_id", stage.alias("stage"), "fetched_at", "published_at", "written_at",
        F.coalesce("destinations", F.array().cast("array<string>")).alias("destinations"))


def trace_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Where each task's note is: waiting, published, unrouted, written or closed."""
    return trace(table(spark, root, "tasks"), codec.decodable(_decoded(spark, root)),
                 table(spark, root, "deliveries"))
