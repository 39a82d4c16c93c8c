"""Traffic and delivery analytics over the log and the writer's delivery log.

All of these are grouped aggregations with partial (map-side) aggregation, so a hot
key, topic or destination adds at most one row per task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noteflow.functions.timeutil import seconds_between, utc_day, utc_hour
from noteflow.operators.codec import record_size
from noteflow.operators.joins import broadcast_if_small

RECORD = ["topic", "partition", "offset"]


def value_digest(col: str = "value"):
    """SHA-256 and length of a value: compares values as bytes without shuffling them."""
    return F.struct(F.sha2(F.col(col), 256).alias("sha256"),
                    F.octet_length(F.col(col)).alias("n"))


def hourly_topic_throughput(records: DataFrame) -> DataFrame:
    """Records, bytes (key plus value), distinct keys and unkeyed records per topic and
    UTC hour."""
    return (records.groupBy("topic", utc_hour(F.col("timestamp")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.sum(record_size()).alias("n_bytes"),
                 F.count_distinct("key").alias("n_keys"),
                 F.count_if(F.col("key").isNull()).alias("n_null_keys")))


def dead_letter_summary(decoded: DataFrame) -> DataFrame:
    """Quarantined records per topic, UTC day and reason (``decoded`` keeps the
    record's ``timestamp`` as ``record_timestamp``)."""
    return (decoded.filter(F.col("reason").isNotNull())
            .groupBy("topic", utc_day(F.col("record_timestamp")).alias("day"), "reason")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_distinct("partition").alias("n_partitions"),
                 F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")))


def category_daily_volume(defaulted: DataFrame) -> DataFrame:
    """Notes and distinct task ids per UTC day and category (null shown as
    ``_default``); ``defaulted`` is ``apply_defaults`` output keeping the record's
    ``timestamp`` as ``record_timestamp``."""
    return (defaulted.groupBy(utc_day(F.col("record_timestamp")).alias("day"),
                              F.coalesce(F.col("category"), F.lit("_default")).alias("category"))
            .agg(F.count(F.lit(1)).alias("n_notes"),
                 F.count_distinct("google_task_id").alias("n_tasks")))


def resent_notes(decoded: DataFrame) -> DataFrame:
    """Task ids published in two or more records: topics, distinct payloads and the
    time span. ``decoded`` keeps the record's ``value`` and ``record_timestamp``."""
    ok = decoded.filter(F.col("reason").isNull() & F.col("google_task_id").isNotNull())
    return (ok.groupBy(F.col("google_task_id").alias("note_id"))
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count_distinct("topic").alias("n_topics"),
                 F.count_distinct(value_digest()).alias("n_payloads"),
                 F.min("record_timestamp").alias("first_ts"),
                 F.max("record_timestamp").alias("last_ts"))
            .filter(F.col("n_records") >= 2))


def duplicate_payloads(records: DataFrame) -> DataFrame:
    """Values stored byte for byte in two or more records, across topics.

    Values are grouped by SHA-256 digest and length rather than by the bytes
    themselves, so the shuffle carries a few dozen bytes per record.
    """
    return (records.filter(F.col("value").isNotNull())
            .groupBy(value_digest().alias("d"))
            .agg(F.first(F.md5(F.col("value"))).alias("value_md5"),
                 F.count(F.lit(1)).alias("n_copies"),
                 F.count_distinct("topic").alias("n_topics"),
                 F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
            .filter(F.col("n_copies") >= 2)
            .select("value_md5", "n_copies", F.col("d.n").cast("bigint").alias("n_bytes"),
                    "n_topics", "first_ts", "last_ts"))


def top_keys(records: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest keys per topic (count descending, key bytes ascending), with
    their share of all the topic's records.

    Keys are first ranked inside 64 hash buckets per topic and only each bucket's top
    ``k`` go on, so the final ranking sorts at most ``64 * k`` rows per topic.
    """
    totals = records.groupBy("topic").agg(F.count(F.lit(1)).alias("_total"))
    counts = (records.filter(F.col("key").isNotNull()).groupBy("topic", "key")
              .agg(F.count(F.lit(1)).alias("n_records")))
    order = [F.col("n_records").desc(), F.col("key").asc()]
    bucketed = counts.withColumn("_b", F.pmod(F.xxhash64("key"), F.lit(64)))
    pre = (bucketed.withColumn("_r", F.row_number().over(
        Window.partitionBy("topic", "_b").orderBy(*order))).filter(F.col("_r") <= k))
    ranked = (pre.withColumn("rank", F.row_number().over(Window.partitionBy("topic").orderBy(*order)))
              .filter(F.col("rank") <= k))
    return (ranked.join(totals, "topic")
            .select("topic", F.col("rank").cast("int"), "key", "n_records",
                    (F.col("n_records") / F.col("_total")).alias("share")))


def heavy_hitter_keys(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of their topic's records (unkeyed records
    count in the total), with their record count."""
    totals = records.groupBy("topic").agg(F.count(F.lit(1)).alias("_total"))
    counts = (records.filter(F.col("key").isNotNull()).groupBy("topic", "key")
              .agg(F.count(F.lit(1)).alias("est_count")))
    return (counts.join(F.broadcast(totals), "topic")
            .filter(F.col("est_count") >= F.col("_total") * F.lit(min_share))
            .select("topic", "key", "est_count"))


def approx_distinct_keys(records: DataFrame, partitions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct keys (HyperLogLog++) and exact record count per partition."""
    est = records.groupBy("topic", "partition").agg(
        F.approx_count_distinct("key", rsd).alias("est_keys"),
        F.count(F.lit(1)).alias("n_records"))
    parts = broadcast_if_small(partitions.select("topic", "partition").dropDuplicates())
    return parts.join(est, ["topic", "partition"], "left").select(
        "topic", "partition", F.coalesce("est_keys", F.lit(0)).cast("double").alias("est_keys"),
        F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"))


def approx_value_size_quantiles(records: DataFrame,
                                qs: tuple[float, ...] = (0.5, 0.9, 0.99),
                                accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of value sizes per topic (rank error about n/accuracy)."""
    sized = records.filter(F.col("value").isNotNull()).withColumn(
        "_size", F.octet_length("value"))
    agg = sized.groupBy("topic").agg(
        F.percentile_approx("_size", list(qs), accuracy).alias("_values"),
        F.count(F.lit(1)).alias("n_values"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_values").alias("v"))
    return (agg.select("topic", "n_values", F.explode(pairs).alias("_p"))
            .select("topic", F.col("_p.q").alias("q"), F.col("_p.v").cast("bigint").alias("size_bytes"),
                    "n_values"))


def approx_daily_active(decoded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct task ids and exact note count per UTC day of the record."""
    ok = decoded.filter(F.col("reason").isNull() & F.col("google_task_id").isNotNull())
    return (ok.groupBy(utc_day(F.col("record_timestamp")).alias("day"))
            .agg(F.approx_count_distinct("google_task_id", rsd).cast("double").alias("est_tasks"),
                 F.count(F.lit(1)).alias("n_notes")))


def first_written(deliveries: DataFrame) -> DataFrame:
    """Per record written: the earliest written attempt of any group and the number of written
    attempts."""
    written = deliveries.filter(F.col("outcome") == "written")
    first = F.min_by(F.struct("delivered_at", "destination", "note_id"), F.col("delivered_at"))
    return (written.groupBy(*RECORD)
            .agg(first.alias("f"), F.count(F.lit(1)).alias("n_written"))
            .select(*RECORD, "f.delivered_at", "f.destination", "f.note_id",
                    "n_written"))


def notebook_activity(deliveries: DataFrame) -> DataFrame:
    """Entries, distinct notes and repeated attempts per notebook and UTC day; a record
    written several times counts once, on the day and destination of its first write."""
    firsts = first_written(deliveries)
    return (firsts.groupBy("destination", utc_day(F.col("delivered_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_entries"),
                 F.count_distinct("note_id").alias("n_notes"),
                 F.sum(F.col("n_written") - 1).alias("n_repeat_attempts")))


def redelivery_rate(deliveries: DataFrame) -> DataFrame:
    """Per group, topic and UTC day of a record's first handling: records, records
    handled twice or more, attempts, and the redelivery rate."""
    per = (deliveries.groupBy("group_id", *RECORD)
           .agg(F.min("delivered_at").alias("_first"), F.count(F.lit(1)).alias("_n")))
    return (per.groupBy("group_id", "topic", utc_day(F.col("_first")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count_if(F.col("_n") >= 2).alias("n_redelivered"),
                 F.sum("_n").alias("n_attempts"))
            .withColumn("rate", F.col("n_redelivered") / F.col("n_records")))


def _join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null keys matching each other (a null group is a group)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def nearest_rank_percentiles(df: DataFrame, group: str, value: str, ps: dict[str, float],
                             accuracy: int = 10_000) -> DataFrame:
    """Exact nearest-rank percentiles (value at rank ``ceil(p * n)``) per ``group``.

    A sketch first brackets each wanted rank: ``percentile_approx`` misses a rank by at
    most ``n / accuracy``, so the values it gives a few such steps below and above
    ``p`` enclose the exact answer. Rows inside a bracket (a few per ten thousand) are
    then ranked exactly, after counting the rows below it, so no group is ever sorted
    whole. Returns ``group, n, max_value`` and one column per name in ``ps``.
    """
    margin = 3.0 / accuracy
    names = list(ps)
    probes = []
    for name in names:
        probes += [max(ps[name] - margin, 0.0), min(ps[name] + margin, 1.0)]
    sketch = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.max(value).alias("max_value"),
        F.percentile_approx(value, probes, accuracy).alias("_probe"))
    wanted = F.array(*[F.struct(F.lit(nm).alias("name"), F.lit(i).alias("i"),
                                F.lit(float(ps[nm])).alias("p")) for i, nm in enumerate(names)])
    bounds = (sketch.select(group, "n", "_probe", F.explode(wanted).alias("_w"))
              .select(group, F.col("_w.name").alias("_name"),
                      F.element_at("_probe", F.col("_w.i") * 2 + 1).alias("_lo"),
                      F.element_at("_probe", F.col("_w.i") * 2 + 2).alias("_hi"),
                      F.ceil(F.col("n") * F.col("_w.p")).cast("bigint").alias("_k")))
    marked = _join_on(df.select(group, value), bounds, [group])
    below = marked.groupBy(group, "_name").agg(
        F.count_if(F.col(value) < F.col("_lo")).alias("_below"))
    inside = marked.filter((F.col(value) >= F.col("_lo")) & (F.col(value) <= F.col("_hi")))
    w = Window.partitionBy(group, "_name").orderBy(value)
    picked = (_join_on(inside.withColumn("_r", F.row_number().over(w)), below, [group, "_name"])
              .filter(F.col("_r") == F.col("_k") - F.col("_below")))
    wide = picked.groupBy(group).agg(
        *[F.max(F.when(F.col("_name") == nm, F.col(value))).alias(nm) for nm in names])
    return _join_on(sketch.select(group, "n", "max_value"), wide, [group], "left")


def delivery_latency(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Seconds from a record entering the log to its first written delivery, per
    destination: count, nearest-rank p50 and p95, and maximum."""
    written = deliveries.filter(F.col("outcome") == "written")
    first = (written.groupBy(*RECORD)
             .agg(F.min_by(F.struct("delivered_at", "destination"), F.col("delivered_at")).alias("f"))
             .select(*RECORD, "f.delivered_at", "f.destination"))
    lat = (first.join(records.select(*RECORD, "timestamp"), RECORD, "inner")
           .withColumn("_s", seconds_between(F.col("delivered_at"), F.col("timestamp"))))
    pct = nearest_rank_percentiles(lat.select("destination", F.col("_s").alias("latency")),
                                   "destination", "latency",
                                   {"p50_seconds": 0.5, "p95_seconds": 0.95})
    return pct.select("destination", "n", "p50_seconds", "p95_seconds",
                      F.col("max_value").alias("max_seconds"))


def task_to_notebook_latency(first_fetch: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Seconds from a task's first fetch to its note's first written delivery.

    ``first_fetch`` has ``id, first_fetched``. The destination is that of the earliest
    written row (ties: smallest destination, a missing one last)."""
    written = deliveries.filter((F.col("outcome") == "written") & F.col("note_id").isNotNull())
    first = (written.groupBy("note_id")
             .agg(F.min_by(F.struct("delivered_at", "destination"),
                           F.struct("delivered_at", F.col("destination").isNull(),
                                    "destination")).alias("f"))
             .select("note_id", F.col("f.destination").alias("destination"),
                     F.col("f.delivered_at").alias("first_written")))
    return (first.join(first_fetch, first["note_id"] == first_fetch["id"], "inner")
            .select("note_id", "destination", "first_fetched", "first_written",
                    seconds_between(F.col("first_written"), F.col("first_fetched"))
                    .alias("latency_seconds")))


def tasks_completed_unpublished(current: DataFrame, decoded: DataFrame) -> DataFrame:
    """Current tasks marked completed whose id never appears as a decodable record's
    task id (in any topic)."""
    published = (decoded.filter(F.col("reason").isNull() & F.col("google_task_id").isNotNull())
                 .select(F.col("google_task_id").alias("id")).distinct())
    return (current.filter(F.col("status") == "completed")
            .join(published, "id", "left_anti")
            .select("id", "list_id", "fetched_at", "n_fetches"))



def consumer_throughput(deliveries: DataFrame) -> DataFrame:
    """Per group, topic and UTC hour of handling: attempts, distinct records handled,
    and attempts by outcome. Read next to the lag history, it shows whether a group
    fell behind because it slowed down or because the log sped up."""
    return (deliveries.groupBy("group_id", "topic", utc_hour(F.col("delivered_at")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n_attempts"),
                 F.count_distinct("partition", "offset").alias("n_records"),
                 F.count_if(F.col("outcome") == "written").alias("n_written"),
                 F.count_if(F.col("outcome") == "quarantined").alias("n_quarantined"),
                 F.count_if(F.col("outcome") == "unrouted").alias("n_unrouted")))
