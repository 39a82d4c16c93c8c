"""Structured Streaming versions of the jobs.

Each ``start_*`` function starts a query and returns it; its results live under an
output folder, and its progress in a checkpoint folder, so stopping and starting it
again resumes where it stopped. Per-batch outputs are written to folders named by the
batch id and overwrite only that folder, so a replayed micro-batch (after a failure
between its writes and its checkpoint commit) leaves each row written once. Outputs
that must see earlier batches (completions, bounds, positions) read only batches
with a smaller id, so a replay computes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from noteflow import schemas
from noteflow.functions.timeutil import utc_hour, utc_wall
from noteflow.operators import codec, routing
from noteflow.operators import monitor as M
from noteflow.operators import tasks as ops
from noteflow.sources import sinks
from noteflow.sources.keyed import merge_keyed, read_for, read_keyed
from noteflow.sources.routes import load_routes
from noteflow.streaming.sources import apply_trigger

POSITION = ["topic", "partition", "offset"]

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
MEMORY_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
DISK_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(df: DataFrame, checkpoint: str, handler, once: bool, mode: str = "append",
           name: str | None = None) -> StreamingQuery:
    # Grouped and deduplicated streams keep their state on disk, so it may outgrow memory. A stream
    # that is restarted keeps the kind of store it began with.
    if df.sparkSession.conf.get(STATE_STORE, MEMORY_STORE) == MEMORY_STORE:
        df.sparkSession.conf.set(STATE_STORE, DISK_STORE)
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint) \
        .foreachBatch(handler)
    if name:
        writer = writer.queryName(name)
    return apply_trigger(writer, once).start()


# -- live dashboard: notes per category per hour ------------------------------------

def category_counts_frame(records: DataFrame, topic: str) -> DataFrame:
    """Streaming aggregate of decodable notes per UTC hour window and category."""
    recs = records.filter(F.col("topic") == topic)
    notes = codec.apply_defaults(codec.decode_records(recs, keep=("timestamp",)))
    return (notes.groupBy(F.window("record_timestamp", "1 hour").alias("w"),
                          F.coalesce(F.col("category"), F.lit("_default")).alias("category"))
            .agg(F.count(F.lit(1)).alias("n_notes")))


def start_category_counts(records: DataFrame, out: str, checkpoint: str, topic: str,
                          once: bool = True) -> StreamingQuery:
    """Keep ``out/result`` up to date with the counts over every record seen so far.

    No watermark: no record is dropped for arriving late, and the state holds one
    row per hour and category. Each batch writes the full aggregate (complete mode)
    as ``out/result/batch=<id>``; readers take the newest complete batch
    (``sinks.latest_batch``), so they never see a half-written table.
    """
    agg = category_counts_frame(records, topic)

    def handle(df, batch_id):
        sinks.write_batch(df.select(F.col("w.start").alias("window_start"), "category", "n_notes"),
                          f"{out}/result", batch_id)

    return _start(agg, checkpoint, handle, once, mode="complete")


# -- live counts of dead letters --------------------------------------------------------

DEAD_LETTER_COUNTS = "topic string, window_start timestamp, reason string, n long"


def _highest_count(rows: DataFrame) -> DataFrame:
    return rows.groupBy("topic", "window_start", "reason").agg(F.max("n").alias("n"))


def start_dead_letter_counts(records: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep the number of undecodable records per topic, UTC hour and reason up to date.

    No record is dropped for arriving late. Each batch brings the new totals of the counts it
    changed, and only these are merged into the table (``read_dead_letter_counts``); a total never
    falls, so a replayed batch changes nothing.
    """
    bad = codec.decode_records(records, keep=("timestamp",)).filter(F.col("reason").isNotNull())
    counts = bad.groupBy("topic", utc_hour(F.col("record_timestamp")).alias("window_start"), "reason").agg(
        F.count(F.lit(1)).alias("n"))

    def handle(df, batch_id):
        df = df.persist()
        merge_keyed(df, f"{out}/counts", ["topic", "window_start", "reason"], _highest_count, batch_id)
        df.unpersist()

    return _start(counts, checkpoint, handle, once, mode="update")


def read_dead_letter_counts(spark: SparkSession, out: str) -> DataFrame:
    return read_keyed(spark, f"{out}/counts", DEAD_LETTER_COUNTS)


# -- continuous lag monitor ----------------------------------------------------------

def lag_inputs(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Records and commits as one stream of ``kind, group_id, topic, partition, offset,
    commit_seq`` rows, aggregated into per-partition bounds and deciding commits."""
    r = records.select(F.lit("record").alias("kind"), F.lit(None).cast("string").alias("group_id"),
                       "topic", "partition", "offset", F.lit(None).cast("long").alias("commit_seq"))
    c = commits.select(F.lit("commit").alias("kind"), "group_id", "topic", "partition", "offset",
                       "commit_seq")
    return (r.unionByName(c).groupBy("kind", "group_id", "topic", "partition")
            .agg(F.min("offset").alias("low"), F.max("offset").alias("max_offset"),
                 F.count(F.lit(1)).alias("n"),
                 F.max_by(F.col("offset"), F.col("commit_seq")).alias("commit_offset")))


def start_consumer_lag(records: DataFrame, commits: DataFrame, groups: DataFrame,
                       partitions: DataFrame, out: str, checkpoint: str,
                       once: bool = True) -> StreamingQuery:
    """After each batch, write the consumer lag over all rows seen so far as
    ``out/lag/batch=<id>``; readers take the newest complete batch."""
    agg = lag_inputs(records, commits)

    def handle(df, batch_id):
        df = df.persist()
        rec = df.filter(F.col("kind") == "record")
        bounds_stats = rec.select("topic", "partition", "low",
                                  (F.col("max_offset") + 1).alias("high"), F.col("n").alias("n_records"))
        parts = partitions.select("topic", "partition").dropDuplicates()
        bounds = (parts.join(bounds_stats, ["topic", "partition"], "left")
                  .select("topic", "partition", F.coalesce("low", F.lit(0)).alias("low"),
                          F.coalesce("high", F.lit(0)).alias("high")))
        committed = df.filter(F.col("kind") == "commit").select(
            "group_id", "topic", "partition", (F.col("commit_offset") + 1).alias("next_offset"))
        lag = M.consumer_lag(bounds, committed, groups)
        sinks.write_batch(lag, f"{out}/lag", batch_id)
        df.unpersist()

    return _start(agg, checkpoint, handle, once, mode="complete")


# -- deduplication across micro-batches ----------------------------------------------

def dedup_frame(records: DataFrame, topic: str, horizon: str | None = None) -> DataFrame:
    """Decodable notes of ``topic`` with ``id`` (task id, else position), one per id.

    Without a horizon the state keeps every id seen (lossless). With a horizon the
    state is bounded by a watermark on the record timestamp, and copies more than the
    horizon apart may both pass.
    """
    recs = records.filter(F.col("topic") == topic)
    decoded = codec.decode_records(recs, keep=("timestamp",))
    notes = codec.decodable(decoded).select(routing.note_id().alias("id"), *POSITION,
                                            F.col("record_timestamp").alias("ts"))
    if horizon:
        return notes.withWatermark("ts", horizon).dropDuplicatesWithinWatermark(["id"])
    return notes.dropDuplicates(["id"])


def start_dedup(records: DataFrame, out: str, checkpoint: str, topic: str,
                horizon: str | None = None, once: bool = True) -> StreamingQuery:
    frame = dedup_frame(records, topic, horizon)

    def handle(df, batch_id):
        sinks.write_batch(df.select("id", *POSITION), f"{out}/notes", batch_id)

    return _start(frame, checkpoint, handle, once)


# -- the consumer as a stream --------------------------------------------------------

def start_route_notebooks(records: DataFrame, routes: DataFrame, out: str, checkpoint: str,
                          group: str, topic: str, once: bool = True,
                          after_batch=None) -> StreamingQuery:
    """Decode, route and write notebook entries per micro-batch.

    Each batch writes its outcomes, notebook files and dead letters, then its commit
    rows; Spark saves the batch as done only after the handler returns, so a stop
    loses nothing and a replay rewrites the same batch folders. ``now`` for notes
    without a timestamp is the batch's start time (UTC, to the minute).
    ``after_batch(batch_id)``, when given, is called once a batch's writes are done
    (for metrics or alerts); if it raises, the batch is not marked done and is
    replayed on restart.
    """
    from noteflow.plans.consumer import consumer_outcomes, dead_letters
    valid = load_routes(routes)
    recs = records.filter(F.col("topic") == topic)

    def handle(df, batch_id):
        spark = df.sparkSession
        now = spark.range(1).select(
            F.date_format(utc_wall(F.current_timestamp()), "yyyy-MM-dd HH:mm")).first()[0]
        outcomes = consumer_outcomes(df, valid, now, keep_raw=True, keep_id=True)
        path = sinks.write_batch(outcomes, f"{out}/outcomes", batch_id)
        done = spark.read.parquet(path)
        entries = done.filter(F.col("outcome") == "written").select(
            "destination", "partition", "offset", "entry")
        sinks.write_notebooks(entries, f"{out}/notebooks", batch_id)
        sinks.write_batch(dead_letters(done), f"{out}/dead_letters", batch_id)
        commits = done.groupBy("topic", "partition").agg(F.max("offset").alias("offset")).select(
            F.lit(group).alias("group_id"), "topic", "partition", "offset",
            (F.lit(batch_id).cast("long") * F.lit(1 << 32) + F.col("partition")).alias("commit_seq"),
            F.current_timestamp().alias("committed_at"))
        sinks.write_batch(commits, f"{out}/commits", batch_id)
        if after_batch is not None:
            after_batch(batch_id)

    return _start(recs, checkpoint, handle, once)


# -- task state by upsert ------------------------------------------------------------

STATE_COLUMNS = ["id", "seq", "list_id", "status", "hidden", "title", "notes", "updated",
                 "fetched_at"]


def newest(rows: DataFrame) -> DataFrame:
    """One row per id: latest ``fetched_at``, ties to the larger ``seq``."""
    latest = F.max_by(F.struct(*[F.col(c) for c in STATE_COLUMNS if c != "id"]),
                      F.struct("fetched_at", "seq"))
    return rows.groupBy("id").agg(latest.alias("r")).select(
        "id", *[F.col(f"r.{c}").alias(c) for c in STATE_COLUMNS if c != "id"])


def read_task_state(spark: SparkSession, out: str) -> DataFrame:
    """The current task state."""
    return read_keyed(spark, f"{out}/state", schemas.TASKS)


def start_task_state(tasks: DataFrame, out: str, checkpoint: str,
                     once: bool = True) -> StreamingQuery:
    """Merge each batch of fetch rows into the task state table.

    A row replaces the stored one if its ``fetched_at`` is later, or equal with a larger
    ``seq``. Late and repeated rows change nothing, nor does a replayed batch. Only the
    buckets of the table that a batch touches are read and written.
    """
    def handle(df, batch_id):
        fields = [f.name for f in schemas.TASKS.fields]
        merge_keyed(df.select(*fields), f"{out}/state", ["id"], newest, batch_id)

    return _start(tasks, checkpoint, handle, once)


# -- the producer in watch mode ------------------------------------------------------

TRIES = "task_id string, outcome string, seq long, batch_id long"


def _last_try(tries: DataFrame) -> DataFrame:
    return tries.groupBy("task_id").agg(F.max_by("outcome", "batch_id").alias("outcome"),
                                        F.max_by("seq", "batch_id").alias("seq"),
                                        F.max("batch_id").alias("batch_id"))


def latest_row(rows: DataFrame, n: int) -> DataFrame:
    """The row of largest ``seq`` of each task."""
    latest = F.max_by(F.struct(*[F.col(c) for c in STATE_COLUMNS if c != "id"]), F.col("seq"))
    return rows.groupBy("id").agg(latest.alias("r")).select(
        "id", *[F.col(f"r.{c}").alias(c) for c in STATE_COLUMNS if c != "id"])


def first_accepted_row(rows: DataFrame, n: int) -> DataFrame:
    """The row of each task that is first published or skipped when its rows are tried in
    ``seq`` order; the first row if all are rejected."""
    from noteflow.plans.producer import try_tasks
    tries = try_tasks(rows, n).select(F.col("task_id").alias("id"), "seq",
                                      (F.col("outcome") == "rejected").alias("rejected"))
    first = tries.groupBy("id").agg(F.min(F.struct("rejected", "seq")).alias("t")).select("id", "t.seq")
    return rows.join(first, ["id", "seq"], "left_semi").dropDuplicates(["id"])


def start_watch_publish(tasks: DataFrame, lists: DataFrame, out: str, checkpoint: str,
                        list_name: str, topic: str, n: int, once: bool = True,
                        choose=latest_row) -> StreamingQuery:
    """Publish each pending task of the list once.

    A task is tried in every batch that holds a pending row of it, with the row that
    ``choose`` picks, until it is published or skipped; a rejected one is tried again. The last
    try of each task is kept in a table (``read_tries``), of which a batch reads only the
    buckets of its own tasks.
    """
    from noteflow.plans.producer import publish_pending
    chosen = ops.chosen_list(lists, list_name)

    def handle(df, batch_id):
        rows = (df.join(F.broadcast(chosen), "list_id", "left_semi")
                .filter(ops.is_pending(F.col("status"), F.col("hidden"))))
        closed = read_for(rows.select(F.col("id").alias("task_id")), f"{out}/tries", ["task_id"], TRIES,
                          before=batch_id).filter("outcome != 'rejected'")
        waiting = rows.join(closed.select(F.col("task_id").alias("id")), "id", "left_anti")
        result = publish_pending(choose(waiting, n), out, batch_id, topic, n)
        merge_keyed(result.select("task_id", "outcome", "seq", F.lit(batch_id).cast("long").alias("batch_id")),
                    f"{out}/tries", ["task_id"], _last_try, batch_id)

    return _start(tasks, checkpoint, handle, once)


def read_tries(spark: SparkSession, out: str) -> DataFrame:
    """``task_id, outcome, seq, batch_id`` of the last try of every task tried so far."""
    return read_keyed(spark, f"{out}/tries", TRIES)


# -- producer and consumer side by side ----------------------------------------------

def follow_log(spark: SparkSession, log: str) -> DataFrame:
    """The records of a Parquet log as a stream; batches published later are picked up."""
    sinks.make_folder(spark, log)
    fields = StructType([*schemas.RECORDS.fields]).add("batch", "long")
    return spark.readStream.schema(fields).parquet(log).drop("batch")


def start_task_notebooks(spark: SparkSession, routes: DataFrame, out: str, group: str, topic: str,
                         once: bool = True) -> StreamingQuery:
    """The consumer side of watch mode: follow the log that ``start_watch_publish`` writes under
    ``out/producer``, and write its notes to notebooks under ``out/consumer``."""
    return start_route_notebooks(follow_log(spark, f"{out}/producer/log"), routes, f"{out}/consumer",
                                 f"{out}/consumer/checkpoint", group, topic, once)
