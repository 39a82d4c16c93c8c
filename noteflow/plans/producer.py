"""Producer jobs: publish the pending tasks of a list as notes, complete them, and
keep the task state table; plus ingestion of task exports and end-to-end runs.

A run writes its outcome table first, then the log batch and the receipts, and the
completions last. Completed task ids are excluded on the next run, so running the
same input again publishes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noteflow import schemas
from noteflow.functions.hashing import key_partition
from noteflow.functions.timeutil import EPOCH, utc_literal
from noteflow.operators import codec, routing
from noteflow.operators import tasks as ops
from noteflow.operators.joins import broadcast_if_small
from noteflow.operators.ordering import chunk_of, rank_from
from noteflow.plans.common import (PUBLISH_PARTITIONS, PUBLISH_TOPIC, TASK_LIST, WRITER_GROUP,
                                   table)
from noteflow.plans.consumer import route_notebooks, run_commits
from noteflow.session import run_dir
from noteflow.sources import sinks
from noteflow.sources.routes import load_routes as validate_routes
from noteflow.sources.tasks import read_tasks

MAX_NOTE_BYTES = 1_000_000
COMPLETIONS = "id string, list_id string, outcome string, batch long"


def current_pending(tasks: DataFrame, lists: DataFrame, list_name: str) -> DataFrame:
    """Current rows (latest fetch, ties to larger seq) of the list's pending tasks.

    The current row is chosen over all lists, so a task that moved to another list has
    left this one.
    """
    current = ops.select_list(ops.current_rows(tasks), lists, list_name)
    return current.filter(ops.is_pending(F.col("status"), F.col("hidden")))


def try_tasks(pending: DataFrame, n: int = PUBLISH_PARTITIONS) -> DataFrame:
    """Note, outcome and log partition of each pending task row.

    ``skipped`` for text that is only hashtags with blank notes; ``rejected`` when the
    UTF-8 bytes of title plus content exceed 1,000,000; else ``published``, with the
    partition from the category's MD5 prefix (null for the others).
    """
    parsed = ops.mark_dropped(ops.parse_tags(pending))
    note = ops.note_columns(parsed)
    notes = parsed.select(F.col("id").alias("task_id"), "seq", "list_id", "dropped",
                          *[c.alias(k) for k, c in note.items()])
    size = F.octet_length("title") + F.octet_length("content")
    outcome = (F.when(F.col("dropped"), F.lit("skipped"))
               .when(size > MAX_NOTE_BYTES, F.lit("rejected")).otherwise(F.lit("published")))
    notes = notes.withColumn("outcome", outcome)
    return notes.withColumn("partition", F.when(
        F.col("outcome") == "published", key_partition(F.encode(F.col("category"), "UTF-8"), F.col("seq"), n)))


def publish_pending(pending: DataFrame, out: str, batch_id: int, topic: str,
                    n: int = PUBLISH_PARTITIONS, ends: DataFrame | None = None) -> DataFrame:
    """Try to publish pending tasks (one row each) as one batch under ``out``.

    Writes, in order: the outcomes, the offsets given to published notes, the log batch, the
    next offsets, the receipts and last the completions. What an interrupted run of the batch
    has written is kept, so the log never differs from the outcomes. Offsets go on from the
    table of next offsets: no log record is read. Only narrow columns are ranked. ``ends`` (topic,
    partition, high) has the next offsets of a log kept elsewhere that the batch continues.
    """
    spark = pending.sparkSession
    notes = spark.read.parquet(sinks.write_once(try_tasks(pending, n), f"{out}/outcomes", batch_id))
    published = notes.filter(F.col("outcome") == "published").select("task_id", "seq", "partition")
    highs = sinks.next_offsets(spark, f"{out}/next_offsets", before=batch_id)
    if ends is not None:
        highs = highs.unionByName(ends.select("topic", "partition", "high"))
    highs = highs.filter(F.col("topic") == topic).groupBy("partition").agg(F.max("high").alias("high"))
    ranked = rank_from(published, ["partition"], chunk_of(F.col("seq")), ["seq"], "_rank").join(
        highs, "partition", "left")
    offsets = spark.read.parquet(sinks.write_once(ranked.select(
        "task_id", "partition", (F.coalesce("high", F.lit(0)) + F.col("_rank")).alias("offset")),
        f"{out}/offsets", batch_id))
    result = notes.join(offsets.select("task_id", "offset"), "task_id", "left")
    sent = result.filter(F.col("outcome") == "published")
    sinks.publish(codec.encode_notes(sent, keep=("partition", "offset")).select(
        F.lit(topic).alias("topic"), "partition", "offset", "key", "value",
        F.current_timestamp().alias("timestamp")), f"{out}/log", batch_id)
    sinks.save_next_offsets(offsets.withColumn("topic", F.lit(topic)), f"{out}/next_offsets", batch_id)
    sinks.write_batch(sent.select(F.lit(topic).alias("topic"), "partition", "offset",
                                  F.encode(F.col("category"), "UTF-8").alias("key"),
                                  F.lit(None).cast("string").alias("error")), f"{out}/receipts", batch_id)
    sinks.write_batch(notes.filter(F.col("outcome").isin("published", "skipped")).select(
        F.col("task_id").alias("id"), "list_id", "outcome"), f"{out}/completions", batch_id)
    return result


OUTCOME_COLUMNS = ["task_id", "outcome", "title", "content", "category", "tags", "partition",
                   "offset"]


def run_producer(spark: SparkSession, tasks: DataFrame, lists: DataFrame, out: str,
                 batch_id: int | None = None, list_name: str = TASK_LIST, topic: str = PUBLISH_TOPIC,
                 n: int = PUBLISH_PARTITIONS) -> DataFrame:
    """One producer run over the list's pending tasks that no earlier run completed, writing
    under ``out`` (see ``publish_pending``). Returns the outcome table of the run. ``batch_id`` is the
    batch to write, by default the one after the last complete run."""
    if batch_id is None:
        batch_id = sinks.next_batch(spark, f"{out}/completions")
    done_ids = sinks.read_batches(spark, f"{out}/completions", COMPLETIONS, before=batch_id)
    pending = current_pending(tasks, lists, list_name).join(
        done_ids.select("id").distinct(), "id", "left_anti")
    return publish_pending(pending, out, batch_id, topic, n)


def publish_task_notes(spark: SparkSession, root: str, list_name: str = TASK_LIST,
                       topic: str = PUBLISH_TOPIC, n: int = PUBLISH_PARTITIONS,
                       out: str | None = None) -> DataFrame:
    """One-shot producer run over the exported tasks of the chosen list.

    Tasks completed by an earlier run into the same folder ``out`` are not published again.
    """
    out = out or run_dir(spark, "publish_task_notes")
    result = run_producer(spark, table(spark, root, "tasks"), table(spark, root, "task_lists"),
                          out, None, list_name, topic, n)
    return result.select(*OUTCOME_COLUMNS)


def merge_completions(state: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Task state with published and skipped tasks completed (``completed_by_run``)."""
    return ops.complete_tasks(state, outcomes).select(
        "id", "list_id", "status", "completed_by_run", "fetched_at")


def merge_task_completions(spark: SparkSession, root: str, list_name: str = TASK_LIST,
                           out: str | None = None) -> DataFrame:
    """Upsert the task state table so the producer's published and skipped tasks are
    completed. The merged table is written as a new version, and a completions log
    row is appended per completed task; merging the same outcomes again, by a further run
    into the same folder ``out``, changes nothing."""
    out = out or run_dir(spark, "merge_task_completions")
    tasks = table(spark, root, "tasks")
    run_producer(spark, tasks, table(spark, root, "task_lists"), f"{out}/producer", None, list_name)
    done = sinks.read_batches(spark, f"{out}/producer/completions", COMPLETIONS)
    merged = merge_completions(ops.current_rows(tasks), done.withColumnRenamed("id", "task_id"
                                                                                    ).select("task_id", "outcome"))
    state = spark.read.parquet(sinks.write_batch(
        merged, f"{out}/task_state", sinks.next_batch(spark, f"{out}/task_state")))
    sinks.append_new(state.filter("completed_by_run").select("id", "list_id"),
                     f"{out}/completions_log", ["id"])
    return state


def validate_tasks(rows: DataFrame, lists: DataFrame) -> DataFrame:
    """Distinct task rows with ``problem``: the first broken rule, or null."""
    known = broadcast_if_small(lists.select("list_id").distinct()
                               .withColumn("_known", F.lit(True)))
    checked = rows.distinct().join(known, "list_id", "left")
    problem = (F.when(F.coalesce(F.col("id"), F.lit("")) == "", F.lit("missing_id"))
               .when(F.col("_known").isNull(), F.lit("unknown_list"))
               .when(F.col("status").isNotNull() & ~F.col("status").isin("needsAction", "completed"),
                     F.lit("bad_status"))
               .when(F.col("updated") > F.col("fetched_at"), F.lit("bad_time")))
    return checked.select("seq", "id", "list_id", "status", "hidden", "title", "notes",
                          "updated", "fetched_at", problem.alias("problem"))


def ingest_exports(spark: SparkSession, path: str, lists: DataFrame, out: str,
                   fmt: str = "parquet") -> DataFrame:
    """Read task export files with the fixed schema and load them under ``out``.

    ``fmt`` is ``parquet``, ``json`` or ``pages`` (see ``noteflow.sources.tasks``).
    Valid rows go to ``out/tasks``, rows with a problem to ``out/quarantine``; rows
    already loaded are not added again, so re-running on the same files adds nothing.
    Returns every distinct input row with its problem.
    """
    raw = read_tasks(spark, path, fmt)
    checked = validate_tasks(raw, lists)
    cols = [f.name for f in schemas.TASKS.fields]
    for name, rows in (("tasks", checked.filter(F.col("problem").isNull()).select(*cols)),
                       ("quarantine", checked.filter(F.col("problem").isNotNull()))):
        target = f"{out}/{name}"
        if sinks.path_exists(spark, target):
            have = spark.read.parquet(target).select("seq").distinct()
            rows = rows.join(have, "seq", "left_anti")
        rows.write.mode("append").parquet(target)
    return checked


def ingest_task_exports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate and load the exported task fetch files; rows already in ``out`` are not added again."""
    from noteflow.sources.tables import table_path
    out = out or run_dir(spark, "ingest_task_exports")
    return ingest_exports(spark, table_path(root, "tasks"), table(spark, root, "task_lists"), out)


def sync_outcomes(published: DataFrame, routes: DataFrame) -> DataFrame:
    """For published notes: route by category and render the entry (with the note's
    own timestamp); ``unrouted`` when there is no usable destination."""
    routed = routing.split_unrouted(routing.route_notes(published, routes))
    rendered = routing.render_entries(routed, "")
    written = F.col("outcome") == "routed"
    return rendered.select(
        "task_id", "category",
        F.when(written, F.lit("written")).otherwise(F.lit("unrouted")).alias("outcome"),
        F.when(written, F.col("destination")).alias("destination"),
        F.when(written, F.col("entry")).alias("entry"))


def sync_run(spark: SparkSession, tasks: DataFrame, lists: DataFrame, routes: DataFrame, out: str,
             batch: int, list_name: str = TASK_LIST) -> DataFrame:
    """One run of producer and consumer over ``tasks``, as batch ``batch`` under ``out``.

    Tasks that earlier batches published or skipped are left out. The consumer's commits are
    written last; a run that was interrupted before them is done again. Returns the consumer's
    part: one row per published task.
    """
    outcomes = run_producer(spark, tasks, lists, f"{out}/producer", batch, list_name)
    published = outcomes.filter(F.col("outcome") == "published")
    result = sync_outcomes(published, validate_routes(routes))
    path = sinks.write_batch(result.join(published.select("task_id", "partition", "offset"),
                                         "task_id"), f"{out}/consumer", batch)
    done = spark.read.parquet(path)
    entries = done.filter(F.col("outcome") == "written").select(
        "destination", "partition", "offset", "entry")
    sinks.write_notebooks(entries, f"{out}/notebooks", batch)
    read = done.select(F.lit(PUBLISH_TOPIC).alias("topic"), "partition", "offset")
    sinks.write_batch(run_commits(read, WRITER_GROUP, batch), f"{out}/commits", batch)
    return done.select("task_id", "category", "outcome", "destination", "entry")


def sync_tasks_to_notebooks(spark: SparkSession, root: str, list_name: str = TASK_LIST,
                            out: str | None = None) -> DataFrame:
    """End-to-end run: publish the list's pending tasks, complete them, and write each
    published note's entry to its notebook, then record the consumer's commits.

    A further run into the same folder ``out`` handles only tasks that are pending since.
    """
    out = out or run_dir(spark, "sync_tasks_to_notebooks")
    return sync_run(spark, table(spark, root, "tasks"), table(spark, root, "task_lists"),
                    table(spark, root, "routes"), out, sinks.next_batch(spark, f"{out}/commits"), list_name)


SCHEDULE = ("2024-02-01 00:00", "2024-03-01 00:00", "2024-04-01 00:00")


def scheduled_run(spark: SparkSession, tasks: DataFrame, lists: DataFrame, routes: DataFrame, out: str,
                  run_at: str, list_name: str = TASK_LIST) -> None:
    """The run of a schedule at ``run_at`` (UTC), over what was fetched before that time.

    Its batch is the minute of the run, so repeating a run does nothing. Runs must go forward in
    time: one that is older than the last complete run raises ValueError.
    """
    minute = (dt.datetime.fromisoformat(run_at).replace(tzinfo=dt.timezone.utc) - EPOCH) // dt.timedelta(minutes=1)
    following = sinks.next_batch(spark, f"{out}/commits")
    if following == minute + 1:
        return
    if following > minute + 1:
        raise ValueError(f"a run later than {run_at} is complete")
    sync_run(spark, tasks.filter(F.col("fetched_at") < utc_literal(run_at)), lists, routes, out, minute, list_name)


def scheduled_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """What every scheduled run under ``out`` did with each task it handled."""
    tried = sinks.read_batches(spark, f"{out}/producer/outcomes", "task_id string, outcome string")
    ended = sinks.read_batches(spark, f"{out}/consumer",
                               "task_id string, outcome string, destination string, entry string")
    return tried.withColumnRenamed("outcome", "_tried").join(ended, ["batch", "task_id"], "left").select(
        F.timestamp_seconds(F.col("batch") * 60).alias("run_at"), "task_id",
        F.coalesce("outcome", "_tried").alias("outcome"), "destination", "entry")


def scheduled_task_sync(spark: SparkSession, root: str, runs: tuple[str, ...] = SCHEDULE,
                        list_name: str = TASK_LIST, out: str | None = None) -> DataFrame:
    """Producer and consumer on a schedule over one folder, each run going on from the last.

    A rejected task stays pending and is tried again by later runs.
    """
    out = out or run_dir(spark, "scheduled_task_sync")
    for run_at in runs:
        scheduled_run(spark, table(spark, root, "tasks"), table(spark, root, "task_lists"),
                      table(spark, root, "routes"), out, run_at, list_name)
    return scheduled_outcomes(spark, out)


def run_counts(spark: SparkSession, root: str, list_name: str = TASK_LIST) -> DataFrame:
    """Outcome counts of one producer run and one consumer run."""
    prod = run_producer(spark, table(spark, root, "tasks"), table(spark, root, "task_lists"),
                        run_dir(spark, "run_counts"), 0, list_name)
    cons = route_notebooks(spark, root)
    p = prod.groupBy(F.lit("producer").alias("stage"), "outcome",
                     F.lit(None).cast("string").alias("reason")).agg(F.count(F.lit(1)).alias("n"))
    c = cons.groupBy(F.lit("consumer").alias("stage"), "outcome", "reason") \
        .agg(F.count(F.lit(1)).alias("n"))
    return p.unionByName(c)
