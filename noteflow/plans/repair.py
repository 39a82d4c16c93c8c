"""Jobs that put right what was lost: notes missing from the log or from notebooks, or whole notebooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noteflow import schemas
from noteflow.operators import monitor as M
from noteflow.operators import tasks as T
from noteflow.operators.codec import decode_records
from noteflow.operators.log import partition_stats
from noteflow.operators.routing import note_id
from noteflow.plans.common import (MAIN_PARTITIONS, MAIN_TOPIC, RUN_NOW, TASK_LIST, WRITER_GROUP,
                                   records_to_decode, table)
from noteflow.plans.consumer import (POSITION, consumer_outcomes, dead_letters, notebook_positions,
                                     run_commits)
from noteflow.plans.producer import COMPLETIONS, OUTCOME_COLUMNS, publish_pending
from noteflow.session import run_dir, stored
from noteflow.sources import sinks
from noteflow.sources.routes import RoutingError, load_routes, read_settings, routes_from_yaml

FIRST = ("timestamp", "topic", "partition", "offset")


def missing_entries(outcomes: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Mark entries as ``present`` that their notebook has already, by note id.

    ``outcomes`` is the result of ``consumer_outcomes`` with ids and record times. A notebook has
    a note if some delivery wrote that id there; of several lost records with one id, the first
    is written. Notes without an id are always written.
    """
    written = F.col("outcome") == "written"
    held = deliveries.filter(written & F.col("note_id").isNotNull()).select(
        "destination", F.col("note_id").alias("google_task_id"), F.lit(True).alias("_held")).distinct()
    lost = outcomes.filter(written & F.col("google_task_id").isNotNull())
    first = lost.groupBy("destination", "google_task_id").agg(F.min(F.struct(*FIRST)).alias("_first"))
    marked = outcomes.join(held, ["destination", "google_task_id"], "left").join(
        first, ["destination", "google_task_id"], "left")
    present = F.coalesce(F.col("_held"), F.col("_first") != F.struct(*FIRST), F.lit(False))
    return marked.withColumn("outcome", F.when(written & present, "present").otherwise(F.col("outcome"))).withColumn(
        "entry", F.when(written, F.col("entry"))).drop("_held", "_first")


def recover(spark: SparkSession, records: DataFrame, routes: DataFrame, deliveries: DataFrame,
            commits: DataFrame, out: str, group: str = WRITER_GROUP, now: str = RUN_NOW) -> DataFrame:
    """Append the notes that ``group`` passed over behind its commits to their notebooks.

    Writes the entries, the dead letters and last a delivery for every lost record, all under
    ``out``, so a further run finds nothing lost. The group's commits stay as they are.
    """
    batch = sinks.next_batch(spark, f"{out}/deliveries")
    known = deliveries.unionByName(sinks.read_batches(
        spark, f"{out}/deliveries", schemas.DELIVERIES, before=batch).drop("batch"))
    audit = M.delivery_audit(records, known, M.committed_offsets(commits), group)
    lost = stored(records.join(audit.filter("label = 'lost'").select(*POSITION), POSITION, "left_semi"), "lost")
    found = stored(consumer_outcomes(lost, load_routes(routes), now, keep_raw=True, keep_id=True), "lost-notes")
    done = spark.read.parquet(sinks.write_batch(missing_entries(found, known), f"{out}/outcomes", batch))
    sinks.write_notebooks(done.filter("outcome = 'written'").select(*sinks.NOTEBOOK_ORDER, "entry"),
                          f"{out}/notebooks", batch)
    sinks.write_batch(dead_letters(done), f"{out}/dead_letters", batch)
    sinks.write_batch(done.select(
        F.lit(group).alias("group_id"), *POSITION, F.lit(1).alias("attempt"), "outcome", "destination",
        F.col("google_task_id").alias("note_id"), F.current_timestamp().alias("delivered_at")),
        f"{out}/deliveries", batch)
    return done.select(*POSITION, "outcome", "reason", "destination", "entry")


def recover_lost_notes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Repair data loss: what became of every record that the writer group had lost."""
    return recover(spark, records_to_decode(spark, root), table(spark, root, "routes"),
                   table(spark, root, "deliveries"), table(spark, root, "offset_commits"),
                   out or run_dir(spark, "recover_lost_notes"))


REBUILT = "destination string, position long, id string, partition int, offset long, entry string"


def rebuild(spark: SparkSession, records: DataFrame, config: str, out: str, now: str = RUN_NOW) -> DataFrame:
    """Write all notebooks anew from the log, each note once, as a configuration file directs.

    ``config`` is the path of a YAML file with ``topic``, ``consumer_group`` and
    ``auto_offset_reset`` under ``kafka`` and the routes under ``routing``. Every run writes a new
    version of all notebooks under ``out``; readers of ``current_notebooks`` see the last complete
    one, the old or the new notebooks and never a mixture. Then come the dead letters and the
    group's positions. Of notes with one id in a notebook, the first by record time is kept.
    """
    text = "".join(r["value"] for r in spark.read.text(config, wholetext=True).collect())
    kafka = dict(read_settings(text).get("kafka") or [])
    for name in ("topic", "consumer_group"):
        if not kafka.get(name):
            raise RoutingError(f"the configuration has no kafka.{name}")
    routes = load_routes(routes_from_yaml(spark, text))
    batch = sinks.next_batch(spark, f"{out}/commits")
    topic = records.filter(F.col("topic") == kafka["topic"])
    if kafka.get("auto_offset_reset", "latest") != "earliest":
        topic = topic.limit(0)  # a group without commits then starts at the end of the log
    done = spark.read.parquet(sinks.write_batch(
        consumer_outcomes(topic, routes, now, keep_raw=True, keep_id=True), f"{out}/outcomes", batch))
    notes = done.filter("outcome = 'written'").select("destination", note_id().alias("id"), *POSITION, "timestamp")
    kept = notes.groupBy("destination", "id").agg(F.min(F.struct("timestamp", "partition", "offset")).alias("f")).select(
        "destination", "id", "f.partition", "f.offset")
    placed = notebook_positions(stored(kept, "rebuilt"))
    entries = placed.join(done.select("partition", "offset", "entry"), ["partition", "offset"])
    notebooks = spark.read.parquet(sinks.write_once(
        entries.select("destination", "position", "id", "partition", "offset", "entry"), f"{out}/entries", batch))
    sinks.write_notebooks(notebooks.select(*sinks.NOTEBOOK_ORDER, "entry"), f"{out}/notebooks", batch)
    sinks.write_batch(dead_letters(done), f"{out}/dead_letters", batch)
    sinks.write_batch(run_commits(done, kafka["consumer_group"], batch), f"{out}/commits", batch)
    return notebooks


def current_notebooks(spark: SparkSession, out: str) -> str | None:
    """The folder of the last complete version of rebuilt notebooks under ``out``."""
    return sinks.latest_batch(spark, f"{out}/notebooks")


def republish(spark: SparkSession, tasks: DataFrame, lists: DataFrame, records: DataFrame, out: str,
              list_name: str = TASK_LIST, topic: str = MAIN_TOPIC, n: int = MAIN_PARTITIONS) -> DataFrame:
    """Publish the notes of the list's completed tasks that are in no topic of the log.

    Writes the new records, one receipt for each and last the ids under ``out``, going on from the
    offsets of ``records``; a further run publishes nothing. Tasks without any text never had a
    note and are left out. Notes that are too large come back as ``rejected``.
    """
    batch = sinks.next_batch(spark, f"{out}/completions")
    logged = decode_records(records).filter("reason is null").select(F.col("google_task_id").alias("id"))
    done = sinks.read_batches(spark, f"{out}/completions", COMPLETIONS, before=batch).select("id")
    completed = T.select_list(T.current_rows(tasks), lists, list_name).filter("status = 'completed'")
    lost = completed.join(logged.unionByName(done).filter("id is not null").distinct(), "id", "left_anti")
    return publish_pending(lost, out, batch, topic, n, partition_stats(records)).filter(
        "outcome != 'skipped'").select(*OUTCOME_COLUMNS)


def republish_lost_tasks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Repair notes lost before the log: what became of each completed task without a record."""
    return republish(spark, table(spark, root, "tasks"), table(spark, root, "task_lists"),
                     records_to_decode(spark, root), out or run_dir(spark, "republish_lost_tasks"))
