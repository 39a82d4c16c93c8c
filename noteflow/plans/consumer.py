"""Consumer jobs: decode the log, route notes, render entries, write notebooks.

``route_notebooks`` is the one-shot consumer run. It reads what the group has not yet
read, writes notebooks and dead letters, and only then appends the group's commits,
so an interrupted run is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noteflow.operators import codec, routing
from noteflow.operators import monitor as M
from noteflow.operators.log import log_bounds as bounds_of
from noteflow.operators.ordering import chunk_of, rank_from
from noteflow.plans.common import MAIN_TOPIC, RUN_NOW, WRITER_GROUP, records_to_decode, table
from noteflow.session import run_dir, stored
from noteflow.sources import notebooks, sinks
from noteflow.sources.routes import load_routes as validate_routes

POSITION = ["topic", "partition", "offset"]


def decode_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record decoded into note fields, or the reason it cannot be."""
    return codec.decode_records(records_to_decode(spark, root))


DEAD_LETTERS = ("topic string, partition int, offset long, reason string, key binary, "
                "value binary, timestamp timestamp")


def quarantine_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Undecodable records with position, reason and raw bytes (the dead letters).

    They are appended to the table ``dead_letters`` under ``out``, which is returned; records
    already there are not added again.
    """
    target = f"{out or run_dir(spark, 'quarantine_records')}/dead_letters"
    sinks.append_new(codec.quarantine_records(records_to_decode(spark, root)), target, POSITION)
    return sinks.read_batches(spark, target, DEAD_LETTERS).drop("batch")


def _defaulted(spark, root, topic=None, keep=()):
    recs = records_to_decode(spark, root)
    if topic is not None:
        recs = recs.filter(F.col("topic") == topic)
    return codec.apply_defaults(codec.decode_records(recs, keep=keep))


def apply_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Decodable notes with the consumer's defaults filled in."""
    return _defaulted(spark, root)


def load_routes(spark: SparkSession, root: str) -> DataFrame:
    """The validated routing table."""
    return validate_routes(table(spark, root, "routes"))


def _routed(spark, root, topic=None, keep=()):
    routes = validate_routes(table(spark, root, "routes"))
    return routing.route_notes(_defaulted(spark, root, topic, keep), routes)


def route_notes(spark: SparkSession, root: str) -> DataFrame:
    """Each note's destination by exact category, with the default fallback."""
    return _routed(spark, root).select(*POSITION, "category", "matched", "destination")


def split_unrouted(spark: SparkSession, root: str) -> DataFrame:
    """Notes with no usable destination (skipped but consumed) versus routed ones."""
    return routing.split_unrouted(_routed(spark, root)).select(
        *POSITION, "category", "outcome")


def render_entries(spark: SparkSession, root: str, now: str = RUN_NOW) -> DataFrame:
    """The Markdown entry of every decodable note."""
    return routing.render_entries(_defaulted(spark, root), now).select(*POSITION, "entry")


def route_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Categories in the log by routing status, with volumes."""
    return routing.route_coverage(_routed(spark, root))


OUTCOME_COLUMNS = ["topic", "partition", "offset", "outcome", "reason", "destination", "entry"]


def consumer_outcomes(records: DataFrame, routes: DataFrame, now: str,
                      keep_raw: bool = False, keep_id: bool = False) -> DataFrame:
    """``topic, partition, offset, outcome, reason, destination, entry`` per record.

    ``quarantined`` with its reason, else ``unrouted`` without a usable destination,
    else ``written`` with the destination and the rendered entry. With ``keep_raw``
    every row has the record's ``timestamp`` and quarantined rows their ``key`` and ``value``
    (null on other rows), so the dead letters come from the same pass; with ``keep_id`` every row
    has the note's ``google_task_id``. Every record goes
    through one pipeline (decode, defaults, broadcast route lookup), so the log is
    read and decoded once.
    """
    raw = ("key", "value", "timestamp") if keep_raw else ()
    decoded = codec.decode_records(records, keep=raw)
    ok = F.col("reason").isNull()
    defaulted = codec.with_defaults(decoded)
    routed = routing.route_notes(defaulted, routes)
    rendered = routing.render_entries(routed, now)
    usable = ok & (F.coalesce(F.col("destination"), F.lit("")) != "")
    outcome = (F.when(~ok, F.lit("quarantined")).when(usable, F.lit("written"))
               .otherwise(F.lit("unrouted")))
    raw_cols = [F.when(~ok, F.col("key")).alias("key"), F.when(~ok, F.col("value")).alias("value"),
                F.col("record_timestamp").alias("timestamp")] if keep_raw else []
    return rendered.select(*POSITION, outcome.alias("outcome"), "reason",
                           F.when(usable, F.col("destination")).alias("destination"),
                           F.when(usable, F.col("entry")).alias("entry"), *raw_cols,
                           *["google_task_id"] * keep_id)


def dead_letters(outcomes: DataFrame) -> DataFrame:
    """The quarantined rows of an outcome table made with ``keep_raw``."""
    return outcomes.filter(F.col("outcome") == "quarantined").select(
        *POSITION, "reason", "key", "value", "timestamp")


def unread(records: DataFrame, groups: DataFrame, commits: DataFrame, partitions: DataFrame,
           group: str, topic: str) -> DataFrame:
    """The records of ``topic`` at or after ``group``'s position, per partition."""
    topic_records = records.filter(F.col("topic") == topic)
    g = groups.filter((F.col("group_id") == group) & (F.col("topic") == topic))
    bounds = bounds_of(topic_records, partitions.filter(F.col("topic") == topic))
    positions = M.group_positions(bounds, M.committed_offsets(commits), g)
    return M.unread_records(topic_records, positions).drop("group_id")


OWN_COMMITS = ("group_id string, topic string, partition int, offset long, commit_seq long, "
               "committed_at timestamp")

# Commit numbers given to a run's own commits (one per batch and partition), above any
# commit_seq of the input table.
OWN_COMMIT_BASE = 1 << 62


def run_commits(read: DataFrame, group: str, batch_id: int) -> DataFrame:
    """One commit for each partition of ``read`` (topic, partition, offset), each with a number of its own."""
    return read.groupBy("topic", "partition").agg(F.max("offset").alias("offset")).select(
        F.lit(group).alias("group_id"), "topic", "partition", "offset",
        (F.lit(OWN_COMMIT_BASE + (batch_id << 32)) + F.col("partition")).alias("commit_seq"),
        F.current_timestamp().alias("committed_at"))


def with_own_commits(spark: SparkSession, commits: DataFrame, out: str, batch_id: int) -> DataFrame:
    """The group's commits plus those written by earlier runs under ``out``, which are
    later than every input commit."""
    own = sinks.read_batches(spark, f"{out}/commits", OWN_COMMITS, before=batch_id).select(
        "group_id", "topic", "partition", "offset", "commit_seq", "committed_at")
    return commits.select(*own.columns).unionByName(own)


def run_consumer(spark: SparkSession, records: DataFrame, routes: DataFrame, groups: DataFrame,
                 commits: DataFrame, partitions: DataFrame, out: str, batch_id: int | None = None,
                 group: str = WRITER_GROUP, topic: str = MAIN_TOPIC,
                 now: str = RUN_NOW) -> DataFrame:
    """One consumer run of ``group`` on ``topic``, writing under ``out``.

    Writes, in order: the outcome table, the notebooks batch, the dead letters, and
    last the commits (one per partition read: its highest offset read, so the next
    position is one more). Quarantined and unrouted records count as consumed.
    Returns the outcome table as written. ``batch_id`` is the batch to write, by default the
    one after the last complete run.
    """
    if batch_id is None:
        batch_id = sinks.next_batch(spark, f"{out}/commits")
    valid_routes = validate_routes(routes)
    todo = unread(records, groups, with_own_commits(spark, commits, out, batch_id),
                  partitions, group, topic)
    outcomes = consumer_outcomes(todo, valid_routes, now, keep_raw=True)
    outcome_path = sinks.write_batch(outcomes, f"{out}/outcomes", batch_id)
    done = spark.read.parquet(outcome_path)
    entries = done.filter(F.col("outcome") == "written").select(
        "destination", "partition", "offset", "entry")
    sinks.write_notebooks(entries, f"{out}/notebooks", batch_id)
    sinks.write_batch(dead_letters(done), f"{out}/dead_letters", batch_id)
    sinks.write_batch(run_commits(done, group, batch_id), f"{out}/commits", batch_id)
    return done.select(*OUTCOME_COLUMNS)


def route_notebooks(spark: SparkSession, root: str, group: str = WRITER_GROUP,
                    topic: str = MAIN_TOPIC, now: str = RUN_NOW, out: str | None = None) -> DataFrame:
    """One-shot consumer run of the writer group on the main topic.

    A further run into the same folder ``out`` goes on after the positions it committed.
    """
    return run_consumer(spark, records_to_decode(spark, root), table(spark, root, "routes"),
                        table(spark, root, "consumer_groups"),
                        table(spark, root, "offset_commits"),
                        table(spark, root, "topic_partitions"),
                        out or run_dir(spark, "route_notebooks"), group=group, topic=topic, now=now)


def assemble_notebooks(spark: SparkSession, root: str) -> DataFrame:
    """Each notebook's full text after the writer's run, entries in log order.

    The text of a notebook is one value, so this suits inspection and tests; the
    notebooks themselves are the files ``write_notebooks`` produces.
    """
    done = route_notebooks(spark, root)
    return routing.assemble_notebooks(done.filter(F.col("outcome") == "written"))


def notebook_positions(entries: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """Add ``position``: the 1-based place of each entry in its destination's notebook,
    by partition then offset, after ``start`` (``destination, n`` entries already
    there). Counted per destination, partition and offset chunk."""
    bucket = F.struct(F.col("partition"), chunk_of(F.col("offset")))
    ranked = rank_from(entries, ["destination"], bucket, ["partition", "offset"], "_r")
    if start is not None:
        ranked = ranked.join(start.withColumnRenamed("n", "_before"), "destination", "left")
    else:
        ranked = ranked.withColumn("_before", F.lit(0))
    return ranked.withColumn(
        "position", (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_r") + 1).cast("bigint")) \
        .drop("_r", "_before")


INDEX = "destination string, position long, partition int, offset long"


def append_notebooks(entries: DataFrame, out: str, batch_id: int) -> DataFrame:
    """Write a batch of entries after the earlier batches and return their positions.

    A replay of the batch overwrites only its own files and gets the same positions,
    because positions continue from the batches before it.
    """
    spark = entries.sparkSession
    added = spark.read.parquet(sinks.write_batch(entries.select(*sinks.NOTEBOOK_ORDER, "entry"),
                                                 f"{out}/entries", batch_id))
    earlier = sinks.read_batches(spark, f"{out}/index", INDEX, before=batch_id)
    start = earlier.groupBy("destination").agg(F.count(F.lit(1)).alias("n"))
    placed = notebook_positions(added.drop("entry"), start)
    index_path = sinks.write_batch(placed.select("destination", "position", "partition", "offset"),
                                   f"{out}/index", batch_id)
    sinks.write_notebooks(added, f"{out}/notebooks", batch_id)
    return spark.read.parquet(index_path)


def write_notebooks(spark: SparkSession, root: str, now: str = RUN_NOW,
                    topic: str = MAIN_TOPIC, out: str | None = None) -> DataFrame:
    """Append the routed entries of the main topic to their notebooks.

    Returns the appended entries; those that notebooks under ``out`` have already are left out.
    """
    out = out or run_dir(spark, "write_notebooks")
    routed = routing.split_unrouted(_routed(spark, root, topic))
    entries = routing.render_entries(routed.filter(F.col("outcome") == "routed"), now) \
        .select("destination", "partition", "offset", "entry")
    batch = sinks.next_batch(spark, f"{out}/notebooks")
    known = sinks.read_batches(spark, f"{out}/index", INDEX, before=batch).select(*sinks.NOTEBOOK_ORDER)
    return append_notebooks(entries.join(known, sinks.NOTEBOOK_ORDER, "left_anti"), out, batch)


def read_notebooks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The notes of all notebooks, read back from their text.

    The notebooks are written first, under ``out``, as ``write_notebooks`` does.
    """
    out = out or run_dir(spark, "read_notebooks")
    write_notebooks(spark, root, out=out)
    return notebooks.read_notebooks(spark, f"{out}/notebooks")


def skip_written(spark: SparkSession, root: str, topic: str = MAIN_TOPIC) -> DataFrame:
    """Routed notes of the main topic that the writer has not written yet, first copy
    per destination and note id."""
    routed = routing.split_unrouted(_routed(spark, root, topic, keep=("timestamp",)))
    incoming = routed.filter(F.col("outcome") == "routed").select(
        "destination", routing.note_id().alias("id"), *POSITION,
        F.col("record_timestamp").alias("timestamp"))
    deliveries = table(spark, root, "deliveries")
    written = deliveries.filter((F.col("outcome") == "written") & F.col("note_id").isNotNull())
    return routing.skip_written(incoming, written)


def preview_entries(added: DataFrame, written: DataFrame) -> DataFrame:
    """Where entries would stand in their notebooks, and whether those hold them already.

    ``added`` has ``destination, topic, partition, offset, google_task_id``, ``written`` (one row
    per entry held) ``destination, topic, partition, offset, note_id``. Adds ``position``, after
    all entries held, and ``state``: ``repeat`` for a record or note id the notebook has.
    """
    held = written.groupBy("destination").agg(F.count(F.lit(1)).alias("n"))
    record = ["destination", *POSITION]
    records = written.select(*record, F.lit(True).alias("_record")).distinct()
    ids = written.where("note_id is not null").select(
        "destination", F.col("note_id").alias("google_task_id"), F.lit(True).alias("_id")).distinct()
    repeat = F.coalesce("_record", "_id", F.lit(False))
    return notebook_positions(added, held).join(records, record, "left").join(
        ids, ["destination", "google_task_id"], "left").select(
        *record, "position", F.when(repeat, "repeat").otherwise("new").alias("state"))


def notebook_diff(spark: SparkSession, root: str, group: str = WRITER_GROUP,
                  topic: str = MAIN_TOPIC, now: str = RUN_NOW) -> DataFrame:
    """Preview of a consumer run: the entries it would add to each notebook.

    Changes no notebook, dead letter or commit.
    """
    todo = unread(records_to_decode(spark, root), table(spark, root, "consumer_groups"),
                  table(spark, root, "offset_commits"), table(spark, root, "topic_partitions"), group, topic)
    added = stored(consumer_outcomes(todo, validate_routes(table(spark, root, "routes")), now, keep_id=True)
                   .where("outcome = 'written'"), "preview")
    placed = preview_entries(added.select("destination", *POSITION, "google_task_id"),
                             table(spark, root, "deliveries").where("outcome = 'written'"))
    # The text of the entries joins last, so it is shuffled once.
    return placed.join(added.select(*POSITION, "entry"), POSITION).select(
        "destination", "position", "state", "partition", "offset", "entry")
