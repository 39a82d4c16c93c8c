"""The archive of notes: the current version of every note, kept after its records leave the log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noteflow.operators import codec
from noteflow.operators.routing import note_id
from noteflow.plans.common import records_to_decode
from noteflow.session import run_dir, stored
from noteflow.sources import sinks
from noteflow.sources.keyed import merge_keyed, read_keyed

ARCHIVE = ("note_id string, title string, content string, category string, tags array<string>, "
           "noted_at timestamp, first_seen timestamp, last_seen timestamp, topic string, partition int, offset long")
CURRENT = ("title", "content", "category", "tags", "noted_at", "topic", "partition", "offset")

ISO_INSTANT = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?[+-]\d\d:\d\d\z"


def noted_at(text: Column) -> Column:
    """The instant a note's timestamp field names, or null if it is not ISO 8601 with an offset."""
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def note_versions(records: DataFrame) -> DataFrame:
    """Every decodable record as a row of the archive."""
    notes = codec.apply_defaults(codec.decode_records(records, keep=("timestamp",)))
    return notes.select(note_id().alias("note_id"), "title", "content", "category", "tags",
                        noted_at(F.col("timestamp")).alias("noted_at"), F.col("record_timestamp").alias("first_seen"),
                        F.col("record_timestamp").alias("last_seen"), "topic", "partition", "offset")


def current_notes(versions: DataFrame) -> DataFrame:
    """One row per note: its latest record (ties: the larger position) and when it was seen."""
    latest = F.max_by(F.struct(*CURRENT), F.struct("last_seen", "topic", "partition", "offset"))
    return versions.groupBy("note_id").agg(latest.alias("n"), F.min("first_seen").alias("first_seen"),
                                           F.max("last_seen").alias("last_seen")).select(
        "note_id", *[f"n.{c}" for c in CURRENT], "first_seen", "last_seen")


def archive_records(records: DataFrame, out: str) -> DataFrame:
    """Merge any part of the log into the archive under ``out`` and return the archive.

    The parts may come in any order and more than once: the result is the same.
    """
    spark = records.sparkSession
    versions = stored(note_versions(records), "note-versions")
    merge_keyed(versions, out, ["note_id"], current_notes, sinks.next_batch(spark, f"{out}/index"))
    return read_keyed(spark, out, ARCHIVE)


def archive_notes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The archive after merging the whole log."""
    return archive_records(records_to_decode(spark, root), out or run_dir(spark, "archive_notes"))
