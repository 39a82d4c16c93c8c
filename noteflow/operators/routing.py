"""Consumer-side operators: route notes to notebooks, render their entries, and keep
notebook appends idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noteflow.functions import render
from noteflow.operators.joins import broadcast_if_small
from noteflow.sources.routes import default_destination

POSITION = ("topic", "partition", "offset")


def route_notes(notes: DataFrame, routes: DataFrame) -> DataFrame:
    """Add ``matched`` and ``destination``: the exact-category route, else ``_default``.

    Matching is exact (case and spaces count). A matched category keeps its route even
    when the destination is empty (the category is switched off, with no fallback).
    A null or unmatched category takes the ``_default`` destination, or null when
    there is no ``_default`` route. The route table is broadcast after a size check.
    """
    fallback = default_destination(routes)
    table = broadcast_if_small(routes.select(F.col("category").alias("_route_category"),
                                             F.col("destination").alias("_route_destination")))
    joined = notes.join(table, notes["category"] == table["_route_category"], "left")
    matched = F.col("_route_category").isNotNull()
    return (joined
            .withColumn("matched", matched)
            .withColumn("destination", F.when(matched, F.col("_route_destination"))
                        .otherwise(F.lit(fallback).cast("string")))
            .drop("_route_category", "_route_destination"))


def routed_outcome(destination):
    """``unrouted`` when there is no usable destination, else ``routed``."""
    return F.when(F.coalesce(destination, F.lit("")) == "", F.lit("unrouted")) \
        .otherwise(F.lit("routed"))


def split_unrouted(routed: DataFrame) -> DataFrame:
    """Add ``outcome``: ``unrouted`` for a null or empty destination, else ``routed``."""
    return routed.withColumn("outcome", routed_outcome(F.col("destination")))


def render_entries(notes: DataFrame, now: str) -> DataFrame:
    """Add ``entry``, the Markdown entry of each note; ``now`` stands in for a missing
    timestamp, as the text written into the entry."""
    return notes.withColumn("entry", render.entry(F.col("title"), F.col("content"),
                                                  F.col("tags"), F.col("timestamp"),
                                                  F.lit(now)))


def note_id(id_col: str = "google_task_id"):
    """The id used for deduplication: the note's task id, else ``topic:partition:offset``."""
    return F.coalesce(F.col(id_col), F.concat_ws(":", F.col("topic"),
                                                 F.col("partition").cast("string"),
                                                 F.col("offset").cast("string")))


def skip_written(incoming: DataFrame, written: DataFrame) -> DataFrame:
    """Keep the first delivery of each ``(destination, id)`` not already written.

    ``incoming`` has ``destination, id, topic, partition, offset, timestamp``;
    ``written`` has ``destination, note_id``. The first copy is the earliest by record
    timestamp, then partition, then offset. Ids compare exactly; payloads are never
    compared. Written pairs are removed with an anti-join before ranking.
    """
    done = written.select("destination", F.col("note_id").alias("id")).dropDuplicates()
    fresh = incoming.join(done, ["destination", "id"], "left_anti")
    first = F.min_by(F.struct("topic", "partition", "offset"),
                     F.struct("timestamp", "partition", "offset"))
    return (fresh.groupBy("destination", "id").agg(first.alias("f"))
            .select("destination", "id", "f.topic", "f.partition", "f.offset"))


def route_coverage(routed: DataFrame) -> DataFrame:
    """Per category: note count, and whether it has its own route, is switched off, or
    falls back to the default."""
    status = (F.when(F.col("matched") & (F.col("destination") != ""), F.lit("own"))
              .when(F.col("matched"), F.lit("off")).otherwise(F.lit("fallback")))
    return (routed.groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_notes"),
                 F.first(status).alias("status"),
                 F.first("destination").alias("destination"))
            .select("category", "status", "destination", "n_notes"))


def assemble_notebooks(entries: DataFrame) -> DataFrame:
    """Each destination's text: its entries concatenated in (partition, offset) order.

    ``entries`` has ``destination, partition, offset, entry``. The text of a notebook is
    one value; for notebooks too large for one value, write files with
    ``noteflow.sources.sinks.write_notebooks`` instead.
    """
    return (entries.groupBy("destination").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.expr("listagg(entry, '') WITHIN GROUP (ORDER BY partition, offset)").alias("text"))
        .select("destination", "n_entries", F.octet_length("text").cast("bigint").alias("n_bytes"),
                "text"))
