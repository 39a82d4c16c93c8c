"""Jobs on whole topics: move one to another number of partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noteflow.operators import log as L
from noteflow.operators import monitor as M
from noteflow.operators.joins import broadcast_summary
from noteflow.plans.common import MAIN_TOPIC, table
from noteflow.plans.consumer import OWN_COMMIT_BASE
from noteflow.session import run_dir, stored
from noteflow.sources import sinks

NEW_PARTITIONS = 12


def move_topic(spark: SparkSession, records: DataFrame, groups: DataFrame, commits: DataFrame, out: str,
               topic: str = MAIN_TOPIC, new_topic: str | None = None, n: int = NEW_PARTITIONS) -> DataFrame:
    """Copy ``topic`` into a new topic of ``n`` partitions that every group can continue with.

    Writes the records (``log``) and last each group's position in every new partition
    (``commits``) under ``out``. The old topic stays as it is. A move that was interrupted is
    finished by running it again into the same folder. Returns each record's old and new place and
    the groups that resume there. Texts are shuffled once, to write them; all ranking is on keys.
    """
    old = records.filter(F.col("topic") == topic)
    places = spark.read.parquet(sinks.write_once(
        L.new_offsets(stored(L.arrivals(old, n), "arrivals")), f"{out}/places", 0))
    sinks.publish(old.join(places, ["partition", "offset"]).select(
        F.lit(new_topic or f"{topic}.{n}").alias("topic"), F.col("new_partition").alias("partition"),
        F.col("new_offset").alias("offset"), "key", "value", "timestamp"), f"{out}/log", 0)
    positions = M.group_positions(L.partition_stats(old), M.committed_offsets(commits),
                                  groups.filter(F.col("topic") == topic))
    resumed = stored(L.resume_positions(places, stored(positions, "positions"), n), "resumed")
    # A commit names the last record read, so a group that starts at 0 commits -1.
    sinks.write_batch(resumed.select(
        "group_id", F.lit(new_topic or f"{topic}.{n}").alias("topic"), F.col("new_partition").alias("partition"),
        (F.col("position") - 1).alias("offset"),
        (F.lit(OWN_COMMIT_BASE) + F.monotonically_increasing_id()).alias("commit_seq"),
        F.current_timestamp().alias("committed_at")), f"{out}/commits", 0)
    marks = resumed.groupBy("new_partition", F.col("position").alias("new_offset")).agg(
        F.sort_array(F.collect_set("group_id")).alias("resumes"))
    return places.join(broadcast_summary(marks), ["new_partition", "new_offset"], "left").select(
        "partition", "offset", "new_partition", "new_offset",
        F.coalesce("resumes", F.array().cast("array<string>")).alias("resumes"))


def repartition_topic(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Move the main topic to more partitions, so that more consumers can share it."""
    return move_topic(spark, table(spark, root, "records"), table(spark, root, "consumer_groups"),
                      table(spark, root, "offset_commits"), out or run_dir(spark, "repartition_topic"))
