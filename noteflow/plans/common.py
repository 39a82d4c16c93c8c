"""Shared pieces of the jobs: table access and default job parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from noteflow.functions.timeutil import utc_literal
from noteflow.sources.tables import read_table, spread_small_scan

# Parameters of the standard runs.
TASK_LIST = "Capture Inbox"
MAIN_TOPIC = "notes.inbound"
RETRY_TOPIC = "notes.retry"
PUBLISH_TOPIC = "notes.published"
PUBLISH_PARTITIONS = 3
MAIN_PARTITIONS = 6
WRITER_GROUP = "notebook-writer"
MIRROR_GROUP = "mirror-analytics"
STREAM_GROUP = "notebook-writer-stream"
RUN_NOW = "2024-04-01 00:00"
AS_OF = "2024-04-01 00:00:00"
RETENTION = "7 days"
SEEK_TIME = "2024-03-01 00:00:00"
SIZE_BUDGET = 1_000_000


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def instant(text: str):
    """A UTC wall-clock literal as a timestamp column."""
    return utc_literal(text)


def records_to_decode(spark: SparkSession, root: str) -> DataFrame:
    """The log records, spread over the cores when the table is stored in few splits."""
    return spread_small_scan(read_table(spark, root, "records"))
