"""Join helpers: broadcast a side only after checking that it is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noteflow.session import stored

# Largest side, in rows, that is ever broadcast on the strength of a row count.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    Meant for configuration-sized tables (routes, groups, partitions, lists). Beyond
    the bound the frame is returned as it is, so Spark plans a shuffle join instead
    (and adaptive execution may still broadcast it from runtime statistics).
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def broadcast_summary(df: DataFrame) -> DataFrame:
    """The same for a small table that takes a scan of a large one to make: it is written once, so
    that counting its rows does not read the large table again."""
    return broadcast_if_small(stored(df, "summary"))
