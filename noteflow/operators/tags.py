"""Hashtag analytics over current tasks: frequency, co-occurrence and clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noteflow.operators.components import connected_components


def tag_frequency(parsed: DataFrame) -> DataFrame:
    """Per tag: tasks using it, all its mentions, and tasks whose category it is.

    ``parsed`` has one row per task with ``id, tags, category``.
    """
    per_task = (parsed.select("id", "category", F.explode("tags").alias("tag"))
                .groupBy("id", "tag")
                .agg(F.count(F.lit(1)).alias("_m"),
                     F.max(F.col("tag") == F.col("category")).alias("_c")))
    return per_task.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_tasks"), F.sum("_m").alias("n_mentions"),
        F.count_if("_c").alias("n_category"))


def tag_pairs(parsed: DataFrame) -> DataFrame:
    """``id, tag_a, tag_b`` for every unordered pair of distinct tags of a task."""
    tags = parsed.select("id", F.array_sort(F.array_distinct("tags")).alias("tags"))
    first = tags.select("id", "tags", F.posexplode("tags").alias("_at", "tag_a"))
    return first.select("id", "tag_a", F.explode(
        F.slice("tags", F.col("_at") + 2, F.size("tags"))).alias("tag_b"))


def tag_cooccurrence(parsed: DataFrame) -> DataFrame:
    """Pairs of tags used on the same tasks, ``tag_a < tag_b`` in code point order."""
    return tag_pairs(parsed).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n_tasks"))


def tag_clusters(cooccurrence: DataFrame, min_tasks: int = 2) -> DataFrame:
    """Clusters of tags linked by joint use on at least ``min_tasks`` tasks.

    One row per tag with an edge: ``cluster`` is the smallest tag of its connected
    component, ``size`` the number of tags in it.
    """
    edges = cooccurrence.filter(F.col("n_tasks") >= min_tasks)
    comp = connected_components(edges.select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst")))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("tag"), F.col("component").alias("cluster"), "size")
