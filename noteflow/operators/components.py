"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noteflow.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (src, dst); the component is its smallest node.

    Alternates large-star and small-star steps: each links the neighbours of a node to the
    smallest of them, so the number of rounds grows with the logarithm of the graph's size.
    Runs until a round changes nothing, with every round written to the shared folder.
    Edges with a null end and loops are ignored.
    """
    def stars(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))

    now = stored(edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
                 .where("src is not null and dst is not null and u != v").distinct(), "edges")
    while True:
        both = now.unionAll(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(stars(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = stored(large.where("u != v").distinct(), "edges")
        least = stars(large)
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        after = stored(small.unionAll(least.select("u", F.col("m").alias("v"))).distinct(), "edges")
        if after.exceptAll(now).isEmpty() and now.exceptAll(after).isEmpty():
            break
        now = after
    # At the end every node points at the smallest of its component.
    roots = now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(roots)
