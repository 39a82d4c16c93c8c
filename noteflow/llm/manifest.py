"""Merkle manifest of a dataset: one digest that proves every row, and short proofs for each.

Rows are leaves of a tree per source, and the sources' roots are leaves of a tree on top. Every
``FANOUT`` consecutive nodes, in order, are hashed to their parent until one is left.

Nodes are labelled with the interval of leaf ranks that they cover. A level holds intervals of one
size, so the parent that contains a node is found by a join on the interval's number, and its
siblings are the parent's interval without the node's own. Paths are handed down level by level:
each node adds its siblings to the path of its parent, so long paths are made only at the leaves.

Null values count as ``-``. Rows without an id come first in their source, rows with equal ids are
ordered by their digests; rows given twice are two leaves. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from noteflow.operators.joins import broadcast_if_small
from noteflow.operators.ordering import rank_from
from noteflow.session import stored
from noteflow.sources.tables import table_path

FANOUT = 3
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

SIBLINGS = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts put together."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(columns: dict[str, Column]) -> Column:
    """Digest of a row: the length and text of every value, so that no two rows read alike."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*[part(v) for v in columns.values()])


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda c: c["digest"]), "")


def grow(leaves: DataFrame, largest: int) -> list[DataFrame]:
    """The levels above ``leaves`` (tree, n, rank, digest), the lowest first.

    ``n`` is the number of leaves of a tree and ``largest`` the greatest of them. A node has its
    ``place`` in its level and its children with the intervals [lo, hi) that they cover.
    """
    below = leaves.select("tree", "n", F.col("rank").alias("place"), F.col("rank").alias("lo"),
                          (F.col("rank") + 1).alias("hi"), "digest")
    levels, width = [], 1
    while width < largest:
        child = F.struct("lo", "hi", "digest")
        nodes = below.where(F.col("n") > width).groupBy(
            "tree", "n", F.floor(F.col("place") / FANOUT).alias("place")).agg(
            F.sort_array(F.collect_list(child)).alias("children"))
        below = stored(nodes.select(
            "tree", "n", "place", F.col("children")[0]["lo"].alias("lo"), F.element_at("children", -1)["hi"].alias("hi"),
            F.sha2(_joined(F.col("children")), 256).alias("digest"), "children"), "manifest-level")
        levels.append(below)
        width *= FANOUT
    return levels


def with_path(nodes: DataFrame, parents: DataFrame | None) -> DataFrame:
    """Add ``path``: the siblings of a node and of all its ancestors, from the bottom up.

    ``nodes`` has ``tree, place, lo`` and ``parents`` (the level above, with paths) ``children``.
    """
    if parents is None:
        return nodes.withColumn("path", F.array().cast(SIBLINGS))
    above = parents.select(F.struct("tree", "place").alias("_parent"), F.col("children").alias("_family"),
                           F.col("path").alias("_above"))
    own = F.struct(F.col("tree"), F.floor(F.col("place") / FANOUT).alias("place"))
    siblings = F.struct(_joined(F.filter("_family", lambda c: c["hi"] <= F.col("lo"))).alias("before"),
                        _joined(F.filter("_family", lambda c: c["lo"] > F.col("lo"))).alias("after"))
    return nodes.join(above, own == F.col("_parent"), "left").withColumn(
        "path", F.when(F.col("_parent").isNull(), F.array().cast(SIBLINGS)).otherwise(
            F.concat(F.array(siblings), F.col("_above")))).drop("_parent", "_family", "_above")


def leaf_paths(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``leaves`` with the path to the root of their tree."""
    above = None
    for nodes in reversed(levels):
        above = with_path(nodes, above)
    return with_path(leaves.withColumn("place", F.col("rank")).withColumn("lo", F.col("rank")), above).drop("place", "lo")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path give."""
    return F.aggregate(path, leaf, lambda node, s: digest(s["before"], node, s["after"]))


def roots(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``tree, digest``: the root of every tree."""
    found = leaves.where("n = 1").select("tree", "digest")
    for nodes in levels:
        found = found.unionAll(nodes.where("lo = 0 and hi = n").select("tree", "digest"))
    return found


def prove(rows: DataFrame) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to rows with ``source, doc_id, digest``.

    ``path`` leads from the row through the root of its source to the root of the dataset.
    """
    spark = rows.sparkSession
    ranked = stored(rank_from(stored(rows, "leaves"), ["source"], F.shiftright("doc_id", 10),
                              ["doc_id", "digest"], "rank"), "ranked")
    sizes = stored(ranked.groupBy("source").agg(F.count("*").alias("n")), "sources")
    largest = sizes.agg(F.max("n"), F.count("*")).first()
    if not largest[1]:
        return rows.select("*", *[F.lit("").alias(c) for c in ("subroot", "root")], F.array().cast(SIBLINGS).alias("path"))
    by_source = broadcast_if_small(sizes.select(F.struct("source").alias("tree"), "n"))
    leaves = ranked.withColumn("_source", F.struct("source")).join(
        by_source, F.col("_source") == F.col("tree")).drop("_source")
    levels = grow(leaves, largest[0])
    # The tree on top has one leaf per source.
    tops = stored(roots(leaves, levels).select(
        F.lit(0).alias("tree"), F.lit(largest[1]).cast("bigint").alias("n"), F.col("tree").alias("_source"),
        (F.row_number().over(Window.orderBy("tree")) - 1).cast("bigint").alias("rank"), "digest"), "subroots")
    top_levels = grow(tops, largest[1])
    root = roots(tops, top_levels).first()["digest"]
    over = broadcast_if_small(stored(leaf_paths(tops, top_levels).select(
        "_source", F.col("digest").alias("subroot"), F.col("path").alias("_over")), "source-paths"))
    return leaf_paths(leaves, levels).join(over, F.col("tree") == F.col("_source")).select(
        *rows.columns, "subroot", F.lit(root).alias("root"), F.concat("path", "_over").alias("path"))


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Leaf, roots and proof of every document, and whether a copy of the table passes them.

    In the copy the texts of half the documents (by a checksum of their id) have lost their line
    feeds: a document with line feeds there does not verify, all others do.
    """
    docs = spark.read.parquet(table_path(root, "documents"))
    values = {c: F.col(c) for c in COLUMNS}
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    changed = values | {"text": F.when(chosen, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))}
    proofs = prove(docs.select("source", F.col("doc_id").cast("bigint").alias("doc_id"), row_digest(values).alias("digest"),
                               row_digest(changed).alias("copy")))
    return proofs.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root",
        F.sha2(F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), ""), 256).alias("proof_sha256"),
        fold(F.col("copy"), F.col("path")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
