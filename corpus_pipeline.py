"""Prepare a text corpus for training: filter, deduplicate, decontaminate, tokenise.

Each stage takes what the one before kept and returns a table of documents; the last one
returns the tokens. ``run`` writes every stage's result to the shared folder and goes on from
there, so a lost executor costs no more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noteflow.llm import benchmark, bpe, lines, quality, simhash
from noteflow.session import stored
from noteflow.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    measured = quality.measure(docs.select(F.struct("*").alias("document"), "text", "lang"))
    kept = quality.judge(stored(measured.drop("text", "lang"), "measured")).where("kept")
    return kept.select("document.*")


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier line repeats; ``n_chars`` follows the text."""
    return lines.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(
        docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    A row given twice is kept once. Documents without an id cannot be told apart and all stay.
    """
    groups = simhash.duplicate_groups(docs.select("doc_id", "text"))
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionAll(
        docs.where("doc_id is null"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    items = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return docs.join(benchmark.find_leaks(docs, items).select("doc_id"), "doc_id", "left_anti").select(
        docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    tokens = bpe.encode(docs.select("doc_id", "text"), bpe.default_ranks(), decoded=True)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return tokens.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), "token_ids",
                         same.alias("decodes"))


STAGES = [("quality rules", keep_good), ("line dedup", drop_lines), ("near duplicates", keep_one_of_each),
          ("benchmark decontamination", drop_leaks), ("tokens", tokenise)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
