"""Suggest a category for a task from its text, learned from tasks that carry tags.

The model is a sparse token-vote classifier: for each word of the training texts it
keeps the share of training tasks with that word per category, ``P(category | word)``,
weighted by the word's inverse document frequency. A task's score for a category is
the sum over its distinct words; the best-scoring category is suggested, and a task
with no known word gets the most frequent training category.

A common word votes for thousands of categories, so the votes of all words of all tasks
are far more rows than the tasks have words. They are never rows: blocks of tasks meet
parts of the model, both of bounded size, and each pair is summed up where it meets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noteflow.functions.text import WORD
from noteflow.operators.joins import broadcast_if_small
from noteflow.session import stored

# Tasks of a block, and votes (a word's count for one label) of a part of the model.
BLOCK_TASKS = 200_000
PART_VOTES = 10_000_000

# Scores held at once while a block is summed up: few enough to stay in the processor's cache.
SCORES = 1 << 17


def words(text: str = "clean") -> Column:
    """The distinct lower-cased words of a text."""
    return F.array_distinct(F.regexp_extract_all(F.lower(F.col(text)), F.lit(WORD + "+"), 0))


def ranked_labels(labelled: DataFrame) -> DataFrame:
    """``label, n, rank``: training tasks per label, ranked from 0 by ``n``, then label, both descending."""
    counts = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.orderBy(F.desc("n"), F.desc("label")).rdd.zipWithIndex().map(lambda x: (*x[0], x[1]))
    return stored(labelled.sparkSession.createDataFrame(ranked, "label string, n bigint, rank bigint"), "labels")


def train(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit on ``id, clean, label`` rows; returns ``(votes, labels)``.

    ``votes``: ``word, n_tasks, ranks, counts``: the training tasks with the word, in all and
    for each label that has any. ``labels``: see ``ranked_labels``.
    """
    labels = ranked_labels(labelled)
    counts = (labelled.join(broadcast_if_small(labels.select("label", F.col("rank").cast("int"))), "label")
              .select("rank", F.explode(words()).alias("word"))
              .groupBy("word", "rank").agg(F.count(F.lit(1)).cast("int").alias("n")))
    votes = counts.groupBy("word").agg(F.sum("n").alias("n_tasks"),
                                       F.sort_array(F.collect_list(F.struct("rank", "n"))).alias("votes"))
    return stored(votes.select("word", "n_tasks", F.col("votes.rank").alias("ranks"),
                               F.col("votes.n").alias("counts")), "votes"), labels


def best_labels(tasks: pa.Table, model: pa.Table, n_training: int, parts: int) -> pa.Table:
    """``id, label, rank, top, total`` for a block of tasks: the label that scores best in one part
    of the model, its score, and the sum of all labels' scores. Equal scores go to the lower rank.

    A vote weighs ``idf(word) * P(label | word)``.
    """
    size = pc.list_value_length(model["ranks"]).to_numpy().astype(np.int64)
    start = np.cumsum(size) - size
    column = pc.list_flatten(model["ranks"]).to_numpy() // parts
    n_tasks = model["n_tasks"].to_numpy()
    weight = (np.repeat(np.log(n_training / n_tasks + 1.0), size) * pc.list_flatten(model["counts"]).to_numpy()
              / np.repeat(n_tasks, size))

    found = pc.split_pattern(tasks["words"], " ")
    row = np.repeat(np.arange(len(tasks)), pc.list_value_length(found).to_numpy())
    word = pc.fill_null(pc.index_in(pc.list_flatten(found), value_set=model["word"].combine_chunks()), -1).to_numpy()
    row, word = row[word >= 0], word[word >= 0]

    width = int(column.max(initial=0)) + 1
    step = max(1, SCORES // width)
    best, top, total = np.zeros(len(tasks), np.int64), np.zeros(len(tasks)), np.zeros(len(tasks))
    for first in range(0, len(tasks), step):
        last = min(first + step, len(tasks))
        here = slice(*np.searchsorted(row, (first, last)))
        n = size[word[here]]
        vote = np.arange(n.sum()) + np.repeat(start[word[here]] - np.cumsum(n) + n, n)
        cell = np.repeat((row[here] - first) * width, n) + column[vote]
        scores = np.bincount(cell, weight[vote], (last - first) * width).reshape(-1, width)
        best[first:last], top[first:last], total[first:last] = scores.argmax(1), scores.max(1), scores.sum(1)
    part = model["part"][0].as_py() if len(model) else 0
    return pa.table({"id": tasks["id"], "label": tasks["label"],
                     "rank": pa.array(best * parts + part, mask=top == 0), "top": top, "total": total})


def predict(rows: DataFrame, votes: DataFrame, labels: DataFrame) -> DataFrame:
    """``id, label, suggested, confidence`` for every row of ``id, clean, label``."""
    # The most frequent training label (ties to the smallest) and the training size.
    summary = labels.agg(F.min_by("label", F.struct(-F.col("n"), F.col("label"))).alias("top"),
                         F.max("n").alias("top_n"), F.sum("n").alias("total")).first()
    total = summary["total"] or 0
    fallback_conf = 0.0 if not total else float(summary["top_n"]) / float(total)
    blocks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // BLOCK_TASKS))
    parts = max(1, -(-(votes.agg(F.sum(F.size("ranks"))).first()[0] or 0) // PART_VOTES))

    each_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    tasks = rows.select("id", "label", F.array_join(words(), " ").alias("words"),
                        F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), each_part)
    model = votes.select("*", each_part)
    if parts > 1:
        own = F.filter(F.arrays_zip("ranks", "counts"), lambda v: v["ranks"] % F.lit(parts) == F.col("part"))
        model = (model.withColumn("own", own).where(F.size("own") > 0)
                 .select("word", "n_tasks", F.col("own.ranks").alias("ranks"), F.col("own.counts").alias("counts"),
                         "part"))
    model = model.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    best = tasks.groupBy("block", "part").cogroup(model.groupBy("block", "part")).applyInArrow(
        lambda block, part: best_labels(block, part, total, parts),
        "id string, label string, rank bigint, top double, total double")
    if parts > 1:
        best = best.groupBy("id", "label").agg(
            F.max_by("rank", F.when(F.col("rank").isNotNull(), F.struct("top", -F.col("rank")))).alias("rank"),
            F.max("top").alias("top"), F.sum("total").alias("total"))
    names = broadcast_if_small(labels.select("rank", F.col("label").alias("suggested")))
    return best.join(names, "rank", "left").select(
        "id", "label", F.coalesce("suggested", F.lit(summary["top"])).alias("suggested"),
        F.when(F.col("rank").isNotNull(), F.col("top") / F.col("total")).otherwise(F.lit(fallback_conf))
        .alias("confidence"))


def holdout_flag(id_col: str = "id"):
    """Tagged tasks whose id starts with A to H are held out from training."""
    return F.substring(F.col(id_col), 1, 1).between("A", "H") & (F.length(F.col(id_col)) > 0)


def suggest_category(parsed: DataFrame) -> DataFrame:
    """``id, label, holdout, suggested, confidence`` for every current task with text.

    ``parsed`` has one row per current task with ``id, clean, category``.
    """
    held_out = F.col("label").isNotNull() & holdout_flag()
    rows = (parsed.filter((F.col("clean") != "") & F.col("id").isNotNull())
            .select("id", "clean", F.col("category").alias("label")))
    votes, labels = train(rows.filter(F.col("label").isNotNull() & ~held_out))
    return predict(rows, votes, labels).select("id", "label", held_out.alias("holdout"), "suggested", "confidence")


def holdout_accuracy(result: DataFrame) -> tuple[float, float]:
    """(accuracy on the hold-out, share of the most frequent training label there)."""
    train_top = (result.filter(F.col("label").isNotNull() & ~F.col("holdout"))
                 .groupBy("label").count().orderBy(F.col("count").desc(), "label").first())
    hold = result.filter("holdout")
    n = hold.count()
    if not n or train_top is None:
        return 0.0, 0.0
    acc = hold.filter(F.col("suggested") == F.col("label")).count() / n
    base = hold.filter(F.col("label") == train_top["label"]).count() / n
    return acc, base

