"""Substring dedup: remove passages that an earlier document already has.

Documents meet on anchors (see :mod:`noteflow.llm.repeats`), the seeds. From a seed the match is
extended both ways: every window around it is compared with the windows around the same seed
elsewhere. This is done for all documents at once by the windows' hashes, so a passage that many
documents share costs no more pairs than documents. Windows in a row that match form the maximal
repeats, which are at least one window long.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noteflow.llm.repeats import covered, find_runs, ranges, shared_runs, with_ranges
from noteflow.llm.windows import (BYTE_VALUES, blank_table, running_hash, stretch, text_groups,
                                  words)
from noteflow.session import stored
from noteflow.sources.tables import table_path

WINDOW = 50
SEED_WORDS = 10
BLANK = blank_table()


def word_values(text: bytes) -> np.ndarray:
    """Hash of every word of a text."""
    data = np.frombuffer(text, np.uint8)
    return stretch(running_hash(BYTE_VALUES[data]), *words(data, BLANK))


def _windows(docs: DataFrame) -> DataFrame:
    """(doc_id, lo, window): hash of every window in the ranges ``open`` of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_groups(batch):
                lists = rows.column(2)
                row, lo, marks = [], [], []
                for i, text in enumerate(texts):
                    at = np.concatenate([np.arange(r["lo"], r["lo"] + r["n"]) for r in lists[i].as_py()])
                    row.append(np.full(len(at), i))
                    lo.append(at)
                    marks.append(stretch(running_hash(word_values(text)), at, at + WINDOW))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(np.concatenate(row))),
                     pa.array(np.concatenate(lo).astype(np.int32)),
                     pa.array(np.concatenate(marks).view(np.int64))], ["doc_id", "lo", "window"])

    return docs.select("doc_id", "text", "open").mapInArrow(run, "doc_id bigint, lo int, window bigint")


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Ranges (doc_id, lo, n) of windows that also start in a document with a smaller id."""
    runs = stored(shared_runs(stored(find_runs(docs, word_values, SEED_WORDS, WINDOW), "runs")), "seeds")
    known = F.coalesce(F.col("first.doc_id") < F.col("doc_id"), F.lit(False))
    windows = stored(_windows(with_ranges(docs, ranges(runs.where(F.col("mixed") & ~known), "open"), "inner")),
                     "windows")
    earliest = stored(windows.groupBy("window").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select(
        "window", "first"), "earliest")
    matched = windows.join(earliest, "window").where("first < doc_id").select(
        "doc_id", "lo", F.lit(1).alias("n"))
    return runs.where(known).select("doc_id", "lo", "n").unionAll(matched)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) without words in windows that start in an earlier document too.

    Returns doc_id, n_words, n_removed and ``text``, the remaining words joined by one space.
    Windows are judged on the input. Null texts count as empty. Rows with the same doc_id are the
    same document; a null doc_id comes after all others and loses nothing.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_groups(batch):
                sizes, removed, left = [], [], []
                for text, found in zip(texts, rows.column(2)):
                    own = text.split()
                    sizes.append(len(own))
                    if found.is_valid:
                        gone = covered(len(own), found.as_py(), WINDOW)
                        own = list(compress(own, (~gone).tolist()))
                    removed.append(sizes[-1] - len(own))
                    left.append(b" ".join(own))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(left, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return with_ranges(docs, ranges(repeated_ranges(docs), "found")).select("doc_id", "text", "found").mapInArrow(
        run, "doc_id bigint, n_words bigint, n_removed bigint, text string")


def passage_digests(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document, how many were removed, and a digest of those that stay."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return drop_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
