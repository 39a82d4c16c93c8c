"""Where texts repeat each other: anchors that equal stretches are certain to share.

A text is a sequence of values (bytes or hashes of words), a window a fixed number of them in a
row. Of all short grams in a window the one with the smallest hash is its anchor, so equal
windows have equal anchors, wherever they are. Windows in a row mostly share their anchor and
form a run. Runs with the same anchor and the same content are equal window by window; only
runs whose anchor also occurs with other content are open and must be compared in detail.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noteflow.llm.windows import lowest, running_hash, stretch, text_groups
from noteflow.session import stored

#: Values of one text as 64-bit numbers.
Values = Callable[[bytes], np.ndarray]


def find_runs(docs: DataFrame, values: Values, gram: int, window: int) -> DataFrame:
    """Runs (doc_id, anchor, content, lo, n): windows starting at lo, lo + 1, ... lo + n - 1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_groups(batch):
                found = []
                for i, text in enumerate(texts):
                    seq = values(text)
                    if len(seq) < window:
                        continue
                    sums = running_hash(seq)
                    at = np.arange(len(seq) - gram + 1)
                    grams = stretch(sums, at, at + gram)
                    anchors = lowest(grams, window - gram + 1)
                    lo = np.flatnonzero(np.diff(anchors, prepend=-1))
                    hi = np.append(lo[1:], len(anchors))
                    found.append((np.full(len(lo), i), grams[anchors[lo]].view(np.int64),
                                  stretch(sums, lo, hi - 1 + window).view(np.int64), lo, hi - lo))
                if found:
                    row, anchor, content, lo, n = map(np.concatenate, zip(*found))
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(0).take(pa.array(row)), pa.array(anchor), pa.array(content),
                         pa.array(lo.astype(np.int32)), pa.array(n.astype(np.int32))],
                        ["doc_id", "anchor", "content", "lo", "n"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, anchor bigint, content bigint, lo int, n int")


def shared_runs(runs: DataFrame) -> DataFrame:
    """Runs whose anchor occurs more than once, with what is known of their content.

    Adds ``copies`` (runs of this content), ``first`` (the earliest: doc_id, lo; null ids last) and
    ``mixed`` (the anchor has other content too). ``runs`` is a stored table. The counts are stored
    before they are joined: only then can Spark split the rows of a crowded anchor over several tasks.
    """
    anchors = stored(runs.groupBy("anchor").agg(
        F.count("*").alias("rows"), (F.min("content") != F.max("content")).alias("mixed")).where(
        "rows > 1").drop("rows"), "crowds")
    shared = stored(runs.join(anchors, "anchor"), "shared")
    place = F.struct("doc_id", "lo")
    contents = stored(shared.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.coalesce(
        F.min(F.when(F.col("doc_id").isNotNull(), place)), F.min(place)).alias("first")).where(
        "copies > 1"), "contents")
    return shared.join(contents, ["anchor", "content"], "left").withColumns({
        "copies": F.coalesce("copies", F.lit(1)),
        "first": F.coalesce("first", F.struct("doc_id", "lo"))})


def covered(size: int, starts: list[dict] | None, window: int) -> np.ndarray:
    """Which of ``size`` values lie in a window starting in one of the ranges (lo, n)."""
    change = np.zeros(size + 1, np.int32)
    if starts:
        lo = np.fromiter((s["lo"] for s in starts), np.int64)
        n = np.fromiter((s["n"] for s in starts), np.int64)
        np.add.at(change, lo, 1)
        np.add.at(change, lo + n - 1 + window, -1)
    return np.cumsum(change[:-1]) > 0


def ranges(rows: DataFrame, name: str) -> DataFrame:
    """The ranges (lo, n) of each document as one array, as many as its own text has at most."""
    return rows.groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_list(F.struct("lo", "n")).alias(name))


def with_ranges(docs: DataFrame, found: DataFrame, how: str = "left") -> DataFrame:
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id")), how).drop("_id")
