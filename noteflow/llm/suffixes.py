"""Suffix-array dedup: remove every byte that lies in a long string occurring elsewhere too.

Anchors (see :mod:`noteflow.llm.repeats`) settle all stretches whose surroundings are equal too,
and leave the ends of repeats open. The open stretches go to shards, equal anchors to the same
one, and each shard sorts its suffixes: by their first 8 bytes, then by doubling, refining only
groups that are still tied. Suffixes that stay tied over the whole length start equal strings.

An anchor with very many open stretches is spread over several shards. Those also pass on the
windows that they found only once, and merging looks each up among the sorted windows of all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noteflow.llm.repeats import covered, find_runs, ranges, shared_runs, with_ranges
from noteflow.llm.windows import BYTE_VALUES, running_hash, stretch, text_groups
from noteflow.session import stored
from noteflow.sources.tables import table_path

WINDOW = 200
ANCHOR_BYTES = 50
#: Open stretches of one anchor that may share a shard; a stretch has at most 350 bytes.
MAX_TOGETHER = 2000
#: Windows of several shards that are merged together, on average.
MERGED_TOGETHER = 200_000
#: Bytes whose suffixes are sorted together.
SHARD_BYTES = 1 << 21


def byte_values(text: bytes) -> np.ndarray:
    return BYTE_VALUES[np.frombuffer(text, np.uint8)]


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of the suffix at each place by its first ``length`` bytes (8 at least); equal for equal ones.

    The last ``length`` places are ranked as if zeros followed.
    """
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    keys = np.zeros(len(data), np.uint64)
    for i in range(8):
        keys = (keys << np.uint64(8)) | padded[i:i + len(data)]
    order = np.argsort(keys, kind="stable")
    rank, tied = _rank(order, keys[order], np.zeros(len(data), np.int64), None)
    sorted_bytes = 8
    while sorted_bytes < length and len(tied):
        step = min(sorted_bytes, length - sorted_bytes)
        # Only suffixes in tied groups are sorted again, by the rank of what follows.
        after = tied + step
        follow = np.where(after < len(data), rank[np.minimum(after, len(data) - 1)] + 1, 0)
        pair = (rank[tied].astype(np.uint64) << np.uint64(32)) | follow.astype(np.uint64)
        order = np.argsort(pair, kind="stable")
        rank, tied = _rank(tied[order], pair[order], rank, rank[tied[order]])
        sorted_bytes += step
    return rank


def _rank(places: np.ndarray, keys: np.ndarray, rank: np.ndarray,
          group: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Give sorted places their new ranks; also return the places that are still tied."""
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    firsts = np.flatnonzero(new)
    which = np.cumsum(new) - 1
    at = firsts[which]
    if group is not None:
        # A group keeps its rank; its parts follow at their distance from the group's start.
        start = np.ones(len(group), bool)
        start[1:] = group[1:] != group[:-1]
        at = group + at - np.flatnonzero(start)[np.cumsum(start) - 1]
    rank = rank.copy()
    rank[places] = at
    sizes = np.diff(np.append(firsts, len(keys)))
    return rank, places[sizes[which] > 1]


def _open_stretches(docs: DataFrame) -> DataFrame:
    """(doc_id, lo, n, anchor, bytes) of every open run."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_groups(batch):
                found = [(i, r["lo"], r["n"], r["anchor"], text[r["lo"]:r["lo"] + r["n"] - 1 + WINDOW])
                         for i, (text, runs) in enumerate(zip(texts, rows.column(2))) for r in runs.as_py()]
                row, lo, n, anchor, data = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(row)), pa.array(lo, pa.int32()), pa.array(n, pa.int32()),
                     pa.array(anchor, pa.int64()), pa.array(data, pa.binary())],
                    ["doc_id", "lo", "n", "anchor", "data"])

    return docs.select("doc_id", "text", "open").mapInArrow(
        run, "doc_id bigint, lo int, n int, anchor bigint, data binary")


def _search(frame: pd.DataFrame) -> pd.DataFrame:
    """Starts of strings that occur twice among the stretches, and single ones of split anchors."""
    sizes = frame["data"].str.len().to_numpy()
    begin = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(frame["data"]), np.uint8)
    rank = suffix_ranks(data, WINDOW)
    n = frame["n"].to_numpy()
    row = np.repeat(np.arange(len(frame)), n)
    offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    place = begin[row] + offset
    # Suffixes of the last bytes of a stretch run into the next one; only real starts count.
    _, which, times = np.unique(rank[place], return_inverse=True, return_counts=True)
    twice = times[which] > 1
    passed = twice | frame["split"].to_numpy()[row]
    row, offset, place, twice = row[passed], offset[passed], place[passed], twice[passed]
    marks = stretch(running_hash(BYTE_VALUES[data]), place, place + WINDOW).view(np.int64)
    # One of several equal windows stands for all when shards are merged.
    _, one = np.unique(marks, return_index=True)
    alone = np.zeros(len(marks), bool)
    alone[one] = True
    alone &= frame["split"].to_numpy()[row]
    keep = twice | alone
    return pd.DataFrame({"doc_id": frame["doc_id"].to_numpy()[row], "lo": frame["lo"].to_numpy()[row] + offset,
                         "twice": twice, "merge": alone, "window": marks})[keep]


def _search_shards(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Search the stretches of a partition, sorted by shard, a few shards at a time."""
    held, size, last = [], 0, None
    for frame in frames:
        for shard, part in frame.groupby("shard", sort=False):
            if held and shard != last and size >= SHARD_BYTES:
                yield _search(pd.concat(held, ignore_index=True))
                held, size = [], 0
            held.append(part)
            size += int(part["data"].str.len().sum())
            last = shard
    if held:
        yield _search(pd.concat(held, ignore_index=True))


def _merge(part: pd.DataFrame) -> pd.DataFrame:
    """Windows that several shards have, by binary search in the sorted windows of all."""
    marks = part["window"].to_numpy()
    ordered = np.sort(marks)
    times = np.searchsorted(ordered, marks, "right") - np.searchsorted(ordered, marks, "left")
    return part.loc[times > 1, ["doc_id", "lo"]]


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Ranges (doc_id, lo, n) of starts of strings of ``WINDOW`` bytes that start elsewhere too."""
    runs = stored(shared_runs(stored(find_runs(docs, byte_values, ANCHOR_BYTES, WINDOW), "runs")), "anchors")
    known = F.col("copies") > 1
    first = (F.col("first.lo") == F.col("lo")) & F.col("first.doc_id").eqNullSafe(F.col("doc_id"))
    # Of equal stretches one is enough for others to be compared with.
    open_runs = runs.where(F.col("mixed") & (~known | first))
    per_doc = open_runs.groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_list(F.struct("lo", "n", "anchor")).alias("open"))
    stretches = stored(_open_stretches(with_ranges(docs, per_doc, "inner")), "stretches")
    crowded = stored(stretches.groupBy("anchor").count().where(F.col("count") > MAX_TOGETHER), "crowded")
    dealt = stretches.join(crowded, "anchor", "left").select(
        "doc_id", "lo", "n", "data", F.col("count").isNotNull().alias("split"),
        F.xxhash64("anchor", F.when(F.col("count").isNotNull(), F.pmod(
            F.xxhash64("doc_id", "lo"), F.ceil(F.col("count") / MAX_TOGETHER)))).alias("shard"))
    found = stored(dealt.repartition("shard").sortWithinPartitions("shard").mapInPandas(
        _search_shards, "doc_id bigint, lo int, twice boolean, merge boolean, window bigint"), "found")
    parts = found.where("merge").count() // MERGED_TOGETHER + 1
    merged = found.where("merge").groupBy(F.pmod("window", F.lit(parts)).alias("part")).applyInPandas(
        _merge, "doc_id bigint, lo int")
    one = F.lit(1).alias("n")
    return runs.where(known).select("doc_id", "lo", "n").unionAll(
        found.where("twice").select("doc_id", "lo", one)).unionAll(merged.select("doc_id", "lo", one))


def drop_repeated_bytes(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) without bytes in strings of ``WINDOW`` bytes that occur elsewhere too.

    Texts are UTF-8 bytes, null counts as empty. Returns doc_id, n_bytes, n_removed, n_spans
    (maximal removed runs) and ``data``, the remaining bytes. Strings are judged on the input;
    overlapping occurrences within one text count. A row given twice is text that occurs twice.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_groups(batch):
                gone = [covered(len(t), r.as_py(), WINDOW) for t, r in zip(texts, rows.column(2))]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([len(t) for t in texts], pa.int64()),
                     pa.array([int(g.sum()) for g in gone], pa.int64()),
                     pa.array([int((np.diff(g.astype(np.int8), prepend=0) == 1).sum()) for g in gone], pa.int64()),
                     pa.array([np.frombuffer(t, np.uint8)[~g].tobytes() for t, g in zip(texts, gone)],
                              pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "data"])

    return with_ranges(docs, ranges(repeated_ranges(docs), "found")).select("doc_id", "text", "found").mapInArrow(
        run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, data binary")


def byte_digests(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of each document, how many were removed in how many runs, and a digest of the rest."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return drop_repeated_bytes(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("data", 256).alias("kept_sha256"))
