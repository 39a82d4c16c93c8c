"""Ranked search for words, by signatures that rule most documents out.

The index holds a signature of every document: a Bloom filter of its terms, of those it holds
twice, three times and so on. Signatures of equal width lie in blocks, cut into slices: one slice
has a bit of many documents, so a few slices together show at once which of them may hold a term.
Filters never miss a term, so the weights of the terms that may be there, each as often as may be,
bound a document's score from above.

A search first scores the documents with the highest bounds exactly. That gives every query a score
to beat, and all documents whose bound reaches it are scored exactly too: none is left out unseen.

Terms are runs of digits, ASCII letters (in lower case) and all characters beyond ASCII. Null and
blank texts hold no term and are never found; rows given twice, or without an id, are ranked like
any other. Terms are told apart by 64-bit hashes when they are counted, by their text when scored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from noteflow.llm import windows
from noteflow.operators.joins import broadcast_if_small
from noteflow.session import stored
from noteflow.sources.tables import table_path

TOP = 50
#: Signatures have a filter for terms that occur at least so often in a document.
TIMES = (1, 2, 3, 4, 6, 10, 20)
BITS_PER_ENTRY = 12
PROBES = 4
#: Bounds are worked out for about this many pairs of a query's term and a document at once.
PAIRS_AT_ONCE = 1 << 23

#: Digits, letters (A-Z to a-z) and bytes beyond ASCII stay; all else separates terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))

INDEX = ("doc_ids array<bigint>, lengths array<bigint>, width int, slices binary, "
         "terms array<bigint>, holders array<bigint>")


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def term_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every term of the texts, and the text it is in."""
    data = np.frombuffer(b" ".join(texts).translate(TERM_BYTES), np.uint8)
    starts, ends = windows.words(data, windows.blank_table())
    hashes = windows.stretch(windows.running_hash(windows.BYTE_VALUES[data]), starts, ends)
    first = np.cumsum([0, *[len(t) + 1 for t in texts[:-1]]])
    return hashes, np.searchsorted(first, starts, "right") - 1


def _slots(entries: np.ndarray, width: int) -> np.ndarray:
    """The PROBES bits of each entry in a signature of ``width`` bits, a power of two."""
    step = (entries >> np.uint64(32)) | np.uint64(1)
    return ((entries[:, None] + step[:, None] * np.arange(PROBES, dtype=np.uint64)) % np.uint64(width)).astype(np.int64)


def _entry(hashes: np.ndarray, level: int) -> np.ndarray:
    return windows.mix(hashes + np.full(1, level, np.uint64) * windows.BASE)


def _blocks(doc_ids: pa.Array, texts: list[bytes]) -> Iterator[list]:
    """The rows of the index for one group of documents."""
    hashes, places = term_hashes(texts)
    order = np.lexsort((hashes, places))
    hashes, places = hashes[order], places[order]
    new = np.flatnonzero(np.r_[True, (hashes[1:] != hashes[:-1]) | (places[1:] != places[:-1])][:len(hashes)])
    times = np.diff(np.r_[new, len(hashes)])
    lengths = np.bincount(places, minlength=len(texts))
    hashes, places = hashes[new], places[new]
    terms, holders = np.unique(hashes, return_counts=True)
    entries = [(_entry(hashes[times >= t], k), places[times >= t]) for k, t in enumerate(TIMES)]
    filled = sum(np.bincount(p, minlength=len(texts)) for _, p in entries)
    widths = 1 << np.ceil(np.log2(np.maximum(64, BITS_PER_ENTRY * filled))).astype(np.int64)
    for width in np.unique(widths[lengths > 0]):
        members = np.flatnonzero((widths == width) & (lengths > 0))
        column = np.full(len(texts), -1)
        column[members] = np.arange(len(members))
        bits = np.zeros((width, len(members)), bool)
        for entry, place in entries:
            here = column[place] >= 0
            bits[_slots(entry[here], width), column[place[here]][:, None]] = True
        yield [doc_ids.take(pa.array(members)).to_pylist(), lengths[members], int(width),
               np.packbits(bits, axis=1).tobytes(), terms.view(np.int64), holders]
        terms, holders = terms[:0], holders[:0]  # counted once a group


def build_index(docs: DataFrame) -> DataFrame:
    """The stored index of ``docs`` (doc_id, text): blocks of signatures, with how many documents
    hold each term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in windows.text_groups(batch):
                for block in _blocks(rows.column("doc_id"), texts):
                    yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(block, (
                        pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), pa.binary(),
                        pa.list_(pa.int64()), pa.list_(pa.int64())))], [f.split()[0] for f in INDEX.split(", ")])

    return stored(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, INDEX), "signatures")


class Queries:
    """A stated set of queries with the weights of their terms, small enough to send to every task."""

    def __init__(self, index: DataFrame, texts: list[str | None]):
        spark = index.sparkSession
        self.terms = [sorted(set(terms_of(t))) for t in texts]
        known = sorted({t for terms in self.terms for t in terms})
        hashes = term_hashes(known)[0].view(np.int64).tolist() if known else []
        self.documents, self.length = index.select(F.explode("lengths").alias("n")).agg(
            F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        wanted = spark.createDataFrame([(h,) for h in hashes], "term bigint")
        held = dict(index.select(F.explode(F.arrays_zip("terms", "holders")).alias("t")).select(
            F.col("t.terms").alias("term"), "t.holders").join(F.broadcast(wanted), "term").groupBy("term").agg(
            F.sum("holders")).collect())
        self.weight = {t: math.floor(1000 * math.log((2 * self.documents + 2) / (2 * held.get(h, 0) + 1)))
                       for t, h in zip(known, hashes)}
        self.hash = dict(zip(known, hashes))

    def norm(self, n):
        """What a document's length adds to the denominator of a term's score."""
        return 50 + 50 * n * self.documents // max(self.length, 1)

    def score(self, query: int, times: Counter, norm: int) -> int:
        return sum(self.weight[t] * (1_000_000_000 * times[t] // (1000 * times[t] + 20 * norm))
                   for t in self.terms[query] if times[t])

    def batches(self, size: int) -> Iterator[tuple[list[int], np.ndarray, np.ndarray, np.ndarray]]:
        """Queries with terms, in batches of about ``size`` terms: query numbers, and for all terms the
        place of their query in this list, their hash and their weight."""
        batch, n = [], 0
        for q, terms in enumerate(self.terms):
            if terms:
                batch.append(q)
                n += len(terms)
            if batch and (n >= size or q == len(self.terms) - 1):
                all_terms = [t for i in batch for t in self.terms[i]]
                yield (batch, np.repeat(np.arange(len(batch)), [len(self.terms[i]) for i in batch]),
                       np.array([self.hash[t] for t in all_terms], np.int64).view(np.uint64),
                       np.array([self.weight[t] for t in all_terms], np.int64))
                batch, n = [], 0


def _bounds(queries: Queries, lengths: np.ndarray, width: int, slices: bytes) -> Iterator[tuple[list[int], np.ndarray]]:
    """Query numbers and, for each of them and every document of a block, the most it can score."""
    bits = np.frombuffer(slices, np.uint8).reshape(width, -1)
    norm = queries.norm(lengths)
    most = [np.minimum(t - 1, lengths) for t in TIMES[1:]] + [lengths]
    gain = np.diff(np.array([0 * lengths, *[1_000_000_000 * t // (1000 * t + 20 * norm) for t in most]]), axis=0)
    for numbers, owners, hashes, weights in queries.batches(max(1, PAIRS_AT_ONCE // len(lengths))):
        total = np.zeros((len(numbers), len(lengths)), np.int64)
        held = np.full((len(hashes), bits.shape[1]), 255, np.uint8)
        for level in range(len(TIMES)):
            held &= np.bitwise_and.reduce(bits[_slots(_entry(hashes, level), width)], axis=1)
            some = held.any(axis=1)  # few terms occur in a block at all, and fewer several times
            held, owners, hashes, weights = held[some], owners[some], hashes[some], weights[some]
            if not len(held):
                break
            there = np.unpackbits(held, axis=1, count=len(lengths))
            first = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]])
            total[owners[first]] += np.add.reduceat(there * weights[:, None], first, axis=0) * gain[level]
        yield numbers, total


FOUND = "query int, doc_id bigint, bound bigint"


def _found(query, doc_id, bound) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(doc_id, pa.int64()),
                                       pa.array(bound, pa.int64())], ["query", "doc_id", "bound"])


def candidates(index: DataFrame, queries: Queries, beat: list[int] | None = None, top: int = TOP) -> DataFrame:
    """(query, doc_id, bound) of documents that may score above 0.

    With ``beat``, all whose bound reaches the query's score to beat; without it, the ``top``
    highest bounds of every task, which a task keeps while it reads its blocks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for block in batch.to_pylist():
                ids = np.array(block["doc_ids"], object)
                for numbers, bounds in _bounds(queries, np.array(block["lengths"], np.int64), block["width"], block["slices"]):
                    for q, row in zip(numbers, bounds):
                        if beat is not None:
                            hits = np.flatnonzero((row > 0) & (row >= beat[q]))
                            if len(hits):
                                yield _found([q] * len(hits), ids[hits], row[hits])
                            continue
                        old = best.get(q, (ids[:0], row[:0]))
                        if len(old[1]) == top and row.max() <= old[1][-1]:
                            continue
                        some = np.flatnonzero(row > 0)
                        joined, values = np.r_[old[0], ids[some]], np.r_[old[1], row[some]]
                        keep = np.argsort(-values, kind="stable")[:top]
                        best[q] = joined[keep], values[keep]
        for q, (ids, values) in best.items():
            yield _found([q] * len(ids), ids, values)

    return index.select("doc_ids", "lengths", "width", "slices").mapInArrow(run, FOUND)


def _best(rows: DataFrame, value: str, top: int) -> DataFrame:
    """The ``top`` rows of each query by ``value``, numbered in ``rank``."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc(value), "doc_id"))).where(
        F.col("rank") <= top)


def rescore(docs: DataFrame, chosen: DataFrame, queries: Queries) -> DataFrame:
    """(query, doc_id, score) of the chosen (query, doc_id), from the documents' texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text, numbers in zip(*[batch.column(c) for c in ("doc_id", "text", "queries")]):
                terms = terms_of(text.as_py())
                times, norm = Counter(terms), queries.norm(len(terms))
                rows += [(q, doc_id.as_py(), queries.score(q, times, norm)) for q in numbers.as_py()]
            yield _found(*zip(*rows)) if rows else _found([], [], [])

    wanted = stored(chosen.groupBy(F.struct("doc_id").alias("wanted")).agg(F.collect_set("query").alias("queries")), "chosen")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return texts.join(broadcast_if_small(wanted), F.struct("doc_id") == F.col("wanted")).select(
        "doc_id", "text", "queries").mapInArrow(run, FOUND).withColumnRenamed("bound", "score").where("score > 0")


def search(docs: DataFrame, items: DataFrame, top: int = TOP, index: DataFrame | None = None) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents with the highest score for every item.

    ``docs`` has ``doc_id, text``, ``items`` (a stated set of queries, sent to every task) has
    ``item_id, text``. An ``index`` from ``build_index`` over the same documents can be used again.
    """
    spark = docs.sparkSession
    index = build_index(docs) if index is None else index
    asked = items.select(F.col("item_id").cast("bigint"), "text").collect()
    queries = Queries(index, [r["text"] for r in asked])
    first = _best(candidates(index, queries, top=2 * top), "bound", 2 * top)
    known = _best(rescore(docs, first.select("query", "doc_id").distinct(), queries), "score", top)
    beat = [0] * len(asked)
    for r in known.where(F.col("rank") == top).select("query", "score").collect():
        beat[r["query"]] = r["score"]
    found = _best(rescore(docs, candidates(index, queries, beat).select("query", "doc_id").distinct(), queries), "score", top)
    names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(asked)], "query int, item_id bigint")
    return found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return search(*[spark.read.parquet(table_path(root, t)) for t in ("documents", "benchmark")])
