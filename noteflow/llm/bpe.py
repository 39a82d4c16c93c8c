"""Byte-level BPE: texts to token ids and back.

Texts are cut into pieces without a regular expression. Every code point becomes a symbol (its
class, and what follows it where that matters), a small automaton reads the symbols, and a
step that ends a piece marks a boundary. The automaton runs over all code points of a batch at
once: transition functions compose associatively, so blocks of the text are folded side by
side into one function each, the functions are chained, and a second sweep replays every block
from its true starting state. Pieces are told apart by 64-bit hashes; each distinct one is merged
by rank, with a cache of pieces seen, and all others take its ids.
"""

from __future__ import annotations

import base64
import functools
import os
import sys
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noteflow.llm import windows
from noteflow.sources.tables import table_path

#: Texts are handled together up to about this many characters.
BATCH_CHARS = 1 << 20
#: Memory for the ids of pieces that one worker remembers, in bytes.
CACHE_BYTES = 128 << 20
#: What an entry takes besides its ids.
ENTRY_BYTES = 150

# Symbols. A blank is "last" if a non-blank follows; an apostrophe is "short" or "long" if the
# contraction it begins has one letter ('s 't 'm 'd) or two ('re 've 'll).
LETTER, NUMBER, OTHER, SPACE_LAST, BLANK_LAST, BLANK, SHORT, LONG, EDGE = range(9)
# States: what the piece being read consists of. PREFIX is a space that joins the next piece;
# ONE and TWO are letters of a contraction still to come.
START, LETTERS, NUMBERS, OTHERS, BLANKS, PREFIX, ONE, TWO = range(8)


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """Next state and "a piece starts here" by symbol and state."""
    step = np.zeros((9, 8), np.uint8)
    starts = np.ones((9, 8), bool)
    for symbol, state in ((LETTER, LETTERS), (NUMBER, NUMBERS), (OTHER, OTHERS)):
        step[symbol] = state
        starts[symbol, [state, PREFIX]] = False
    for symbol, state in ((SHORT, ONE), (LONG, TWO)):
        step[symbol] = state
        # Within a run of other characters, or after a space, it is an ordinary one.
        step[symbol, [OTHERS, PREFIX]] = OTHERS
        starts[symbol, [OTHERS, PREFIX]] = False
    step[SPACE_LAST], step[BLANK_LAST], step[BLANK], step[EDGE] = PREFIX, START, BLANKS, START
    starts[BLANK, BLANKS] = False
    step[LETTER, TWO], step[LETTER, ONE] = ONE, START
    starts[LETTER, [ONE, TWO]] = False
    return step, starts


STEP, STARTS = _automaton()


@functools.cache
def _classes() -> np.ndarray:
    """Class of every code point: letter, number, blank or other."""
    kinds = np.full(sys.maxunicode + 2, OTHER, np.uint8)
    for c in range(sys.maxunicode + 1):
        first = unicodedata.category(chr(c))[0]
        if first in "LN":
            kinds[c] = LETTER if first == "L" else NUMBER
    kinds[[*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
           0x205F, 0x3000]] = BLANK
    kinds[-1] = EDGE
    return kinds


def symbols(points: np.ndarray) -> np.ndarray:
    """Symbols of code points; ``sys.maxunicode + 1`` separates texts."""
    kinds = _classes()[points]
    after = np.append(kinds[1:], EDGE)
    last = (kinds == BLANK) & (after != BLANK) & (after != EDGE)
    out = kinds.copy()
    out[last] = BLANK_LAST
    out[last & (points == 32)] = SPACE_LAST
    marks = np.flatnonzero(points == 39)
    if len(marks):
        one = points[np.minimum(marks + 1, len(points) - 1)]
        two = points[np.minimum(marks + 2, len(points) - 1)]
        out[marks[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        pairs = [(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")]
        out[marks[np.logical_or.reduce(pairs)]] = LONG
    return out


def piece_starts(syms: np.ndarray) -> np.ndarray:
    """Positions at which a piece starts, by folding the automaton over blocks side by side."""
    n = len(syms)
    width = max(1, int(n ** 0.5) // 4)
    rows = -(-n // width)
    grid = np.full(rows * width, EDGE, np.uint8)
    grid[:n] = syms
    columns = np.ascontiguousarray(grid.reshape(rows, width).T)
    flat = STEP.ravel()
    # Fold each block into one function: its end state for every state it may begin in.
    ends = np.tile(np.arange(8, dtype=np.uint8), (rows, 1))
    for symbol in columns:
        ends = flat[(symbol[:, None] << 3) | ends]
    state, begins = START, np.empty(rows, np.uint8)
    for i, end in enumerate(ends.tolist()):
        begins[i] = state
        state = end[state]
    marks = np.empty((width, rows), bool)
    now, flags = begins, STARTS.ravel()
    for j, symbol in enumerate(columns):
        at = (symbol << 3) | now
        marks[j] = flags[at]
        now = flat[at]
    return np.flatnonzero(marks.T.ravel()[:n])


class Encoder:
    """Encodes and decodes with the ranks of a tiktoken file's content."""

    def __init__(self, ranks: bytes) -> None:
        rows = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {base64.b64decode(a): int(b) for a, b in rows}
        # The bytes of all tokens in one array, and where each token's begin.
        tokens = {i: t for t, i in self.ranks.items()}
        known = [tokens.get(i, b"") for i in range(max(tokens, default=-1) + 1)]
        self.bytes = np.frombuffer(b"".join(known), np.uint8)
        self.sizes = np.array([len(t) for t in known], np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.cache: dict[int, bytes] = {}
        self.cached = 0

    def merge(self, piece: bytes) -> list[bytes]:
        """Merge neighbouring parts, lowest rank and leftmost first, until none can be merged."""
        if piece in self.ranks:
            return [piece]
        if len(piece) > 200:
            return self._merge_long(piece)
        rank = self.ranks.get
        parts = [piece[i:i + 1] for i in range(len(piece))]
        pairs = [rank(piece[i:i + 2], 1 << 30) for i in range(len(piece) - 1)]
        while pairs and (low := min(pairs)) < 1 << 30:
            i = pairs.index(low)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], 1 << 30)
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], 1 << 30)
        return parts

    def _merge_long(self, piece: bytes) -> list[bytes]:
        """The same for long pieces, with a heap over linked parts instead of a scan."""
        n = len(piece)
        end, before = [*range(1, n + 1), n], [*range(-1, n)]
        rank = self.ranks.get

        def pair(i: int) -> tuple[int, int, int] | None:
            if i < 0 or end[i] >= n:
                return None
            stop = end[end[i]]
            r = rank(piece[i:stop])
            return None if r is None else (r, i, stop)

        heap = [p for i in range(n - 1) if (p := pair(i))]
        heapify(heap)
        gone = bytearray(n + 1)
        while heap:
            _, i, stop = heappop(heap)
            if gone[i] or end[i] >= n or end[end[i]] != stop:
                continue
            gone[end[i]] = 1
            end[i] = stop
            before[stop] = i
            for p in (pair(before[i]) if i else None, pair(i)):
                if p:
                    heappush(heap, p)
        parts, i = [], 0
        while i < n:
            parts.append(piece[i:end[i]])
            i = end[i]
        return parts

    def piece(self, key: int, text: str) -> bytes:
        """Ids of a piece, as the bytes of 32-bit numbers."""
        ids = np.array([self.ranks[p] for p in self.merge(text.encode("utf-8"))], np.int32).tobytes()
        if self.cached > CACHE_BYTES:
            self.cache.clear()
            self.cached = 0
        self.cache[key] = ids
        self.cached += len(ids) + ENTRY_BYTES
        return ids

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and how many each text has."""
        whole = "\x00".join(texts)
        points = np.frombuffer(whole.encode("utf-32-le"), "<u4").astype(np.int32)
        edges = np.cumsum([len(t) + 1 for t in texts]) - 1
        points[edges[:-1]] = sys.maxunicode + 1
        if not len(points):
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        starts = piece_starts(symbols(points))
        ends = np.append(starts[1:], len(points))
        inside = points[starts] <= sys.maxunicode
        starts, ends = starts[inside], ends[inside]
        sums = windows.running_hash(windows.mix((points + 1).astype(np.uint64) * windows.BASE))
        keys, where, which = np.unique(windows.stretch(sums, starts, ends), return_index=True, return_inverse=True)
        keys = keys.tolist()
        found = list(map(self.cache.get, keys))
        for i in [i for i, f in enumerate(found) if f is None]:
            found[i] = self.piece(keys[i], whole[starts[where[i]]:ends[where[i]]])
        sizes = np.array([len(f) >> 2 for f in found], np.int64)
        ids = _gather(np.frombuffer(b"".join(found), np.int32), (np.cumsum(sizes) - sizes)[which], sizes[which])
        counts = np.bincount(np.searchsorted(edges, starts, "right"), sizes[which], len(texts))
        return ids, counts.astype(np.int64)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that ids stand for."""
        return _gather(self.bytes, self.begins[ids], self.sizes[ids])


def _gather(values: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` from each begin on, one after the other."""
    shift = begins - (np.cumsum(sizes) - sizes)
    return values[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))]


def _cuts(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes)))


def _decoded(encoder: Encoder, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The decoded bytes of every text, from the ids of all and how many each has."""
    cuts = _cuts(encoder.sizes[ids])[_cuts(counts)]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(counts), [
        None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(encoder.decode(ids))]).cast(pa.binary())


@functools.lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> Encoder:
    return Encoder(ranks)


def _groups(texts: pa.Array) -> Iterator[list[str]]:
    """Consecutive texts, together up to about BATCH_CHARS characters; null as empty."""
    group, size = [], 0
    for t in texts:
        group.append(t.as_py() or "")
        size += len(group[-1])
        if size >= BATCH_CHARS or len(group) >= 2000:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode(docs: DataFrame, ranks: bytes, decoded: bool = False) -> DataFrame:
    """Add ``token_ids`` (array<int>) and ``token_ends`` (array<bigint>, byte offsets) to ``docs``.

    Needs column ``text``; null counts as empty and gives empty arrays. With ``decoded`` the ids are
    decoded again in the same pass, into a column of this name. Columns named like the added ones
    are replaced. ``ranks`` is the content of a tiktoken file; it is broadcast, its size is that of
    the vocabulary.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    added = ["token_ids", "token_ends", *["decoded"] * decoded]
    docs = docs.drop(*added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for b in batches:
            at = 0
            for texts in _groups(b.column("text")):
                ids, counts = encoder.encode(texts)
                cuts, ends = _cuts(counts), np.cumsum(encoder.sizes[ids])
                ends -= np.repeat(np.concatenate(([0], ends))[cuts[:-1]], counts)
                rows = b.slice(at, len(texts))
                at += len(texts)
                new = [pa.ListArray.from_arrays(cuts.astype(np.int32), v) for v in (ids, ends)]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, *new, *[_decoded(encoder, ids, counts)] * decoded], [*b.schema.names, *added])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{kinds}, token_ids array<int>, token_ends array<bigint>"
                           + ", decoded binary" * decoded)


def decode(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded`` (binary), the bytes that ``token_ids`` stand for; null ids give no bytes."""
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)
    tokens = tokens.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for b in batches:
            column = b.column("token_ids")
            counts = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            ids = column.flatten().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([*b.columns, _decoded(encoder, ids, counts)], [*b.schema.names, "decoded"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(run, f"{kinds}, decoded binary")


def default_ranks() -> bytes:
    """The rank file of the standard vocabulary, from the folder TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the bytes they decode to, per document."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return encode(docs, default_ranks(), decoded=True).select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
