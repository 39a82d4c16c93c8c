"""Hashes of words and windows for whole batches of texts at once, with numpy.

Hashes are polynomials modulo 2^64 over random values, kept as running sums, so the hash of any
stretch costs one subtraction.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are handled together up to about this many bytes.
BATCH_BYTES = 1 << 22
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BLANK_BYTES = (9, 10, 11, 12, 13, 32)


@functools.lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """Powers of ``base`` from 0 up to at least ``n - 1``."""
    return _powers(int(base), 1 << max(16, int(n).bit_length()))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)


def running_hash(values: np.ndarray) -> np.ndarray:
    """Running sums with which :func:`stretch` hashes any stretch of ``values``."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values))[:len(values)], out=out[1:])
    return out


def stretch(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of values[start:end], independent of where they are."""
    return mix((sums[end] - sums[start]) * powers(INVERSE, len(sums))[start]
               + (end - start).astype(np.uint64))


def words(data: np.ndarray, blank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes that are not blank."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~blank[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def blank_table(*more: int) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[*BLANK_BYTES, *more]] = True
    return table


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest of each ``width`` values in a row, the last of equal ones.

    Running minima from both ends of blocks of ``width`` cover any window with two values.
    """
    n = len(values) - width + 1
    blocks = -(-len(values) // width)
    # The place in the low bits makes values distinct and prefers later ones.
    place = np.uint64((1 << 32) - 1)
    keys = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    keys[:len(values)] = (values & ~place) | (place - np.arange(len(values), dtype=np.uint64))
    grid = keys.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    best = np.minimum(behind[:n], ahead[width - 1:width - 1 + n])
    return (place - (best & place)).astype(np.int64)


def text_groups(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Consecutive rows of a batch with their texts as UTF-8 (null: empty), in bounded groups."""
    first, size, group = 0, 0, []
    column = batch.column(batch.schema.get_field_index("text")).cast(pa.binary())
    for i, text in enumerate(column):
        group.append(text.as_py() or b"")
        size += len(group[-1])
        if size >= BATCH_BYTES or i == len(column) - 1:
            yield batch.slice(first, len(group)), group
            first, size, group = i + 1, 0, []
