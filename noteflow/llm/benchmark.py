"""Benchmark decontamination: find test questions in documents, also with other values in them.

Texts become templates: numbers, names and units turn into typed placeholders. Every word with a
capital counts as a name, also at the start of a sentence, where names stand as often as other
words. Windows of template words are hashed, and documents meet benchmark items on equal hashes.
A window with many placeholders goes on until it has enough other words. A filter of fixed
size, made from the benchmark, drops nearly all windows of the documents before they are joined.
An item is found by half its windows, so any half of them and one more hold one that a match must
have: the rarest ones are joined first, and phrases that many texts share make no pairs.
The values behind the placeholders then have to be consistent: the same value of an item must
always stand for the same value in the document, otherwise the likeness is a coincidence of form
and only windows with the item's actual words count.
Items too short for a window, or made mostly of values, are looked up by their actual words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from noteflow.llm.windows import (BYTE_VALUES, blank_table, mix, running_hash, stretch, text_groups,
                                  words)
from noteflow.session import stored
from noteflow.sources.tables import table_path

#: A window has at least so many words, so many of them not placeholders, and at most LONGEST.
WINDOW = 8
OTHER_WORDS = 4
LONGEST = 32
#: Share of an item's windows that a document must have.
MIN_SHARE = 0.5
#: The filter has 2^FILTER_BITS bits (2 MB), whatever the size of the benchmark.
FILTER_BITS = 24

UNITS = ["mm", "cm", "m", "km", "mg", "g", "kg", "t", "ml", "l", "s", "min", "h", "days", "hours", "minutes",
         "seconds", "miles", "feet", "inches", "pounds", "dollars", "euros", "percent", "degrees"]
PUNCTUATION = [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]
BLANK = blank_table(*PUNCTUATION)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
DIGIT = (np.arange(256) >= 48) & (np.arange(256) < 58)
UPPER = np.array([chr(c).isupper() or chr(c).istitle() for c in range(1 << 16)])
NUMBER, NAME, UNIT, LITERAL = (mix(np.array([k], np.uint64))[0] for k in (1, 2, 3, 4))


def _word_hash(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return stretch(running_hash(BYTE_VALUES[LOWER[data]]), start, end)


def _capital(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether a capital begins at each place of UTF-8 ``data`` (followed by 4 zeros), and where the
    next character does."""
    first, second, third = (data[at + k].astype(np.int32) for k in range(3))
    two, three = (first & 31) << 6 | second & 63, (first & 15) << 12 | (second & 63) << 6 | third & 63
    size = 1 + (first >= 0xC0) + (first >= 0xE0) + (first >= 0xF0)
    return UPPER[np.choose(size - 1, [first, two, three, 0 * first])], at + size


UNIT_WORDS = np.sort(np.concatenate([_word_hash(np.frombuffer(u.encode(), np.uint8), np.array([0]),
                                                np.array([len(u)])) for u in UNITS]))


def template(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template words of a text as hashes, the hashes of its actual words, and which are placeholders."""
    data = np.frombuffer(text, np.uint8)
    start, end = words(data, BLANK)
    own = _word_hash(data, start, end)
    if not len(own):
        return own, own, np.zeros(0, bool)
    digits = np.concatenate(([0], np.cumsum(DIGIT[data])))
    number = digits[end] - digits[start] == end - start
    # A capital in a word that goes on in lower case.
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    name, rest = _capital(padded, start)
    name &= ~(_capital(padded, rest)[0] & (rest < end))
    unit = np.concatenate(([False], number[:-1])) & np.isin(own, UNIT_WORDS)
    form = own.copy()
    form[number], form[name], form[unit] = NUMBER, NAME, UNIT
    return form, own, number | name | unit


def _windows(text: bytes, sizes: list[int] | None) -> tuple[np.ndarray, ...]:
    """Places, ends, hashes and literal sizes of the windows that count, and the text's values.

    Literal windows hold actual words, as many as their size; template windows have size 0. A text
    gets literal windows of the given ``sizes``; with None, only if it has no template window.
    """
    form, own, slot = template(text)
    other = np.flatnonzero(~slot)
    at = np.arange(len(form))
    last = np.searchsorted(other, at) + OTHER_WORDS - 1  # the word that completes each window
    at, last = at[last < len(other)], last[last < len(other)]
    end = np.maximum(at + WINDOW, other[last] + 1 if len(last) else 0)
    fits = (end <= len(form)) & (end - at <= LONGEST)
    at, end = at[fits], end[fits]
    if sizes is None:
        sizes = [min(len(own), WINDOW)] if len(own) and not len(at) else []
    places, ends, marks = [at], [end], [stretch(running_hash(form), at, end)]
    literal = [np.zeros(len(at), np.int32)]
    for n in sizes:
        at = np.arange(max(0, len(own) - n + 1))
        places.append(at)
        ends.append(at + n)
        marks.append(mix(stretch(running_hash(own), at, at + n) ^ LITERAL))
        literal.append(np.full(len(at), n, np.int32))
    values = np.concatenate((np.where(slot, own, np.uint64(0)), np.zeros(LONGEST, np.uint64)))
    return np.concatenate(places), np.concatenate(ends), np.concatenate(marks), np.concatenate(literal), values


def template_windows(texts: DataFrame, bits: bytes | None = None, sizes: list[int] | None = None) -> DataFrame:
    """(id, at, window, literal, slots) for the windows of ``texts`` (id, text).

    ``slots`` holds the word at each placeholder, as a hash, and 0 elsewhere. With ``bits``, only
    windows whose hash is in that filter. ``literal`` and ``sizes``: see :func:`_windows`.
    """
    shared = texts.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = None if shared.value is None else np.frombuffer(shared.value, np.uint8)
        for batch in batches:
            for rows, group in text_groups(batch):
                row, place, marks, literal, slots = [], [], [], [], []
                for i, text in enumerate(group):
                    at, end, window, size, values = _windows(text, sizes)
                    if listed is not None:
                        bit = (window >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                        hit = listed[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 > 0
                        at, end, window, size = at[hit], end[hit], window[hit], size[hit]
                    if len(at):
                        row.append(np.full(len(at), i))
                        place.append(at)
                        marks.append(window)
                        literal.append(size)
                        inside = at[:, None] + np.arange(LONGEST)
                        slots.append(np.where((size[:, None] > 0) | (inside >= end[:, None]), np.uint64(0),
                                              values[inside]).ravel())
                if row:
                    n = sum(map(len, row))
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(0).take(pa.array(np.concatenate(row))),
                         pa.array(np.concatenate(place).astype(np.int32)),
                         pa.array(np.concatenate(marks).view(np.int64)), pa.array(np.concatenate(literal)),
                         pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * LONGEST,
                                                  np.concatenate(slots).astype(np.uint64).view(np.int64))],
                        ["id", "at", "window", "literal", "slots"])

    return texts.select(F.col("id").cast("bigint").alias("id"), "text").mapInArrow(
        run, "id bigint, at int, window bigint, literal int, slots array<bigint>")


def window_filter(windows: DataFrame) -> bytes:
    """Bit set of the leading bits of all window hashes, of fixed size."""
    bit = F.shiftrightunsigned("window", 64 - FILTER_BITS)
    parts = windows.groupBy(F.shiftright(bit, 6).cast("int").alias("part")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"),
                                 bit.bitwiseAND(F.lit(63)).cast("int"))).alias("bits"))
    out = np.zeros(1 << (FILTER_BITS - 6), "<i8")
    for p in parts.toLocalIterator():  # at most 2^18 rows
        out[p["part"]] = p["bits"]
    return out.tobytes()


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, share) for each benchmark item that a document holds.

    ``docs`` has (doc_id, text), ``items`` (item_id, text). ``share`` is the part of the item's
    windows found in the document, word for word or with consistent values. An item shorter than a window is found
    where all its words follow each other. Null texts and texts without words match nothing, nor do
    rows with a null id. Repeated rows count once.
    """
    tests = stored(template_windows(items.where("item_id is not null").select(
        F.col("item_id").alias("id"), "text")).dropDuplicates(["id", "at", "window"]), "templates")
    sizes = tests.groupBy(F.col("id").alias("item_id")).agg(F.countDistinct("window").alias("size"))
    literal = [r[0] for r in tests.where("literal > 0").select("literal").distinct().collect()]  # at most WINDOW
    found = stored(template_windows(docs.where("doc_id is not null").select(
        F.col("doc_id").alias("id"), "text"), window_filter(tests), literal), "hits")
    found = found.withColumnRenamed("id", "doc_id")
    # A match has one of these windows of an item: its rarest ones, one more than half of them.
    rarest = tests.select(F.col("id").alias("item_id"), "window").distinct().join(
        found.groupBy("window").agg(F.count("*").alias("n")), "window").withColumn(
        "rank", F.row_number().over(Window.partitionBy("item_id").orderBy("n", "window")))
    absent = sizes.join(rarest.groupBy("item_id").agg(F.count("*").alias("present")), "item_id")
    needed = F.floor(F.col("size") * (1 - MIN_SHARE)) + 1 - (F.col("size") - F.col("present"))
    keys = rarest.join(absent, "item_id").where(F.col("rank") <= needed).select("item_id", "window")
    likely = found.select("doc_id", "window").join(keys, "window").select("doc_id", "item_id").distinct()
    pairs = found.select("doc_id", "at", "window", "slots").join(likely, "doc_id").join(tests.select(
        F.col("id").alias("item_id"), F.col("at").alias("item_at"), "window",
        F.col("slots").alias("item_slots")), ["item_id", "window"])
    # One passage is one shift between the places in the document and in the item.
    values = F.filter(F.arrays_zip("item_slots", "slots"), lambda p: p["item_slots"] != 0)
    passages = pairs.groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set("window").alias("windows"),
        F.collect_set(F.when(F.col("item_slots") == F.col("slots"), F.col("window"))).alias("copied"),
        F.array_distinct(F.flatten(F.collect_set(values))).alias("values"))
    consistent = F.size("values") == F.size(F.array_distinct(F.transform("values", lambda p: p["item_slots"])))
    counted = F.when(consistent, F.col("windows")).otherwise(F.col("copied"))
    return passages.groupBy("doc_id", "item_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list(counted)))).alias("n")).join(sizes, "item_id").select(
        "doc_id", "item_id", (F.col("n") / F.col("size")).alias("share")).where(F.col("share") >= MIN_SHARE)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold which benchmark items, and how much of them."""
    return find_leaks(spark.read.parquet(table_path(root, "documents")),
                      spark.read.parquet(table_path(root, "benchmark")))
