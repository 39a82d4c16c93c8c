"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space that separates words: space, tab, line feed, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null, empty and blank texts."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, BLANK_RUN))


def total(values: Column, kind: str = "bigint") -> Column:
    """Sum of an array; 0 for an empty one."""
    return F.aggregate(values, F.lit(0).cast(kind), lambda a, x: a + x)


def running_total(values: Column) -> Column:
    """Sums of the first 1, 2, ... elements, in as many steps as the length has binary digits."""
    steps = F.sequence(F.lit(0), F.length(F.bin(F.size(values))))
    return F.aggregate(steps, values, lambda sums, k: F.transform(
        sums, lambda x, i: x + F.coalesce(
            F.get(sums, i - F.call_function("shiftleft", F.lit(1), k)), F.lit(0))))


SPAN = "struct<start:int,end:int,match:string>"


def spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` as structs (start, end, match).

    Offsets count code points, the end is exclusive. The pieces between the matches come
    from splitting by the same pattern, so their lengths give every match its place. The
    pattern must not match an empty string.
    """
    def place(found: Column) -> Column:
        sizes = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), found,
                           lambda gap, match: F.length(gap) + F.length(match))
        return F.zip_with(running_total(sizes), found, lambda end, match: F.struct(
            (end - F.length(match)).alias("start"), end.alias("end"), match.alias("match")))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, place(found)).otherwise(F.array().cast(f"array<{SPAN}>")))


def named(found: Column, order: int, kind: str) -> Column:
    """Spans as sortable structs (start, order, kind, end)."""
    return F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def listing(found: Column) -> Column:
    """Named spans as ``kind:start:end``, by start and then kind, joined by commas."""
    return F.array_join(F.transform(F.sort_array(found), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
