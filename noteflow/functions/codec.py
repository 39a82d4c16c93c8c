"""Strict decoding of log records into note fields, and encoding of notes, as expressions.

Decoding never fails a job: each record either decodes or gets the first reason that
applies, in this order:

``null_value``  the value is null (a tombstone);
``bad_utf8``    the value is not valid UTF-8;
``bad_json``    the value is not exactly one strict JSON value (surrounding JSON white
                space allowed; single quotes, NaN, Infinity and trailing text fail; a
                repeated field name is allowed and the last one wins);
``bad_key``     the key is not null and not valid UTF-8;
``not_object``  the JSON value is not an object;
``bad_field``   title or content present but not a string (null included), category
                an array or object, tags present, not null and not an array of strings,
                or timestamp present, not null and not a string.

Spark's JSON parser accepts trailing text after a value, so the value is parsed as the
first element of an array ``[<value>, <marker>]``: a strict value gives exactly two
elements with the marker last. The marker is the value's own MD5 digest, which a value
cannot contain.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space, which may surround a value.
JSON_SPACE = " \t\n\r"

REASONS = ("null_value", "bad_utf8", "bad_json", "bad_key", "not_object", "bad_field")


def utf8_text(col: Column) -> Column:
    """Bytes decoded as UTF-8, or null when they are not valid UTF-8 (or null)."""
    return F.try_validate_utf8(col.cast("string"))


def parse_strict(text: Column) -> Column:
    """The wrapped parse ``[text, marker]`` as a variant, or null if it fails."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]')))


def strict_ok(wrapped: Column, text: Column) -> Column:
    """True when the wrapped parse of ``text`` held exactly one value followed by the marker."""
    ok = (wrapped.isNotNull()
          & (F.try_variant_get(wrapped, "$[1]", "string") == F.md5(text))
          & F.variant_get(wrapped, "$[2]", "variant").isNull())
    return F.coalesce(ok, F.lit(False))


def first_char_is_brace(text: Column) -> Column:
    """For valid JSON text: true when the value is an object."""
    return F.substring(F.ltrim(text, F.lit(JSON_SPACE)), 1, 1) == F.lit("{")


def field(obj: Column, name: str) -> Column:
    """The variant of field ``name`` of an object; SQL null when absent."""
    return F.variant_get(obj, f"$.{name}", "variant")


def kind(v: Column) -> Column:
    """The JSON type of a variant, e.g. STRING, VOID (JSON null), BIGINT, ARRAY<...>."""
    return F.schema_of_variant(v)


# The parts of valid JSON that tell where a number belongs: the name before it, whole strings, and
# the brackets around it. Quantifiers are possessive, so that long strings need no stack.
NUMBER_PARTS = (r'''"%s"[ \t\n\r]*+:[ \t\n\r]*+(?=[-0-9])|[-0-9][-+.eE0-9]*+'''
                r'''|"[^"\\]*+(?:\\.[^"\\]*+)*+"|[{}\[\]]''')


def number_as_written(text: Column, name: str) -> Column:
    """The number in field ``name`` of a JSON object, digit for digit as in its text.

    ``text`` is a valid JSON object and ``name`` a plain word. Of repeated fields the last counts;
    fields of nested objects do not. Null if the field holds no number.
    """
    parts = F.regexp_extract_all(text, F.lit(NUMBER_PARTS % name), F.lit(0))
    start = F.struct(F.lit(0).alias("depth"), F.lit(False).alias("named"), F.lit(None).cast("string").alias("value"))

    def read(state: Column, part: Column) -> Column:
        first = F.substring(part, 1, 1)
        depth = state["depth"] + F.when(first.isin("{", "["), 1).when(first.isin("}", "]"), -1).otherwise(0)
        own = (depth == 1) & (first == '"') & ~part.endswith('"')
        return F.struct(depth.alias("depth"), own.alias("named"),
                        F.when(state["named"], part).otherwise(state["value"]).alias("value"))

    return F.aggregate(parts, start, read, lambda state: state["value"])


def encode_note_value(note_cols: dict[str, Column]) -> Column:
    """UTF-8 JSON of an object with the note fields in order, nulls written as null."""
    obj = F.struct(*[c.alias(n) for n, c in note_cols.items()])
    return F.encode(F.to_json(obj, {"ignoreNullFields": "false"}), "UTF-8")


def compact_json_size(note_cols: dict[str, Column]) -> Column:
    """Byte length of the note written as compact JSON with raw UTF-8."""
    obj = F.struct(*[c.alias(n) for n, c in note_cols.items()])
    return F.octet_length(F.to_json(obj, {"ignoreNullFields": "false"}))
