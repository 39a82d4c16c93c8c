"""Log record codec: decode records into notes (or a reason), apply the consumer's
defaults, encode notes as records, and size-check records before publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noteflow.functions import codec as c

POSITION = ("topic", "partition", "offset")
DECODED_FIELDS = ("key_text", "title", "content", "category", "category_state", "tags",
                  "timestamp", "google_task_id")

# Largest record (key plus value, in bytes) a producer may send.
MAX_RECORD_BYTES = 1_000_000


def decode_records(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode every record into note fields, or give the reason it cannot be decoded.

    Returns ``topic, partition, offset, [keep...], reason`` and the decoded fields;
    fields are null when ``reason`` is set. A kept record column whose name is also a
    note field (``timestamp``) is renamed ``record_<name>``. See
    ``noteflow.functions.codec`` for the reasons. The job never fails on a bad record.
    """
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    kept = [f"record_{k}" if k in DECODED_FIELDS else k for k in keep]
    s1 = records.select(
        *POSITION, *[F.col(k).alias(n) for k, n in zip(keep, kept)],
        F.col("value").isNull().alias("_null"),
        c.utf8_text(F.col("value")).alias("_text"),
        F.col("key").isNull().alias("_no_key"),
        c.utf8_text(F.col("key")).alias("key_text"),
    )
    # The parse sits behind a one-row generator: filters on the decoded columns cannot
    # be pushed below a generator, so the JSON text is parsed once per record.
    s2 = s1.select(
        "*",
        F.explode(F.array(c.parse_strict(F.col("_text")))).alias("_w"),
    ).select(
        *POSITION, *kept, "_null", "_text", "_no_key", "key_text",
        c.strict_ok(F.col("_w"), F.col("_text")).alias("_json_ok"),
        F.variant_get(F.col("_w"), "$[0]", "variant").alias("_v"),
    )
    fields = {n: c.field(F.col("_v"), n) for n in
              ("title", "content", "category", "tags", "timestamp", "google_task_id")}
    s3 = s2.select(
        *POSITION, *kept, "_null", "_text", "_no_key", "key_text", "_json_ok",
        c.first_char_is_brace(F.col("_text")).alias("_object"),
        *[v.alias(f"_f_{n}") for n, v in fields.items()],
    )
    s4 = s3.select("*", *[c.kind(F.col(f"_f_{n}")).alias(f"_k_{n}") for n in
                          ("title", "content", "category", "tags", "timestamp")],
                   F.try_variant_get(F.col("_f_tags"), "$", "array<string>").alias("_tags"))

    def present(n):
        return F.col(f"_f_{n}").isNotNull()

    def kind_is(n, k):
        return F.col(f"_k_{n}") == F.lit(k)

    def kind_starts(n, prefix):
        return F.col(f"_k_{n}").startswith(prefix)

    tags_ok = F.coalesce(
        (F.size(F.col("_tags")) == 0)
        | (kind_is("tags", "ARRAY<STRING>") & F.forall(F.col("_tags"), lambda t: t.isNotNull())),
        F.lit(False))
    bad_field = (
        (present("title") & ~kind_is("title", "STRING"))
        | (present("content") & ~kind_is("content", "STRING"))
        | (present("category") & (kind_starts("category", "ARRAY")
                                  | kind_starts("category", "OBJECT")))
        | (present("tags") & ~kind_is("tags", "VOID") & ~(kind_starts("tags", "ARRAY") & tags_ok))
        | (present("timestamp") & ~kind_is("timestamp", "VOID") & ~kind_is("timestamp", "STRING"))
    )
    reason = (F.when(F.col("_null"), F.lit("null_value"))
              .when(F.col("_text").isNull(), F.lit("bad_utf8"))
              .when(~F.col("_json_ok"), F.lit("bad_json"))
              .when(~F.col("_no_key") & F.col("key_text").isNull(), F.lit("bad_key"))
              .when(~F.col("_object"), F.lit("not_object"))
              .when(bad_field, F.lit("bad_field")))
    s5 = s4.withColumn("reason", reason)
    ok = F.col("reason").isNull()

    def keep_ok(col):
        return F.when(ok, col)

    category_state = (F.when(~present("category"), F.lit("absent"))
                      .when(kind_is("category", "VOID"), F.lit("null"))
                      .otherwise(F.lit("value")))
    # The variant holds numbers by value: 1.50 would become 1.5.
    written = F.when(~kind_is("category", "BOOLEAN"), c.number_as_written(F.col("_text"), "category"))
    category = (F.when(kind_is("category", "STRING"),
                       F.try_variant_get(F.col("_f_category"), "$", "string"))
                .when(present("category") & ~kind_is("category", "VOID"),
                      F.coalesce(written, F.to_json(F.col("_f_category")))))
    out = s5.select(
        *POSITION, *kept, "reason", "key_text",
        keep_ok(F.try_variant_get(F.col("_f_title"), "$", "string")).alias("title"),
        keep_ok(F.try_variant_get(F.col("_f_content"), "$", "string")).alias("content"),
        keep_ok(category).alias("category"),
        keep_ok(category_state).alias("category_state"),
        keep_ok(F.when(~kind_is("tags", "VOID"), F.col("_tags"))).alias("tags"),
        keep_ok(F.try_variant_get(F.col("_f_timestamp"), "$", "string")).alias("timestamp"),
        keep_ok(F.try_variant_get(F.col("_f_google_task_id"), "$", "string"))
        .alias("google_task_id"),
    )
    # A second one-row generator keeps filters on ``reason`` above the decoding, so
    # the field checks are evaluated once per record as well.
    return out.select(F.inline(F.array(F.struct(*out.columns))))


def decodable(decoded: DataFrame) -> DataFrame:
    """The records that decode."""
    return decoded.filter(F.col("reason").isNull())


def quarantine_records(records: DataFrame) -> DataFrame:
    """Undecodable records with their reason, key, value and timestamp unchanged.

    Quarantined and decodable records together are all records, each exactly once.
    """
    decoded = decode_records(records, keep=("key", "value", "timestamp"))
    return decoded.filter(F.col("reason").isNotNull()).select(
        *POSITION, "reason", "key", "value", F.col("record_timestamp").alias("timestamp"))


def with_defaults(decoded: DataFrame) -> DataFrame:
    """``decoded`` with the consumer's defaults applied to decodable rows in place;
    undecodable rows keep null fields (see ``apply_defaults``)."""
    ok = F.col("reason").isNull()
    category = (F.when(F.col("category_state") == "value", F.col("category"))
                .when(F.col("category_state") == "absent",
                      F.when(F.coalesce(F.col("key_text"), F.lit("")) == "", F.lit("_default"))
                      .otherwise(F.col("key_text"))))
    return (decoded
            .withColumn("title", F.when(ok, F.coalesce(F.col("title"), F.lit("Untitled"))))
            .withColumn("content", F.when(ok, F.coalesce(F.col("content"), F.lit(""))))
            .withColumn("category", F.when(ok, category)))


def apply_defaults(decoded: DataFrame) -> DataFrame:
    """Fill absent fields the way the consumer does, on decodable rows.

    category: the value if present; null if the field is JSON null (such a note takes
    the default route); when absent, the key text, or ``_default`` for a null or empty
    key. title: ``Untitled`` when absent (an empty title stays empty). content: empty
    when absent.
    """
    category = (F.when(F.col("category_state") == "value", F.col("category"))
                .when(F.col("category_state") == "absent",
                      F.when(F.coalesce(F.col("key_text"), F.lit("")) == "", F.lit("_default"))
                      .otherwise(F.col("key_text"))))
    others = [x for x in decoded.columns if x not in DECODED_FIELDS and x != "reason"]
    return decodable(decoded).select(
        *others,
        F.coalesce(F.col("title"), F.lit("Untitled")).alias("title"),
        F.coalesce(F.col("content"), F.lit("")).alias("content"),
        category.alias("category"),
        "tags", "timestamp", "google_task_id",
    )


def encode_notes(notes: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Key is the UTF-8 category; value is the UTF-8 JSON object of the seven fields."""
    cols = {n: F.col(n) for n in ("title", "content", "category", "tags", "source",
                                 "timestamp", "google_task_id")}
    return notes.select(*keep, F.encode(F.col("category"), "UTF-8").alias("key"),
                        c.encode_note_value(cols).alias("value"))


def record_size(key: str = "key", value: str = "value"):
    """Bytes of key plus value, null counting as 0."""
    return (F.coalesce(F.octet_length(F.col(key)), F.lit(0))
            + F.coalesce(F.octet_length(F.col(value)), F.lit(0))).cast("bigint")


def split_oversized(notes: DataFrame, max_bytes: int = MAX_RECORD_BYTES,
                    keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Size each note's record (key plus compact JSON) and accept it up to ``max_bytes``.

    A rejected note does not stop the others; it keeps reason ``too_large``.
    """
    cols = {n: F.col(n) for n in ("title", "content", "category", "tags", "source",
                                 "timestamp", "google_task_id")}
    size = (F.octet_length(F.col("category")) + c.compact_json_size(cols)).cast("bigint")
    return (notes.select(*keep, size.alias("size"))
            .withColumn("accepted", F.col("size") <= F.lit(max_bytes))
            .withColumn("reason", F.when(~F.col("accepted"), F.lit("too_large"))))
