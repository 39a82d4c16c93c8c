"""Line dedup: keep the earliest of lines that are equal or differ by one word.

Two lines are within one edit (a word replaced, added or missing) exactly if they agree after
deleting a word at the same place of both, or if deleting a word of the longer gives the other.
So each line emits a hash of every variant with one word deleted, and lines meet on equal
hashes. Only the earliest line of each hash matters, so an aggregation finds it and no pairs
within a group are ever made; the edit is then verified on the words.

Variants are only emitted by lines that can have a partner at all: with one edit between them,
two lines share their first or their last half. Half lines are counted first, and a Bloom
filter of those that occur in more than one line picks the few lines worth the effort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noteflow.llm.bloom import keep_members
from noteflow.llm.text import BLANKS, let, running_total, words
from noteflow.session import stored
from noteflow.sources.tables import table_path

#: Shorter lines only go if an earlier one has the same words: one word is too much of them.
MIN_WORDS = 8


def _lines(docs: DataFrame) -> DataFrame:
    """(at, key, line) of every line: ``at`` orders lines by document and number."""
    at = F.struct("doc_id", F.xxhash64("text").alias("version"), F.col("pos").alias("number"))
    return docs.select("doc_id", "text", F.posexplode(F.split("text", "\n"))).select(
        at.alias("at"), F.xxhash64("col").alias("key"), F.col("col").alias("line"))


def _word_hashes(line: Column) -> Column:
    return F.transform(words(F.lower(line)), lambda w: F.xxhash64(w))


def _halves(hs: Column) -> Column:
    """Hashes of the first and last half, for both lengths that a partner can make of a half."""
    n = F.size(hs)
    sizes = F.array_distinct(F.array((n / 2).cast("int"), ((n - 1) / 2).cast("int")))
    return F.flatten(F.transform(sizes, lambda m: F.array(
        F.xxhash64(F.lit("first"), m, F.slice(hs, F.lit(1), m)),
        F.xxhash64(F.lit("last"), m, F.slice(hs, n - m + 1, m)))))


def _variants(hs: Column) -> Column:
    """(hash, role) of the line itself (0), and of it without each word: to meet lines without
    that word (1), and lines with another word in its place (2)."""
    def placed(back: int) -> Column:
        # Summing hashes of (word, place) makes a hash of the line that any part can leave.
        return F.transform(hs, lambda h, i: F.shiftright(F.xxhash64(h, i - back), 20))

    def emit(here: Column, sums: Column, shifted: Column) -> Column:
        n, whole, after = F.size(hs), F.element_at(sums, -1), F.element_at(shifted, -1)
        without = F.transform(here, lambda x, i: F.struct(F.xxhash64(
            n - 1, F.get(sums, i) - x + after - F.get(shifted, i)).alias("hash"), F.lit(1).alias("role")))
        replaced = F.transform(here, lambda x, i: F.struct(
            F.xxhash64(n, i, whole - x).alias("hash"), F.lit(2).alias("role")))
        return F.concat(F.array(F.struct(F.xxhash64(n, whole).alias("hash"), F.lit(0).alias("role"))),
                        without, replaced)

    return let(placed(0), lambda here: let(running_total(here), lambda sums: let(
        running_total(placed(1)), lambda shifted: emit(here, sums, shifted))))


def within_one_edit(a: Column, b: Column) -> Column:
    """Whether two arrays differ by at most one element replaced, added or missing."""
    def common(x: Column, y: Column) -> Column:
        same = F.zip_with(x, y, lambda p, q: p.eqNullSafe(q))
        return let(F.array_position(same, False), lambda at: F.when(at == 0, F.size(x)).otherwise(at - 1))

    return common(a, b) + common(F.reverse(a), F.reverse(b)) >= F.greatest(F.size(a), F.size(b)) - 1


def near_lines(first: DataFrame, docs: DataFrame) -> DataFrame:
    """Keys of distinct lines that are one edit away from an earlier line.

    ``first`` has (key, at, halves), the earliest place of every distinct line.
    """
    shared = first.select(F.explode("halves").alias("half")).groupBy("half").count().where(
        "count > 1").select("half")
    some = first.select("key", "at", F.explode("halves").alias("half")).join(shared, "half").select(
        "key", "at").distinct()
    some = stored(some, "partners")
    lines = keep_members(_lines(docs), "key", some)
    lines = stored(lines.join(some, ["key", "at"]).select(
        "key", "at", _word_hashes(F.col("line")).alias("hs")).dropDuplicates(["key"]), "lines")
    variants = stored(lines.select("key", "at", F.explode(_variants(F.col("hs"))).alias("v")).select(
        "key", "at", "v.hash", "v.role"), "variants")
    # Few hashes occur twice; only their variants travel with all columns.
    twice = stored(variants.groupBy("hash").count().where("count > 1").select("hash"), "twice")
    variants = stored(keep_members(variants, "hash", twice).join(twice, "hash"), "meeting")
    place = F.struct("at", "key")
    earliest = variants.groupBy("hash").agg(
        *[F.min(F.when(F.col("role") == r, place)).alias(f"e{r}") for r in (0, 1, 2)])
    partner = F.when(F.col("role") == 0, F.col("e1")).when(F.col("role") == 1, F.col("e0")).otherwise(F.col("e2"))
    pairs = variants.join(earliest, "hash").select("key", "at", partner.alias("e")).where(
        "e.at < at").select("key", F.col("e.key").alias("other")).distinct()
    texts = lines.select("key", "hs")
    return pairs.join(texts, "key").join(
        texts.select(F.col("key").alias("other"), F.col("hs").alias("other_hs")), "other").where(
        within_one_edit(F.col("hs"), F.col("other_hs"))).select("key").distinct()


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) without lines that repeat an earlier one; every row stays.

    Lines are ordered by doc_id and place; a line goes if an earlier line of any document equals
    it or, from ``MIN_WORDS`` words on, differs by one word, ignoring case. Blank lines stay. Adds
    ``n_dropped_lines``. Null and empty texts stay as they are. A row given twice counts as one
    document: both copies keep the same lines.
    """
    docs = docs.drop("n_dropped_lines")
    texts = docs.select("doc_id", "text").where("text is not null")
    long = F.size("hs") >= MIN_WORDS
    # Blank lines are told by the text: a test of the hashes would compute them twice.
    found = _lines(texts).where(F.btrim("line", F.lit(BLANKS)) != "").select(
        "at", "key", _word_hashes(F.col("line")).alias("hs")).select(
        "at", F.when(long, F.col("key")).otherwise(F.xxhash64("hs")).alias("key"),
        F.when(long, _halves(F.col("hs"))).alias("halves"))
    found = stored(found, "halves")
    first = stored(found.groupBy("key").agg(
        F.min(F.struct("at", "halves")).alias("f"), (F.count("*") > 1).alias("repeated")).select(
        "key", "f.at", "f.halves", "repeated"), "first")
    near = near_lines(first.where("halves is not null"), texts).withColumn("near", F.lit(True))
    # Most lines occur once and are near no other; only the rest can lose a line.
    rule = stored(first.select("key", F.col("at").alias("first"), "repeated").join(near, "key", "left").where(
        "repeated or near").drop("repeated"), "rule")
    lines = keep_members(found.select("key", "at"), "key", rule)
    dropped = lines.join(rule, "key").where(
        F.col("near").isNotNull() | (F.col("at") != F.col("first"))).groupBy(
        F.col("at.doc_id").alias("_id"), F.col("at.version").alias("_version")).agg(
        F.collect_set("at.number").alias("_dropped"))
    left = let(F.split("row.text", "\n"), lambda ls: F.array_join(F.transform(F.array_except(
        F.sequence(F.lit(0), F.size(ls) - 1), F.col("_dropped")), lambda i: F.get(ls, i)), "\n"))
    text = F.when(F.col("_dropped").isNull(), F.col("row.text")).otherwise(left).alias("text")
    # Whole rows travel as one struct, so their columns may have any name.
    return docs.select(F.struct("*").alias("row")).join(dropped, F.col("row.doc_id").eqNullSafe(
        F.col("_id")) & (F.xxhash64("row.text") == F.col("_version")), "left").select(
        *[text if c == "text" else F.col(f"row.`{c}`") for c in docs.columns],
        F.coalesce(F.size("_dropped"), F.lit(0)).cast("bigint").alias("n_dropped_lines"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that an earlier document or line already has."""
    return drop_repeated_lines(spark.read.parquet(table_path(root, "documents")))
