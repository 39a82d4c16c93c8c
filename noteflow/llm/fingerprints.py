"""Document fingerprints (SimHash) and a search for all within a Hamming radius.

The distinct words of a text, weighted by their length, vote on 64 signed bits with their hashes:
a bit is 1 if the ones outweigh the zeros. Texts that share most of their words have fingerprints
that agree in most bits; unrelated ones agree in about half.

The search cuts the bits into ``RADIUS + 2`` blocks. Two fingerprints within the radius agree in
two blocks at least, so one table per pair of blocks, keyed by these bits put first, holds every
near fingerprint under the key of the one looked for.

Null texts count as empty, and an empty or blank text has fingerprint zero. Rows without an id come
after all others; rows that share an id are ordered by their texts' hashes. Other columns are left out.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from noteflow.llm.text import words
from noteflow.session import stored
from noteflow.sources.tables import table_path

BITS = 64
RADIUS = 3
#: Longer words count no more than this many letters.
MAX_WEIGHT = 16
#: Documents are put in order in groups of 2 ** GROUP_BITS consecutive ids.
GROUP_BITS = 10
#: Documents whose id is a multiple of this are looked up among all others.
SEARCH_EVERY = 100

LOW = 0xFFFFFFFF


def fingerprints(texts: DataFrame) -> DataFrame:
    """Replace the column ``text`` of every row by ``fingerprint``, a signed 64-bit number.

    The votes of bits k and k + 32 are added up in the two halves of one number.
    """
    keys = [c for c in texts.columns if c != "text"]
    votes = texts.withColumn("_row", F.monotonically_increasing_id()).select(
        "_row", *keys, F.explode_outer(F.array_distinct(words(F.col("text")))).alias("_word")).select(
        "_row", *keys, F.xxhash64("_word").alias("_hash_of_word"),
        F.when(F.col("_word").isNull(), 0).otherwise(F.least(F.length("_word"), F.lit(MAX_WEIGHT))).cast(
            "bigint").alias("_weight"))
    both = F.lit((1 << 32) + 1).cast("bigint")
    ones = [F.sum(F.shiftrightunsigned("_hash_of_word", k).bitwiseAND(both) * F.col("_weight")).alias(f"_ones{k}")
            for k in range(32)]
    counted = votes.groupBy("_row", *keys).agg(F.sum("_weight").alias("_all"), *ones)

    def bit(k: int) -> Column:
        half = F.col(f"_ones{k % 32}")
        half = F.shiftrightunsigned(half, 32) if k >= 32 else half.bitwiseAND(F.lit(LOW))
        value = (1 << k) - (1 << 64 if k == 63 else 0)
        return F.when(2 * half > F.col("_all"), F.lit(value).cast("bigint")).otherwise(F.lit(0).cast("bigint"))

    return counted.select(*keys, reduce(lambda a, b: a.bitwiseOR(b), map(bit, range(BITS))).alias("fingerprint"))


def likeness(a: str, b: str) -> Column:
    """Share of bits in which two fingerprints agree."""
    return 1 - F.bit_count(F.col(a).bitwiseXOR(F.col(b))) / F.lit(float(BITS))


def with_next(rows: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` (never null) of the next row by ``doc_id``; after the last, the first.

    ``rows`` has ``doc_id`` and ``_hash``, which orders rows with equal or no ids. Rows are ordered
    within groups of neighbouring ids; the first row of each group follows the last of the one before.
    """
    group = ["_late", "_place"]
    grouped = rows.withColumn("_late", F.col("doc_id").isNull()).withColumn("_place", F.when(
        F.col("_late"), F.shiftright("_hash", 52)).otherwise(F.shiftright("doc_id", GROUP_BITS)))
    tops = grouped.groupBy(*group).agg(F.min(F.struct("doc_id", "_hash")).alias("_top"))
    # One small row per group: the group that each top row follows.
    own = F.struct(*group)
    follows = tops.select("_top", F.coalesce(F.lag(own).over(Window.orderBy(*group)), F.max(own).over(
        Window.partitionBy())).alias("_after"))
    heads = rows.join(stored(follows, "group-tops"), F.struct("doc_id", "_hash") == F.col("_top")).select(
        "_after.*", F.col(value).alias("_head")).dropDuplicates(group)
    inside = grouped.withColumn(out, F.lead(value).over(Window.partitionBy(*group).orderBy("doc_id", "_hash")))
    return inside.join(heads, group, "left").withColumn(out, F.coalesce(out, "_head")).drop(*group, "_head")


def _tables(radius: int) -> list[int]:
    """The bits that key each block table."""
    cuts = [round(i * BITS / (radius + 2)) for i in range(radius + 3)]
    blocks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def _signed(value: int) -> Column:
    return F.lit(value - (1 << 64) if value >> 63 else value).cast("bigint")


def within_radius(probes: DataFrame, marks: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(probe, fingerprint, distance) for every ``fingerprint`` of ``marks`` that differs in at most
    ``radius`` bits from one of ``probes``; both are tables of distinct fingerprints."""
    tables = _tables(radius)

    def keyed(df: DataFrame, name: str) -> DataFrame:
        keys = F.array(*[F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(_signed(m)).alias("value"))
                         for i, m in enumerate(tables)])
        return df.select(F.col("fingerprint").alias(name), F.explode(keys).alias("k")).select(name, "k.table", "k.value")

    differing = F.col("probe").bitwiseXOR(F.col("fingerprint"))
    # A pair that meets in several tables counts in the first of them.
    first = F.coalesce(*[F.when(differing.bitwiseAND(_signed(m)) == 0, F.lit(i)) for i, m in enumerate(tables)])
    return keyed(probes, "probe").join(keyed(marks, "fingerprint"), ["table", "value"]).where(
        (F.bit_count(differing) <= radius) & (first == F.col("table"))).select(
        "probe", "fingerprint", F.bit_count(differing).alias("distance"))


def edited_documents(docs: DataFrame) -> DataFrame:
    """Every document with an edited text: its last quarter replaced by the start of the next one."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(texts.withColumn("_hash", F.xxhash64("text")), "text", "_next")
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - quarter), F.substring("_next", F.lit(1), quarter))
    return pairs.select("doc_id", "_hash", n.cast("bigint").alias("n_chars"), "text", edited.alias("edited"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, and how alike they are.

    ``n_near`` counts the documents within the radius (itself included) of every document whose id
    is a multiple of ``SEARCH_EVERY``; it is null for the others.
    """
    pairs = edited_documents(spark.read.parquet(table_path(root, "documents"))).withColumn(
        "_document", F.monotonically_increasing_id())
    texts = pairs.select("doc_id", "_hash", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "_document",
                         F.explode(F.array(F.struct(F.lit(False).alias("edited"), "text"), F.struct(
                             F.lit(True).alias("edited"), F.col("edited").alias("text")))).alias("t")).select(
        "doc_id", "_hash", "n_chars", "edited_sha256", "_document", "t.*")
    marks = stored(fingerprints(texts), "fingerprints")
    own, other = [F.max(F.when(F.col("edited") == e, F.col("fingerprint"))) for e in (False, True)]
    both = stored(marks.groupBy("_document", "doc_id", "_hash", "n_chars", "edited_sha256").agg(
        own.alias("fingerprint"), other.alias("edited_fingerprint")).drop("_document"), "marks")
    sizes = both.groupBy("fingerprint").agg(F.count("*").alias("n"))
    probes = both.where(F.col("doc_id") % SEARCH_EVERY == 0).select("fingerprint").distinct()
    near = within_radius(probes, sizes.select("fingerprint")).join(sizes, "fingerprint").groupBy("probe").agg(
        F.sum("n").alias("n_near"))
    compared = with_next(both, "fingerprint", "_next").join(near.withColumnRenamed("probe", "fingerprint"), "fingerprint", "left")
    return compared.select(
        "doc_id", "n_chars", "edited_sha256", *[F.lpad(F.lower(F.hex(c)), 16, "0").alias(c)
                                                for c in ("fingerprint", "edited_fingerprint")],
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"), likeness("fingerprint", "_next").alias("near_next"),
        F.when(F.col("doc_id") % SEARCH_EVERY == 0, F.col("n_near")).alias("n_near"))
