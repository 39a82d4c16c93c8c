"""Quality rules: reject documents whose make-up diverges from their language.

A document's histogram of character classes and its histogram of common words are compared
with references for its language by Jensen-Shannon distance. The references are the median
histograms of all documents of that language that are long enough to judge. Everything is
built from column expressions on the row itself, so no text is ever shuffled: one pass over
the texts measures them, and the references (a handful of rows) come from these measures.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noteflow.llm.text import let, total, words
from noteflow.session import stored
from noteflow.sources.tables import table_path

#: The most common words of each language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "that"],
    "de": ["der", "die", "und", "in", "den", "von"],
    "fr": ["de", "la", "le", "et", "les", "des"],
    "es": ["de", "la", "que", "el", "en", "y"],
}
#: For texts in any other language: some from every list.
MIXED_WORDS = ["the", "of", "der", "und", "la", "que"]
LISTED = sorted({w for ws in [*COMMON_WORDS.values(), MIXED_WORDS] for w in ws})
N_COMMON = len(MIXED_WORDS)
SYMBOLS = "#*$%&|<>"
#: Columns that :func:`measure` adds.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "language",
            "class_shares", "word_shares")
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: Texts shorter than this have histograms too noisy to compare; they are not judged by them.
MIN_JUDGED_WORDS = 50
#: Largest mean of the two distances that a document may have.
MAX_DISTANCE = 0.2


def repeated_words(ws: Column) -> Column:
    """Words covered by a window of 8 words that occurs more than once in the text."""
    def joined(hs: Column, by: int) -> Column:
        return let(hs, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + by))))

    fours = joined(joined(F.transform(ws, lambda w: F.xxhash64(w)), 1), 2)

    nothing = F.lit(0).cast("bigint")

    def covered(eights: Column) -> Column:
        ordered = F.sort_array(F.transform(eights, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(ordered, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda p, i: p["h"].eqNullSafe(F.get(s, i - 1)["h"])
                     | p["h"].eqNullSafe(F.get(s, i + 1)["h"])), lambda p: p["i"])))
        return let(starts, lambda s: total(F.transform(
            s, lambda at, i: F.least(F.lit(8), F.coalesce(F.get(s, i + 1) - at, F.lit(8))))))

    def unless_distinct(hashes: Column, then: Callable[[Column], Column]) -> Column:
        return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h),
                                            nothing).otherwise(then(h)))

    # Where no 4 words in a row repeat, which a hash set shows without sorting, no 8 do.
    return F.when(F.size(ws) < 8, nothing).otherwise(unless_distinct(fours, lambda h: unless_distinct(
        F.slice(joined(h, 4), F.lit(1), F.size(ws) - 7), covered)))


def repeated_lines(text: Column) -> Column:
    """Lines holding a word that equal an earlier line of the text."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint")


def _share(counts: list[Column]) -> Column:
    """Counts as shares of their sum; all zero if nothing was counted."""
    return let(F.array(*[c.cast("double") for c in counts]), lambda a: let(
        total(a, "double"), lambda n: F.transform(a, lambda x: F.when(n > 0, x / n).otherwise(0.0))))


def _removed(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def measure(docs: DataFrame) -> DataFrame:
    """Add to every row the counts and histograms that :func:`judge` needs.

    ``docs`` needs ``text`` and ``lang``; columns named like the added ones are replaced.
    Null texts count as empty. One pass over the texts, nothing is shuffled.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in MEASURES]
    text = F.coalesce(F.col("text"), F.lit(""))
    listed = reduce(lambda c, lang: c.when(F.col("lang") == lang,
                                           F.array(*map(F.lit, COMMON_WORDS[lang]))),
                    COMMON_WORDS, F.when(F.lit(False), F.array(F.lit(""))))
    # Lower-case ASCII letters and blanks make up most of a text; the rest is short.
    df = docs.select(*kept, words(text).alias("_words"),
                     F.regexp_replace(text, r"[a-z\x20\x09-\x0D]+", "").alias("_rest"),
                     listed.otherwise(F.array(*map(F.lit, MIXED_WORDS))).alias("_list"))
    df = df.select("*", F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
                   F.filter("_words", lambda w: w.isin(LISTED)).alias("_listed"))
    rest = F.col("_rest")
    classes = {"_upper": r"[\p{Lu}]+", "_digits": r"[0-9]+", "_marks": r"[.,;:?!'\"()-]+",
               "_accented": r"[\p{L}&&[^\p{Lu}]]+"}
    commons = [f"_common{k}" for k in range(N_COMMON)]
    df = df.select("*", *[_removed(rest, p).alias(c) for c, p in classes.items()], *[
        (F.size("_listed") - F.size(F.array_remove("_listed", F.col("_list")[k]))).alias(c)
        for k, c in enumerate(commons)])

    def left(whole: Column, parts: list[str]) -> Column:
        return reduce(lambda a, b: a - b, map(F.col, parts), whole)

    return df.select(
        *kept, F.size("_words").cast("bigint").alias("n_words"), "word_chars",
        (F.length(rest) - F.length(F.translate(rest, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines"),
        let(F.col("_words"), repeated_words).alias("n_repeat_words"),
        F.when(F.col("lang").isin(*COMMON_WORDS), F.col("lang")).otherwise("other").alias("language"),
        _share([F.col("word_chars") - F.length(rest) + F.col("_accented"), F.col("_upper"),
                F.col("_digits"), F.col("_marks"),
                left(F.length(rest), [*classes])]).alias("class_shares"),
        _share([*map(F.col, commons), left(F.size("_words"), commons)]).alias("word_shares"))


def language_references(measured: DataFrame) -> DataFrame:
    """Median histograms per language over all documents long enough to judge.

    At most one row for each known language and one for all others.
    """
    def middle(name: str, n: int) -> Column:
        medians = [F.percentile_approx(F.col(name)[i], 0.5, 1000) for i in range(n)]
        return _share(medians).alias(f"{name}_reference")

    return measured.where(F.col("n_words") >= MIN_JUDGED_WORDS).groupBy("language").agg(
        middle("class_shares", 5), middle("word_shares", N_COMMON + 1))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two arrays of shares: 0 for equal ones, 1 for disjoint ones."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    return F.sqrt(F.greatest(F.lit(0.0), total(F.zip_with(
        p, q, lambda x, y: (part(x, y) + part(y, x)) / 2), "double")))


def judge(measured: DataFrame) -> DataFrame:
    """Add the two distances and the verdict to measured documents; every row stays.

    Adds class_distance, word_distance, base_failed and kept. Null, empty and short texts fail
    the base rules. Documents of an unknown language are compared with the others like them.
    ``measured`` is read twice, so pass a stored table.
    """
    df = measured.drop("class_distance", "word_distance", "base_failed", "kept").join(
        F.broadcast(language_references(measured)), "language", "left").select(
        *[F.col(f"`{c}`") for c in measured.columns if c not in ("class_shares", "word_shares")],
        distance(F.col("class_shares"), F.col("class_shares_reference")).alias("class_distance"),
        distance(F.col("word_shares"), F.col("word_shares_reference")).alias("word_distance"))
    df = df.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    diverges = (F.col("class_distance") + F.col("word_distance")) / 2 > MAX_DISTANCE
    return df.withColumn("kept", ~F.col("base_failed") & (
        (F.col("n_words") < MIN_JUDGED_WORDS) | ~F.coalesce(diverges, F.lit(False))))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts, distances and verdict of every document."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return judge(stored(measure(docs).select("doc_id", *MEASURES), "quality"))
