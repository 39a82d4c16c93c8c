"""Personal data: exact patterns, and boosted trees that judge less certain candidates.

Mail addresses, IP addresses, card and phone numbers are found by exact patterns. Wider
patterns propose further spans, which may overlap those, and bank account numbers. A candidate that
holds an exact find of its kind, or whose check digits are right, is a positive example; one that cannot
be right or has nothing to speak for it a negative one; all others are open and count neither way,
however many there are. Boosted trees learn from a candidate's
format and its surroundings, not from what makes the exact patterns exact. The features are yes/no questions,
so all candidates of the corpus sum up to one small table of feature combinations, and the
trees are fitted on that. The threshold is the lowest score that keeps the promised precision on
the examples in documents set aside. Candidates above it are added to the exact finds.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noteflow.llm.text import listing, named, spans, total
from noteflow.session import stored
from noteflow.sources.tables import table_path

LOCAL = r"[A-Za-z0-9._%+-]"
# A match can only start where a run of its first characters starts, or where the last match
# ended. Saying so, and never giving back characters, keeps long runs from taking square time.
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
VALID_IP = rf"^{BYTE}(?:\.{BYTE}){{3}}$"
#: Wider patterns, each with the kind it proposes.
WIDE = {
    "phone": r"(?<![\w.+-])\+?\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,18}+(?![\w-])",
    "email": r"(?<![\w.+-])[\w.+-]{2,64}+\x20?(?:@|[\[(]at[\])])\x20?[\w-]+(?:\x20?(?:\.|[\[(]dot[\])])\x20?[\w-]+)+",
    "account": r"(?<!\w)[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?!\w)",
}
KINDS = [*PATTERNS, "account"]
CUES = r"(?i)\b(?:tel|phone|telefon|call|fax|mobile|mail|e-mail|contact|kontakt|card|karte|carte|iban|account|konto|compte|cuenta)\W*$"
#: Dates and dotted quads.
NO_PHONE = (r"^(?:(?:19|20)[0-9]{2}([.-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([.-])[0-9]{1,2}\2(?:19|20)[0-9]{2}"
            r"|[0-9]+(?:\.[0-9]+){3})$")
CONTEXT = 24
TREES = 20
RATE = 0.5
PRECISION = 0.99


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def value(c: Column, i: Column) -> Column:
        n = F.ascii(c) - 48
        twice = F.when(n > 4, 2 * n - 9).otherwise(2 * n)
        return F.when(i % 2 == 1, twice).otherwise(n)

    return total(F.transform(F.split(F.reverse(digits), ""), value)) % 10 == 0


def account_checks(match: Column) -> Column:
    """Whether the check digits of an international bank account number are right."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    signs = F.split(F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4)), "")
    return F.aggregate(signs, F.lit(0), lambda left, c: F.when(
        c <= "9", left * 10 + F.ascii(c) - 48).otherwise(left * 100 + F.ascii(c) - 55) % 97) == 1


def valid(kind: str, match: Column) -> Column:
    """Whether a match of the kind's pattern counts."""
    size = F.length(_digits(match))
    return {"email": F.lit(True), "ip": match.rlike(VALID_IP),
            "card": F.when(size.between(14, 19), luhn(_digits(match))).otherwise(False),
            "phone": size.between(10, 15)}[kind]


def exact(text: Column, kind: str) -> Column:
    return F.filter(spans(text, PATTERNS[kind]), lambda s: valid(kind, s["match"]))


def _cued(text: Column, span: Column) -> Column:
    """Whether a word before the candidate announces personal data."""
    return F.substring(text, F.greatest(span["start"] - CONTEXT, F.lit(0)) + 1,
                       F.least(span["start"], F.lit(CONTEXT))).rlike(CUES)


def _unfounded(text: Column, span: Column, kind: str) -> Column:
    """Whether a candidate without an exact find serves as a negative example.

    Such are mail addresses whose domain does not end in letters, numbers too long for a phone,
    dates, dotted quads, and plain digits and account numbers that no word announces.
    """
    match = span["match"]
    if kind == "email":
        return ~match.rlike("[A-Za-z]{2}$")
    if kind == "account":
        return ~_cued(text, span)
    return (F.length(_digits(match)) > 15) | match.rlike(NO_PHONE) | (match.rlike("^[0-9]+$") & ~_cued(text, span))


def _questions(text: Column, span: Column, kind: str) -> list[Column]:
    """Yes/no features of a candidate."""
    match, size = span["match"], F.length(_digits(span["match"]))
    return [F.lit(kind == "email"), size >= 10, size >= 12, size >= 14, match.contains("("),
            match.contains("."), match.contains(" "), match.contains("-"), _cued(text, span),
            F.lit(kind == "account")]


N_QUESTIONS = 10


def _candidates(text: Column, kind: str, order: int) -> Column:
    """Candidates as (start, order, kind, end, features, certain); ``certain`` is null for open ones."""
    def judge(s: Column) -> Column:
        bits = reduce(lambda a, b: a + b, [
            F.when(q, 1 << i).otherwise(0) for i, q in enumerate(_questions(text, s, kind))])
        found = {k: F.size(exact(s["match"], k)) > 0 for k in PATTERNS}
        certain = found.pop(kind) if kind in PATTERNS else account_checks(s["match"])
        wrong = reduce(lambda a, b: a | b, found.values(), _unfounded(text, s, kind))
        return F.struct(s["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"),
                        s["end"].alias("end"), bits.alias("features"),
                        F.when(certain, True).when(wrong, False).alias("certain"))

    return F.transform(spans(text, WIDE[kind]), judge)


def boost(table: dict[int, tuple[float, float]], trees: int = TREES) -> list[tuple[int, int, list[float]]]:
    """Boosted trees on counts {features: (negatives, positives)}.

    Each tree asks two questions i and j and has a value for each of the four answers.
    """
    score = dict.fromkeys(table, 0.0)
    model = []
    for _ in range(trees if table else 0):
        slopes = {}
        for f, (no, yes) in table.items():
            p = 1 / (1 + math.exp(-score[f]))
            slopes[f] = (yes - (no + yes) * p, (no + yes) * p * (1 - p))
        best = None
        for i in range(N_QUESTIONS):
            for j in range(i, N_QUESTIONS):
                g, h = [0.0] * 4, [1.0] * 4
                for f, (a, b) in slopes.items():
                    leaf = 2 * (f >> i & 1) + (f >> j & 1)
                    g[leaf] += a
                    h[leaf] += b
                gain = sum(x * x / y for x, y in zip(g, h))
                if best is None or gain > best[0]:
                    best = gain, i, j, [RATE * x / y for x, y in zip(g, h)]
        model.append(best[1:])
        for f in score:
            score[f] += apply(model[-1:], f)
    return model


def apply(model: list[tuple[int, int, list[float]]], features: int) -> float:
    return sum(leaves[2 * (features >> i & 1) + (features >> j & 1)] for i, j, leaves in model)


def accepted(counts: list[tuple[int, bool | None, bool, int]], precision: float = PRECISION) -> list[int]:
    """Feature combinations whose score passes the threshold.

    ``counts`` has (features, certain, held_out, n); open candidates (certain is None) are only
    scored. The trees are fitted on one half; the
    threshold is the lowest score at which the candidates above it in the other half are right
    often enough.
    """
    halves: list[dict[int, tuple[float, float]]] = [{}, {}]
    for features, certain, held_out, n in counts:
        if certain is None:
            continue
        no, yes = halves[held_out].get(features, (0, 0))
        halves[held_out][features] = (no, yes + n) if certain else (no + n, yes)
    model = boost(halves[0])
    no = yes = 0.0
    passed: list[int] = []
    pending: list[int] = []
    by_score: dict[float, list[int]] = {}
    for f in {c[0] for c in counts}:
        by_score.setdefault(round(apply(model, f), 9), []).append(f)
    for _, group in sorted(by_score.items(), reverse=True):
        pending += group
        no += sum(halves[1].get(f, (0, 0))[0] for f in group)
        yes += sum(halves[1].get(f, (0, 0))[1] for f in group)
        if yes and yes >= precision * (no + yes):
            passed += pending
            pending = []
    return sorted(passed)


def find(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by ``exact`` and ``added``, arrays of (start, order, kind, end).

    Every row stays; null texts count as empty. The trees learn from all rows of ``docs``.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "exact", "added", "_wide", "_half")]
    text = F.coalesce("text", F.lit(""))
    # Texts without a digit or an @ hold none of the exact kinds, and are soon done with.
    found = F.concat(*[named(exact(text, k), i, k) for i, k in enumerate(PATTERNS)])
    wide = F.concat(*[_candidates(text, k, KINDS.index(k)) for k in WIDE])
    table = stored(docs.select(*others, found.alias("exact"), wide.alias("_wide"),
                               (F.xxhash64(text) % 2 == 0).alias("_half")), "personal")
    # At most one row for each combination of answers.
    counts = table.select("_half", F.explode("_wide").alias("c")).groupBy(
        "c.features", "c.certain", "_half").count().collect()
    good = accepted([(r["features"], r["certain"], r["_half"], r["count"]) for r in counts])

    def new(c: Column) -> Column:
        """Accepted candidates; those with an exact find of their kind are there already."""
        sure = F.coalesce(c["certain"], F.lit(False))
        return F.when(sure, ~c["kind"].isin(*PATTERNS)).otherwise(c["features"].isin(good))

    return table.select(*others, "exact", F.transform(F.filter("_wide", new), lambda c: F.struct(
            c["start"].alias("start"), c["order"].alias("order"), c["kind"].alias("kind"),
            c["end"].alias("end"))).alias("added"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts and places per kind."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")

    def count(kind: str) -> Column:
        return F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return find(docs).select(
        "doc_id", *[count(k) for k in PATTERNS], F.sha2(listing(F.col("exact")), 256).alias("base_sha256"),
        listing(F.concat("exact", "added")).alias("spans"))
