"""Secret scans with a ledger of blobs, so that no content is scanned twice by the same rule.

Every version of every file is known by the digest of its content. The ledger holds, for each
blob, which rule versions have scanned it and what they found. A run scans one copy of each
blob, only with the rules it has not met, and joins the findings back to all paths.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noteflow.llm.text import listing, named, spans
from noteflow.session import run_dir, stored
from noteflow.sources import sinks
from noteflow.sources.tables import table_path


class Rule(NamedTuple):
    """A kind of secret; a changed pattern needs a new version. ``valid`` is a pattern that a
    whole match has to fit as well, or it is dropped."""

    kind: str
    version: int
    pattern: str
    valid: str | None = None

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
RULES = [
    Rule("assign", 1, ASSIGNED + r"[A-Za-z0-9+/_.=-]+",
         rf"^(?:{ASSIGNED})[A-Za-z0-9+/_.=-]{{6,}}$"),
    # A run shorter than the minimum holds no longer one, so the minimum can stand in the pattern.
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"(?<![0-9a-f])[0-9a-f]{24,}"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("web_token", 1, r"\beyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("service_token", 1, r"\b(?:gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{20,})"),
    Rule("url_login", 1, r"://[^\s/:@]{1,200}:[^\s/:@]{1,200}@"),
]
FOUND = "array<struct<start:int,order:int,kind:string,end:int>>"


def _find(content: Column, todo: Column, rules: list[Rule]) -> Column:
    def matches(rule: Rule, order: int) -> Column:
        found = spans(content, rule.pattern)
        if rule.valid:
            found = F.filter(found, lambda s: s["match"].rlike(rule.valid))
        return F.when(F.array_contains(todo, rule.key), named(found, order, rule.kind)).otherwise(
            F.array().cast(FOUND))

    return F.concat(*[matches(r, i) for i, r in enumerate(rules)])


def scan(files: DataFrame, ledger: DataFrame | None = None,
         rules: list[Rule] = RULES) -> tuple[DataFrame, DataFrame]:
    """Scan ``files`` (path, content) and return (findings, new ledger rows).

    Findings have one row per input row: path, blob and ``found``, an array of (start, order,
    kind, end) with code-point offsets. Null content counts as empty; null and repeated paths
    keep their rows. Ledger rows are (blob, scanned, found); append them to the ledger and pass
    the whole ledger to the next run, which then scans nothing known. ``files`` is read twice.
    """
    wanted = F.array(*[F.lit(r.key) for r in rules])
    files = files.select("path", F.coalesce("content", F.lit("")).alias("content")).withColumn(
        "blob", F.sha2("content", 256))
    paths = files.select("path", "blob")
    copies = paths.groupBy("blob").agg(F.min("path").alias("path"))
    if ledger is None:
        todo = copies.withColumn("todo", wanted)
    else:
        seen = ledger.groupBy("blob").agg(F.flatten(F.collect_set("scanned")).alias("scanned"))
        todo = copies.join(seen, "blob", "left").withColumn("todo", F.array_except(
            wanted, F.coalesce("scanned", F.array().cast("array<string>")))).where(F.size("todo") > 0)
    one = todo.select(F.col("path").alias("one_path"), F.col("blob").alias("one_blob"), "todo")
    new = files.join(one, (F.col("blob") == F.col("one_blob"))
                     & F.col("path").eqNullSafe(F.col("one_path")))
    new = stored(new.select("blob", F.col("todo").alias("scanned"),
                            _find(F.col("content"), F.col("todo"), rules).alias("found")), "ledger")
    known = new if ledger is None else ledger.select(*new.columns).unionByName(new)
    current = known.where(F.size("found") > 0).groupBy("blob").agg(
        F.array_distinct(F.flatten(F.collect_set("found"))).alias("found"))
    return paths.join(current, "blob", "left").select(
        "path", "blob", F.coalesce("found", F.array().cast(FOUND)).alias("found")), new


LEDGER = f"blob string, scanned array<string>, found {FOUND}"


def scan_with_ledger(files: DataFrame, folder: str, rules: list[Rule] = RULES) -> DataFrame:
    """Findings of ``files`` (path, content), as of :func:`scan`, with the ledger kept in ``folder``.

    Only content and rules that no earlier run into the folder has met are scanned; what they
    find is added as a new batch. A run that is interrupted adds nothing.
    """
    spark = files.sparkSession
    batch = sinks.next_batch(spark, folder)
    ledger = sinks.read_batches(spark, folder, LEDGER, before=batch).drop("batch") if batch else None
    found, new = scan(files, ledger, rules)
    sinks.write_batch(new, folder, batch)
    return found


def document_secrets(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Secrets of every document: counts and places per kind.

    The ledger lies under ``out``; a further run with the same folder scans only what is new.
    """
    docs = spark.read.parquet(table_path(root, "documents"))
    found = scan_with_ledger(docs.select(F.col("doc_id").alias("path"), F.col("text").alias("content")),
                             f"{out or run_dir(spark, 'secrets')}/ledger")
    plain = [r.kind for r in RULES[:3]]

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    return found.select(
        F.col("path").alias("doc_id"),
        *[F.size(of(k)).cast("bigint").alias(f"n_{k}") for k in plain],
        F.sha2(listing(of(*plain)), 256).alias("base_sha256"), listing(F.col("found")).alias("spans"))
