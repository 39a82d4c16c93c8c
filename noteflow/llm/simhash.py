"""Near-duplicate texts by SimHash, searched by the generalised pigeonhole principle.

A fingerprint has a bit set where over half of the text's shingle hashes have it set. The 64
bits are dealt to partitions so that correlated bits share one, and each partition i gets a
threshold t_i with sum(t_i) = distance - partitions + 1: two fingerprints within the distance
then differ in at most t_i bits of some partition i. A dynamic programme picks the thresholds
(-1: not probed) with the fewest estimated candidates. Fingerprints meet on equal partition
values, one side with all variants within t_i, and are compared in full.

A partition value shared by very many fingerprints would make the square of them in pairs.
Those fingerprints are linked another way: two fingerprints are within distance 2 exactly if
some value is within distance 1 of both, so each meets its 64 neighbours and itself by one
aggregation and is linked with the smallest fingerprint that shares the value.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noteflow.operators.components import connected_components
from noteflow.session import stored
from noteflow.sources.tables import table_path

SHINGLE = 3
DISTANCE = 2
SEED = 42
PARTITIONS = 3
#: Fingerprints sharing a partition value beyond this number are linked by their neighbours.
MAX_BUCKET = 64


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of one text: A-Z lower-cased, words split at ASCII white space."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(
        starts[:len(words) - k + 1].tolist(), ends[k - 1:].tolist())], "<u8")
    counts = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1,
                                bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, fingerprint) of every row, the fingerprint as a signed 64-bit number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            marks = np.array([fingerprint(t.as_py(), shingle) for t in b.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(marks.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, fingerprint bigint")


def bit_groups(marks: DataFrame, n: int = PARTITIONS) -> list[list[int]]:
    """Deal the 64 bits to ``n`` partitions of nearly equal size, correlated bits together.

    The correlations come from 64 x 64 counts over all fingerprints.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((64, 64))
        for b in batches:
            bits = _bits(b.column(0).to_numpy(zero_copy_only=False)).astype(np.float32) * 2 - 1
            both += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(4096)), pa.array(both.ravel())],
                                         ["cell", "agree"])

    cells = marks.select("fingerprint").mapInArrow(run, "cell bigint, agree double").groupBy(
        "cell").agg(F.sum("agree").alias("agree")).collect()
    agree = np.zeros(4096)
    for c in cells:
        agree[c["cell"]] = abs(c["agree"])
    agree = agree.reshape(64, 64)
    left, groups = set(range(64)), []
    for size in [len(x) for x in np.array_split(np.arange(64), n)]:
        group = [min(left)]
        left.discard(group[0])
        while len(group) < size:
            nxt = max(sorted(left), key=lambda b: agree[b, group].sum())
            group.append(nxt)
            left.discard(nxt)
        groups.append(sorted(group))
    return groups


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8), axis=1,
                         bitorder="little")


def thresholds(costs: list[list[float]], distance: int = DISTANCE) -> list[int]:
    """Thresholds of least total cost whose sum is ``distance - partitions + 1``.

    ``costs[i][t + 1]`` is the estimated cost of partition i at threshold t, from -1 upwards.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for total, (spent, chosen) in best.items():
            for t in range(-1, distance + 1):
                new = (spent + cost[t + 1], [*chosen, t])
                if total + t not in step or new < step[total + t]:
                    step[total + t] = new
        best = step
    return best[distance - len(costs) + 1][1]


def _mask(bits: list[int]) -> Column:
    value = sum(1 << b for b in bits)
    return F.lit(value - (1 << 64) if value >> 63 else value).cast("bigint")


def _variants(value: Column, bits: list[int], t: int) -> Column:
    """The value and all that differ from it in up to ``t`` of the given bits."""
    masks = [c for k in range(t + 1) for c in combinations(bits, k)]
    return F.array(*[value.bitwiseXOR(_mask(list(c))) for c in masks])


def close_pairs(marks: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``distance`` of each other.

    ``marks`` is a stored table of distinct fingerprints. Every pair within the distance is
    either a link or joined through one shared neighbour.
    """
    groups = bit_groups(marks)
    keys = [F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(_mask(g)).alias("value"))
            for i, g in enumerate(groups)]
    index = marks.select("fingerprint", F.explode(F.array(*keys)).alias("key")).select(
        "fingerprint", "key.part", "key.value")
    sizes = stored(index.groupBy("part", "value").agg(F.count("*").alias("n")), "buckets")
    exact = {r["part"]: r for r in sizes.groupBy("part").agg(
        F.sum(F.col("n") * F.least("n", F.lit(MAX_BUCKET))).alias("pairs"),
        F.sum("n").alias("rows")).collect()}
    costs = []
    for i, g in enumerate(groups):
        pairs, rows = (exact[i]["pairs"], exact[i]["rows"]) if i in exact else (0, 0)
        around = [sum(1 for k in range(t + 1) for _ in combinations(g, k)) for t in range(distance + 1)]
        costs.append([0.0, *[float(n * (pairs + rows)) for n in around]])
    chosen = thresholds(costs, distance)
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    small = sizes.where(F.col("n") <= MAX_BUCKET).select("part", "value")
    probes = [marks.select(F.col("fingerprint").alias("a"), F.lit(i).alias("part"),
                           F.explode(_variants(F.col("fingerprint").bitwiseAND(_mask(g)), g, t)).alias("value"))
              for i, (g, t) in enumerate(zip(groups, chosen)) if t >= 0]
    probe = probes[0]
    for p in probes[1:]:
        probe = probe.unionAll(p)
    found = index.join(small, ["part", "value"]).withColumnRenamed("fingerprint", "b").join(
        probe, ["part", "value"]).where((F.col("a") != F.col("b")) & (differing <= distance))
    # Members of crowded buckets, and all that would probe one, meet at shared neighbours.
    crowded = sizes.where(F.col("n") > MAX_BUCKET).select("part", "value")
    hot = probe.join(crowded, ["part", "value"], "left_semi").select(F.col("a").alias("fingerprint")).distinct()
    near = hot.select("fingerprint", F.explode(_variants(
        F.col("fingerprint"), list(range(64)), distance // 2)).alias("value"))
    centres = near.groupBy("value").agg(F.min("fingerprint").alias("a"), F.count("*").alias("n")).where("n > 1")
    through = near.join(centres, "value").where("a != fingerprint").select(
        "a", F.col("fingerprint").alias("b"))
    return found.select("a", "b").unionAll(through).distinct()


def duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs`` (doc_id, text).

    Texts are linked if their fingerprints differ in at most ``distance`` bits (an even number);
    ``component_id`` is the smallest doc_id reachable over links. Null, empty and blank texts
    have fingerprint zero and are linked like any other. Rows with a null doc_id keep a null id
    and belong to the group of their fingerprint.
    """
    if distance % 2:
        raise ValueError("the distance must be even")
    marks = stored(with_fingerprints(docs, shingle), "fingerprints")
    distinct = stored(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    links = close_pairs(distinct.select("fingerprint"), distance)
    groups = connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    classes = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = classes.join(smallest, "component").select("fingerprint", "component_id")
    return marks.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of every document."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return duplicate_groups(docs).withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
