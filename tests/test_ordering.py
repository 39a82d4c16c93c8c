"""The skew-safe ordering helpers, with chunks small enough that every border is
crossed many times, against brute force."""

import math
import random

from pyspark.sql import functions as F

from noteflow.operators.ordering import chunk_of, rank_from, with_previous
from noteflow.operators.traffic import nearest_rank_percentiles


def make_rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot key holds about a third of the rows; offsets skip values.
        key = "hot" if rnd.random() < 0.34 else f"k{rnd.randrange(40)}"
        rows.append((key, rnd.randrange(3), i * 2 + rnd.randrange(2), rnd.randrange(1000)))
    return rows


def test_with_previous_across_tiny_chunks(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, "key string, part int, offset long, v int") \
        .withColumn("_chunk", chunk_of(F.col("offset"), 5))
    got = with_previous(df, ["key"], ["part", "_chunk"], ["part", "offset"], "v", "prev")
    result = {(r["key"], r["part"], r["offset"]): r["prev"] for r in got.collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        for i, r in enumerate(mine):
            expected[(key, r[1], r[2])] = mine[i - 1][3] if i else None
    assert result == expected


def test_rank_from_across_tiny_buckets(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, "key string, part int, offset long, v int")
    got = rank_from(df, ["key"], F.struct(F.col("part"), chunk_of(F.col("offset"), 7)),
                    ["part", "offset"], "rank")
    result = {(r["key"], r["part"], r["offset"]): r["rank"] for r in got.collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        for i, r in enumerate(mine):
            expected[(key, r[1], r[2])] = i
    assert result == expected


def test_nearest_rank_percentiles_exact_with_narrow_brackets(spark):
    rnd = random.Random(3)
    rows = [("hot", rnd.randrange(500)) for _ in range(20000)]
    rows += [(f"g{i % 7}", rnd.randrange(50)) for i in range(700)]
    rows += [(None, 5), (None, 9), ("one", 42)]
    df = spark.createDataFrame(rows, "g string, x long")
    ps = {"p50": 0.5, "p95": 0.95, "p01": 0.01, "p100": 1.0}
    got = {r["g"]: r for r in nearest_rank_percentiles(df, "g", "x", ps, accuracy=200).collect()}
    for g in {r[0] for r in rows}:
        xs = sorted(x for k, x in rows if k == g)
        for name, p in ps.items():
            assert got[g][name] == xs[math.ceil(p * len(xs)) - 1], (g, name)
        assert got[g]["n"] == len(xs) and got[g]["max_value"] == xs[-1]
