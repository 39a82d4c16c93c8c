"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("task_lists", "tasks", "records", "routes", "consumer_groups", "topic_partitions",
          "offset_commits", "deliveries")

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        d = v - EPOCH
        return ("ts", d.days * 86_400_000_000 + d.seconds * 1_000_000 + d.microseconds)
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bin", bytes(v).hex())
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, T.TimestampNTZType):
            c = F.unix_micros(F.to_utc_timestamp(c, "UTC"))
        cols.append(c.alias(f.name))
    kinds = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for row in df.select(*cols).collect():
        vals = []
        for name, v in zip(df.columns, row):
            if isinstance(kinds[name], (T.TimestampType, T.TimestampNTZType)) and v is not None:
                vals.append(("ts", v))
            else:
                vals.append(_norm(v))
        out.append(tuple(vals))
    return out


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def same_rows(left: list[tuple], right: list[tuple]) -> tuple[bool, str]:
    a = sorted(left, key=repr)
    b = sorted(right, key=repr)
    if a == b:
        return True, ""
    sa, sb = set(map(repr, a)), set(map(repr, b))
    only_a = sorted(sa - sb)[:5]
    only_b = sorted(sb - sa)[:5]
    return False, f"{len(a)} vs {len(b)} rows; spark only {only_a}; sql only {only_b}"
