"""Reading exported task fetches with the fixed task schema.

Three layouts are read, as a batch or as a stream:

``parquet``  rows with the task columns;
``json``     one JSON object per line with the task columns;
``pages``    one task-service response per line, ``{"list_id": ..., "fetched_at": ...,
             "items": [{"id": ..., "title": ..., ...}, ...]}``. A response with no
             ``items`` gives no rows; every page is read (no page limit).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from noteflow import schemas

ITEM = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("hidden", T.BooleanType()),
    T.StructField("title", T.StringType()), T.StructField("notes", T.StringType()),
    T.StructField("updated", T.TimestampType()),
])

PAGE = T.StructType([
    T.StructField("list_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("items", T.ArrayType(ITEM)),
])


# Export times: ISO 8601 with an optional fraction of up to six digits and a zone.
JSON_TIME = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]"


def read_tasks(spark: SparkSession, path: str, fmt: str = "parquet",
               streaming: bool = False) -> DataFrame:
    """Task rows from exported files at ``path``, never inferring a schema."""
    reader = spark.readStream if streaming else spark.read
    if fmt in ("json", "pages"):
        reader = reader.option("timestampFormat", JSON_TIME)
    if fmt == "parquet":
        return reader.schema(schemas.TASKS).parquet(path)
    if fmt == "json":
        return reader.schema(schemas.TASKS).option("mode", "PERMISSIVE").json(path)
    if fmt == "pages":
        pages = reader.schema(PAGE).json(path)
        items = pages.select("list_id", "fetched_at", F.explode("items").alias("t"))
        return items.select(
            F.col("t.id").alias("id"), "list_id", F.col("t.seq").alias("seq"),
            F.col("t.status").alias("status"), F.col("t.hidden").alias("hidden"),
            F.col("t.title").alias("title"), F.col("t.notes").alias("notes"),
            F.col("t.updated").alias("updated"), "fetched_at")
    raise ValueError(f"unknown task export format {fmt!r}")
