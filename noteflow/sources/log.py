"""Reading one topic of the message log, from its earliest or latest position.

The tested source is a Parquet log (a file or a folder of files with the log
columns). ``latest`` means "records added after the first start": on its first start
a reader saves the bounds (next offset per partition) in its state folder, returns
nothing, and later reads return only records at or beyond those bounds.

A Kafka topic can be read through Spark's Kafka source, which has the same columns;
that path needs the Kafka connector on the classpath and is not exercised by the
tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noteflow import schemas
from noteflow.operators.joins import broadcast_if_small
from noteflow.operators.log import partition_stats
from noteflow.sources import sinks

BOUNDS = "topic string, partition int, high long"


def _parquet(spark, path, streaming):
    reader = spark.readStream if streaming else spark.read
    return reader.schema(schemas.RECORDS).parquet(path)


def saved_bounds(spark: SparkSession, path: str, topic: str, state: str) -> DataFrame:
    """The bounds saved at first start under ``state``, saving them if absent."""
    target = f"{state.rstrip('/')}/start_bounds"
    if sinks.latest_batch(spark, target) is None:
        current = spark.read.schema(schemas.RECORDS).parquet(path).filter(F.col("topic") == topic)
        sinks.write_batch(partition_stats(current).select("topic", "partition", "high"), target, 0)
    return spark.read.schema(BOUNDS).parquet(sinks.batch_path(target, 0))


def read_log(spark: SparkSession, path: str, topic: str, start: str = "earliest",
             streaming: bool = False, state: str | None = None, fmt: str = "parquet",
             options: dict[str, str] | None = None) -> DataFrame:
    """Records of ``topic`` with the fixed log schema, as a batch or a stream.

    ``start`` is ``earliest`` (everything) or ``latest`` (only records added after the
    first start; needs ``state``). Repeated payloads at different offsets are
    distinct records and all appear.
    """
    if start not in ("earliest", "latest"):
        raise ValueError("start must be 'earliest' or 'latest'")
    if fmt == "kafka":
        reader = spark.readStream if streaming else spark.read
        reader = reader.format("kafka").option("subscribe", topic)
        reader = reader.option("startingOffsets", start)
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load().select(*[f.name for f in schemas.RECORDS.fields])
    records = _parquet(spark, path, streaming).filter(F.col("topic") == topic)
    if start == "earliest":
        return records
    if state is None:
        raise ValueError("start 'latest' needs a state folder for the saved bounds")
    bounds = broadcast_if_small(saved_bounds(spark, path, topic, state))
    joined = records.join(bounds, ["topic", "partition"], "left")
    return (joined.filter(F.col("high").isNull() | (F.col("offset") >= F.col("high")))
            .drop("high"))
