"""Writers: the log, notebooks, and append-only job tables.

Every write of a batch goes to a folder named by its zero-padded batch id and
overwrites only that folder, so replaying a batch rewrites the same output and leaves
the others alone; readers take batch folders in name order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from noteflow import schemas

BATCH_DIGITS = 12


def batch_name(batch_id: int) -> str:
    return f"batch={batch_id:0{BATCH_DIGITS}d}"


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{batch_name(batch_id)}"


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> str:
    """Overwrite the folder of one batch under ``root`` and return its path."""
    path = batch_path(root, batch_id)
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_once(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> str:
    """Write one batch under ``root`` unless it is there already, and return its path.

    The rows are staged in a hidden folder and renamed into place, so a reader (a stream that
    follows ``root``, for one) sees a whole batch or none, and a replay never changes a batch
    that others may have read. The rename is atomic on HDFS and local disks.
    """
    spark = df.sparkSession
    path = batch_path(root, batch_id)
    if path_exists(spark, path):
        return path
    staged = f"{root.rstrip('/')}/_staged/{batch_name(batch_id)}-{uuid.uuid4().hex[:12]}"
    writer = df.write.format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(staged)
    jvm = spark.sparkContext._jvm
    source, target = jvm.org.apache.hadoop.fs.Path(staged), jvm.org.apache.hadoop.fs.Path(path)
    fs = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(source, target):
        raise OSError(f"could not move {staged} to {path}")
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` if it is missing."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)


def read_batches(spark: SparkSession, root: str, schema, before: int | None = None) -> DataFrame:
    """All batches written under ``root`` (optionally only those before ``before``).

    Adds ``batch``, a partition column, so folders of other batches are not read. Returns an
    empty frame when nothing was written yet.
    """
    fields = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    fields = StructType([f for f in fields if f.name != "batch"]).add("batch", "long")
    if not path_exists(spark, root):
        return spark.createDataFrame([], fields)
    df = spark.read.schema(fields).option("basePath", root).parquet(root)
    return df if before is None else df.filter(F.col("batch") < before)


def latest_batch(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """Path of the newest complete batch folder under ``root`` (by batch id), or None.
    With ``before``, only batches of smaller id count.

    A folder counts once its write has committed (Spark's ``_SUCCESS`` marker), so a
    reader never sees a batch that is still being written.
    """
    if not path_exists(spark, root):
        return None
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(st.getPath().getName() for st in fs.listStatus(base)
                   if st.isDirectory() and st.getPath().getName().startswith("batch=")
                   and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")))
    if before is not None:
        names = [n for n in names if int(n.split("=", 1)[1]) < before]
    return f"{root.rstrip('/')}/{names[-1]}" if names else None


def next_batch(spark: SparkSession, root: str) -> int:
    """The id after the newest complete batch under ``root``; 0 for the first."""
    path = latest_batch(spark, root)
    return 0 if path is None else int(path.rsplit("=", 1)[1]) + 1


def append_new(rows: DataFrame, root: str, keys: list[str]) -> None:
    """Append, as one batch, the rows whose ``keys`` no earlier batch under ``root`` has."""
    spark = rows.sparkSession
    known = read_batches(spark, root, rows.schema).select(*keys)
    write_batch(rows.join(known, keys, "left_anti").select(*rows.columns), root, next_batch(spark, root))


def publish(records: DataFrame, log_root: str, batch_id: int) -> str:
    """Append keyed, numbered records to a Parquet log as one batch.

    ``records`` has the log columns (``topic, partition, offset, key, value,
    timestamp``); the batch is laid out by topic and partition, so readers prune on
    both. The batch appears whole, and a replay leaves it as it is: consumers may have
    read it.
    """
    cols = [f.name for f in schemas.RECORDS.fields]
    return write_once(records.select(*cols), log_root, batch_id, partition_by=["topic", "partition"])


NEXT_OFFSETS = "topic string, partition int, high long"


def next_offsets(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """``topic, partition, high``: the next offset of each log partition that has records.

    Kept beside the log by ``save_next_offsets``, so publishing reads no log record.
    """
    path = latest_batch(spark, root, before)
    if path is None:
        return spark.createDataFrame([], NEXT_OFFSETS)
    return spark.read.schema(NEXT_OFFSETS).parquet(path)


def save_next_offsets(published: DataFrame, root: str, batch_id: int) -> str:
    """Write the next offsets after a batch of ``published`` records (topic, partition, offset)."""
    ends = published.select("topic", "partition", (F.col("offset") + 1).alias("high"))
    known = next_offsets(published.sparkSession, root, before=batch_id)
    return write_batch(ends.unionByName(known).groupBy("topic", "partition").agg(F.max("high").alias("high"))
                       .coalesce(1), root, batch_id)


def publish_kafka(records: DataFrame, servers: str, topic: str, acks: str = "all",
                  options: dict[str, str] | None = None) -> None:
    """Send keyed records to a Kafka topic with Spark's Kafka sink.

    ``records`` has ``key, value`` (bytes) and optionally ``partition``; ``acks`` is the
    producer acknowledgement level. Needs the Kafka connector on the classpath; the
    broker assigns offsets, so receipts come from reading the topic back.
    """
    cols = [c for c in ("key", "value", "partition") if c in records.columns]
    writer = (records.select(*cols).write.format("kafka")
              .option("kafka.bootstrap.servers", servers).option("topic", topic)
              .option("kafka.acks", acks))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def read_log_batches(spark: SparkSession, log_root: str, before: int | None = None) -> DataFrame:
    """The records of a Parquet log written by ``publish``."""
    return read_batches(spark, log_root, schemas.RECORDS, before)


NOTEBOOK_ORDER = ["destination", "partition", "offset"]


def write_notebooks(entries: DataFrame, root: str, batch_id: int,
                    n_files: int | None = None) -> str:
    """Append rendered entries to each destination's notebook as one batch.

    ``entries`` has ``destination, partition, offset, entry``. The batch is written
    as text under ``batch=<id>/destination=<name>/``, range-partitioned and sorted by
    destination and log position, so reading a notebook's files in name order gives
    its entries in log order. The text writer ends each row with a line feed, so the
    final line feed of each entry is left to it.
    """
    body = F.expr("substring(entry, 1, length(entry) - 1)")
    if n_files is None:
        n_files = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (entries.repartitionByRange(n_files, *NOTEBOOK_ORDER)
               .sortWithinPartitions(*NOTEBOOK_ORDER)
               .select("destination", body.alias("value")))
    return write_batch(ordered, root, batch_id, fmt="text", partition_by=["destination"])


def read_notebook_texts(spark: SparkSession, root: str) -> DataFrame:
    """``destination, text`` of every notebook written under ``root``: its files read
    whole and concatenated in path order (batches, then parts)."""
    files = (spark.read.schema("value string, batch string, destination string")
             .option("basePath", root).text(root, wholetext=True)
             .withColumn("path", F.input_file_name()))
    return files.groupBy("destination").agg(
        F.expr("listagg(value, '') WITHIN GROUP (ORDER BY batch, path)").alias("text"))
