"""Readers for the tables of a data folder, always with their fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from noteflow import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of folder ``root`` (a Parquet file or folder) with its schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, path: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files of table ``name`` as a stream, with its schema."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread a table scan that arrives in fewer splits than there are cores.

    Meant for a plain scan about to get per-record work (decoding): a table stored as
    one large row group would otherwise be processed by a single task. A large table
    is already split into at least as many partitions as the cluster has cores and is
    returned unchanged. Counting a scan's splits plans it without running anything.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
