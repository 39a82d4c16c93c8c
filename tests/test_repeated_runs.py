"""Jobs called again with the same output folder go on where the last run ended."""

import pytest
from pyspark.sql import functions as F

from noteflow.plans import consumer, log_health, producer, tasks
from noteflow.sources import sinks


def rows(spark, path, schema):
    return sorted(map(repr, sinks.read_batches(spark, path, schema).drop("batch").collect()))


@pytest.mark.parametrize("job,table,schema", [
    (producer.publish_task_notes, "log", "topic string, partition int, offset long, value binary"),
    (producer.merge_task_completions, "completions_log", "id string, list_id string"),
    (producer.sync_tasks_to_notebooks, "producer/log", "topic string, partition int, offset long"),
    (consumer.route_notebooks, "outcomes", "topic string, partition int, offset long, outcome string"),
    (consumer.write_notebooks, "index", consumer.INDEX),
    (consumer.quarantine_records, "dead_letters", consumer.DEAD_LETTERS),
    (tasks.split_oversized, "rejected", "seq long, size long, reason string"),
])
def test_second_run_adds_nothing(spark, small, scratch, job, table, schema):
    job(spark, small, out=scratch)
    first = rows(spark, f"{scratch}/{table}", schema)
    job(spark, small, out=scratch)
    assert rows(spark, f"{scratch}/{table}", schema) == first
    assert first or job is tasks.split_oversized


def test_merging_again_keeps_tasks_completed(spark, small, scratch):
    first = producer.merge_task_completions(spark, small, out=scratch)
    again = producer.merge_task_completions(spark, small, out=scratch)
    assert first.where("completed_by_run").count() > 0
    assert sorted(map(repr, first.collect())) == sorted(map(repr, again.collect()))


def test_each_commit_has_its_own_number(spark, small, scratch):
    consumer.route_notebooks(spark, small, out=scratch)
    commits = sinks.read_batches(spark, f"{scratch}/commits", consumer.OWN_COMMITS)
    assert commits.count() == commits.select("commit_seq").distinct().count() > 1


def test_latest_start_returns_what_was_added_since(spark, scratch):
    log = f"{scratch}/root/records.parquet"
    row = spark.range(3).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
                                F.lit(None).cast("binary").alias("key"), F.lit(b"{}").alias("value"),
                                F.lit(None).cast("timestamp").alias("timestamp"))
    row.write.parquet(log)
    args = (spark, f"{scratch}/root", "t", "latest", f"{scratch}/state")
    assert log_health.ingest_log(*args).count() == 0
    row.withColumn("offset", F.col("offset") + 3).write.mode("append").parquet(log)
    assert sorted(r["offset"] for r in log_health.ingest_log(*args).collect()) == [3, 4, 5]
