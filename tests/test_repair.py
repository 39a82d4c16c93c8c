"""Recovering lost notes, rebuilding notebooks from a configuration file, scheduled runs and the archive."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from noteflow import schemas
from noteflow.plans import archive, producer, repair
from noteflow.plans.common import table
from noteflow.sources import sinks
from noteflow.sources.routes import RoutingError


def at(hour):
    return dt.datetime(2024, 1, 1, hour, tzinfo=dt.timezone.utc)


def record(offset, hour, partition=0, value=None, **note):
    """A made-up log record."""
    body = value if value is not None else json.dumps(note).encode()
    return ("t", partition, offset, b"x", bytearray(body), at(hour))


def records(spark, rows):
    return spark.createDataFrame(rows, schemas.RECORDS)


def outcomes(df):
    return {(r["partition"], r["offset"]): r["outcome"] for r in df.collect()}


def test_recover_writes_what_notebooks_lack_and_then_nothing(spark, scratch):
    log = records(spark, [
        record(0, 1, google_task_id="held", category="x"), record(1, 5, google_task_id="new", category="x"),
        record(2, 2, google_task_id="new", category="x"), record(3, 3, category="x"), record(4, 3, category="x"),
        record(5, 4, value=b"{"), record(6, 4, category="off"), record(7, 4, google_task_id="sent", category="x"),
        record(8, 4, google_task_id="ahead", category="x")])
    routes = spark.createDataFrame([("x", "x.md"), ("off", "")], schemas.ROUTES)
    sent = [("w", "t", 0, 7, 1, "written", "x.md", "sent", at(6)), ("other", "u", 0, 0, 1, "written", "x.md", "held", at(6)),
            ("other", "u", 0, 1, 1, "written", "y.md", "new", at(6))]
    deliveries = spark.createDataFrame(sent, schemas.DELIVERIES)
    commits = spark.createDataFrame([("w", "t", 0, 7, 1, at(7))], schemas.OFFSET_COMMITS)
    found = repair.recover(spark, log, routes, deliveries, commits, scratch, "w")
    assert outcomes(found) == {(0, 0): "present", (0, 1): "present", (0, 2): "written", (0, 3): "written",
                               (0, 4): "written", (0, 5): "quarantined", (0, 6): "unrouted"}
    assert {r["offset"] for r in found.where("entry is not null").collect()} == {2, 3, 4}
    text = sinks.read_notebook_texts(spark, f"{scratch}/notebooks").collect()[0]["text"]
    assert text.count("## Untitled") == 3
    assert repair.recover(spark, log, routes, deliveries, commits, scratch, "w").count() == 0


CONFIG = """kafka:
  topic: "t"
  consumer_group: rebuild
  auto_offset_reset: earliest
routing:
  x: a.md
  no: 012
  "": empty.md
  off: ""
  _default: on
"""


def config(spark, path, text):
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)
    return path


def test_rebuild_follows_its_configuration_file(spark, scratch):
    log = records(spark, [
        record(0, 3, google_task_id="a", category="x", title="later"),
        record(0, 2, 1, google_task_id="a", category="x", title="first"), record(1, 4, category="no"),
        record(2, 4, category=""), record(3, 4, category="off"), record(4, 4, category="?"), record(5, 4, value=b"]"),
        record(6, 1, google_task_id="b", category="x")]).unionAll(
        records(spark, [record(9, 1, category="x")]).withColumn("topic", F.lit("other")))
    path = config(spark, f"{scratch}/config", CONFIG)

    def rebuilt():
        got = repair.rebuild(spark, log, path, scratch)
        return sorted((r["destination"], r["position"], r["id"], r["partition"], r["offset"]) for r in got.collect())

    first = rebuilt()
    assert first == [("012", 1, "t:0:1", 0, 1), ("a.md", 1, "b", 0, 6), ("a.md", 2, "a", 1, 0),
                     ("empty.md", 1, "t:0:2", 0, 2), ("on", 1, "t:0:4", 0, 4)]
    before = repair.current_notebooks(spark, scratch)
    assert rebuilt() == first
    after = repair.current_notebooks(spark, scratch)
    assert before != after
    texts = [sorted(map(tuple, spark.read.text(p, wholetext=True).select("destination", "value").collect()), key=str)
             for p in (before, after)]
    assert texts[0] == texts[1] and len(texts[0]) >= 4
    assert sinks.read_batches(spark, f"{scratch}/dead_letters", "offset long").where("batch = 0").collect()[0][0] == 5


def test_rebuild_needs_topic_and_destinations(spark, scratch):
    log = records(spark, [])
    with pytest.raises(RoutingError):
        repair.rebuild(spark, log, config(spark, f"{scratch}/a", "routing: {x: a.md}"), scratch)
    with pytest.raises(RoutingError):
        repair.rebuild(spark, log, config(spark, f"{scratch}/b", CONFIG.replace("on", "")), scratch)


def test_scheduled_runs_add_nothing_when_repeated(spark, small, scratch):
    first = producer.scheduled_task_sync(spark, small, out=scratch)
    rows = sorted(map(repr, first.collect()))
    assert len({r["run_at"] for r in first.collect()}) > 1
    assert first.where("outcome != 'rejected'").groupBy("task_id").count().where("count > 1").count() == 0
    again = producer.scheduled_task_sync(spark, small, producer.SCHEDULE[-1:], out=scratch)
    assert sorted(map(repr, again.collect())) == rows
    with pytest.raises(ValueError):
        producer.scheduled_task_sync(spark, small, out=scratch)


def test_archive_does_not_depend_on_how_the_log_is_cut(spark, medium, scratch):
    log = table(spark, medium, "records")
    whole = sorted(map(repr, archive.archive_records(log, f"{scratch}/whole").collect()))
    late = archive.archive_records(log.where("offset % 3 = 1"), f"{scratch}/parts")
    assert 0 < late.count() < len(whole)
    archive.archive_records(log.where("offset % 3 != 0"), f"{scratch}/parts")
    parts = archive.archive_records(log.where("offset % 3 = 0"), f"{scratch}/parts")
    assert sorted(map(repr, parts.collect())) == whole
    # What has left the log stays.
    assert archive.archive_records(log.where("offset < 5"), f"{scratch}/parts").count() == len(whole)


def test_archive_keeps_the_latest_record_of_each_note(spark, scratch):
    log = records(spark, [
        record(0, 1, google_task_id="a", title="old", timestamp="2024-01-01T10:00:00.5+02:00"),
        record(1, 3, google_task_id="a", title="new", timestamp="2024-02-30T10:00:00+00:00"),
        record(2, 3, google_task_id="a", title="newest", timestamp="2024-01-01T10:00:00.5+02:00"),
        record(3, 2, google_task_id="a", title="late"), record(4, 2, timestamp="2024-01-01 10:00"), record(5, 2, value=b"")])
    got = {r["note_id"]: r for r in archive.archive_records(log, scratch).collect()}
    assert set(got) == {"a", "t:0:4"}
    assert (got["a"]["title"], got["a"]["offset"], got["t:0:4"]["noted_at"]) == ("newest", 2, None)
    assert got["a"]["first_seen"] < got["a"]["last_seen"]
    assert archive.archive_records(log.where("offset = 1"), scratch).where("title = 'newest'").count() == 1
