"""Small hand-made inputs for cases that the larger tables lack."""

import datetime as dt

from noteflow import schemas
from noteflow.functions.timeutil import iso_utc, utc_day
from noteflow.operators.monitor import lag_over_time
from noteflow.operators.tags import tag_clusters
from noteflow.plans.producer import current_pending
from noteflow.sources.routes import load_routes

UTC = dt.timezone.utc


def test_long_chain_of_tags_is_one_cluster(spark):
    order = [0, *range(499, 0, -1)]
    pairs = [(*sorted((f"t{a:03}", f"t{b:03}")), 2) for a, b in zip(order, order[1:])]
    pairs += [("x", "y", 2), ("x", "z", 1)]
    rows = tag_clusters(spark.createDataFrame(pairs, "tag_a string, tag_b string, n_tasks bigint")).collect()
    assert {(r["cluster"], r["size"]) for r in rows} == {("t000", 500), ("x", 2)}
    assert len(rows) == 502


def test_many_routes_load(spark):
    routes = spark.range(100_001).selectExpr("cast(id as string) as category", "'n.md' as destination")
    assert load_routes(routes).count() == 100_001


def test_moved_tasks_count_where_they_are_now(spark):
    day = [dt.datetime(2024, 1, d, tzinfo=UTC) for d in (1, 2)]
    lists = spark.createDataFrame([("a", "Inbox", 0, day[0]), ("b", "Later", 1, day[0])],
                                  schemas.TABLES["task_lists"])

    def row(task, place, seq, at):
        values = {"id": task, "list_id": place, "seq": seq, "status": "needsAction", "hidden": False,
                  "title": task, "notes": None, "updated": at, "fetched_at": at}
        return tuple(values[f.name] for f in schemas.TABLES["tasks"])

    tasks = spark.createDataFrame([row("left", "a", 1, day[0]), row("left", "b", 2, day[1]),
                                   row("came", "b", 3, day[0]), row("came", "a", 4, day[1])],
                                  schemas.TABLES["tasks"])
    assert [r["id"] for r in current_pending(tasks, lists, "Inbox").collect()] == ["came"]


def test_partition_with_events_only_on_one_whole_hour(spark):
    hour = dt.datetime(2024, 1, 1, 5, tzinfo=UTC)
    records = spark.createDataFrame([("t", 0, 0, None, None, hour), ("t", 1, 0, None, None, hour),
                                     ("t", 1, 1, None, None, hour + dt.timedelta(minutes=90))],
                                    "topic string, partition int, offset bigint, key binary, value binary, "
                                    "timestamp timestamp")
    commits = spark.createDataFrame([("g", "t", 0, 0, 1, hour), ("g", "t", 1, 0, 2, hour)],
                                    "group_id string, topic string, partition int, offset bigint, "
                                    "commit_seq bigint, committed_at timestamp")
    rows = lag_over_time(records, commits, "g").orderBy("hour_end").collect()
    assert [(r["partition"], r["high"], r["position"], r["lag"]) for r in rows] == [(1, 1, 1, 0), (1, 2, 1, 1)]


def test_utc_text_when_clocks_go_back(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        at = spark.range(1).selectExpr("timestamp_micros(1730615400000001) as at")
        row = at.select(iso_utc("at").alias("text"), utc_day("at").alias("day")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("2024-11-03T06:30:00.000001+00:00", dt.date(2024, 11, 3))
