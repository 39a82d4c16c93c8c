"""The preview of a consumer run and the trace of tasks, on small hand-worked tables."""

import datetime as dt

from noteflow.plans import consumer, traffic

T = [dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 10)]


def test_trace(spark):
    tasks = spark.createDataFrame(
        [("w", "L", 1, None, None, T[1]), ("w", "M", 2, "completed", None, T[2]), ("u", "L", 3, None, None, T[1]),
         ("p", "L", 4, None, None, T[1]), ("a", "L", 5, None, None, T[1]), ("c", "L", 6, None, True, T[1]),
         (None, "L", 7, None, None, T[1])],
        "id string, list_id string, seq long, status string, hidden boolean, fetched_at timestamp")
    notes = spark.createDataFrame([("w", T[4]), ("w", T[3]), ("p", T[5]), (None, T[1])],
                                  "google_task_id string, record_timestamp timestamp")
    sent = spark.createDataFrame(
        [("w", "written", "b", T[6]), ("w", "written", "a", T[5]), ("w", "unrouted", None, T[4]),
         ("u", "unrouted", None, T[4]), (None, "written", "a", T[4])],
        "note_id string, outcome string, destination string, delivered_at timestamp")
    got = {r["task_id"]: r for r in traffic.trace(tasks, notes, sent).collect()}
    assert {k: r["stage"] for k, r in got.items()} == {
        "w": "written", "u": "unrouted", "p": "published", "a": "waiting", "c": "closed", None: "waiting"}
    assert got["w"]["destinations"] == ["a", "b"] and got["u"]["destinations"] == []
    assert got["w"]["list_id"] == "M"
    days = [got["w"][c].day for c in ("fetched_at", "published_at", "written_at")]
    assert days == [2, 4, 6]


def test_preview_entries(spark):
    record = "destination string, topic string, partition int, offset long"
    added = spark.createDataFrame(
        [("a", "t", 1, 0, "x"), ("a", "t", 0, 9, None), ("a", "t", 0, 2, "y"), ("b", "t", 0, 3, "x")],
        f"{record}, google_task_id string")
    written = spark.createDataFrame(
        [("a", "t", 0, 2, None), ("a", "t", 0, 2, None), ("a", "u", 0, 9, "x"), ("c", "t", 0, 3, "x")],
        f"{record}, note_id string")
    got = {(r["destination"], r["position"]): (r["offset"], r["state"])
           for r in consumer.preview_entries(added, written).collect()}
    assert got == {("a", 4): (2, "repeat"), ("a", 5): (9, "new"), ("a", 6): (0, "repeat"), ("b", 1): (3, "new")}
