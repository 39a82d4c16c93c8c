"""Readers and configuration: task exports in three layouts, routes from YAML, route
validation, and the per-partition order check."""

import collections
import json
import os

import pyarrow.parquet as pq
import pytest

from noteflow.operators.monitor import check_order
from noteflow.plans.common import table
from noteflow.sources.routes import RoutingError, load_routes, routes_from_yaml
from noteflow.sources.tasks import read_tasks


def test_read_task_pages(spark, scratch):
    # Two made-up task-service responses; the second has no items.
    pages = [
        {"list_id": "L1", "fetched_at": "2024-01-02T03:04:05.123Z",
         "items": [{"id": "a", "seq": 1, "title": "x #t", "status": "needsAction"},
                   {"id": "b", "seq": 2, "notes": "n", "hidden": True}]},
        {"list_id": "L2", "fetched_at": "2024-01-03T00:00:00Z"},
    ]
    path = os.path.join(scratch, "pages.json")
    with open(path, "w") as f:
        f.write("\n".join(json.dumps(p) for p in pages))
    rows = read_tasks(spark, path, "pages").orderBy("seq").collect()
    assert [(r["id"], r["list_id"], r["seq"], r["hidden"]) for r in rows] == \
        [("a", "L1", 1, None), ("b", "L1", 2, True)]
    assert rows[0]["fetched_at"] is not None
    assert read_tasks(spark, path, "pages").columns == [
        "id", "list_id", "seq", "status", "hidden", "title", "notes", "updated", "fetched_at"]


def test_read_tasks_json_and_parquet_agree(spark, medium, scratch):
    src = table(spark, medium, "tasks")
    src.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(f"{scratch}/json")
    a = read_tasks(spark, f"{scratch}/json", "json")
    b = read_tasks(spark, os.path.join(medium, "tasks.parquet"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_routes_from_yaml_and_validation(spark):
    # A made-up configuration in the shape of the consumer's settings file.
    text = """
kafka:
  topic: notes.inbound
routing:
  lyrics: "/notes/lyrics.md"
  Lyrics: "/notes/lyrics-caps.md"
  "": "/notes/empty.md"
  _default: "/notes/inbox.md"
"""
    routes = load_routes(routes_from_yaml(spark, text)).collect()
    got = {r["category"]: (r["destination"], r["enabled"], r["is_default"]) for r in routes}
    assert got == {"lyrics": ("/notes/lyrics.md", True, False),
                   "Lyrics": ("/notes/lyrics-caps.md", True, False),
                   "": ("/notes/empty.md", True, False),
                   "_default": ("/notes/inbox.md", True, True)}
    with pytest.raises(RoutingError):
        load_routes(routes_from_yaml(spark, "routing:\n  a: \n  _default: x\n"))
    dup = spark.createDataFrame([("a", "x"), ("a", "y")], "category string, destination string")
    with pytest.raises(RoutingError):
        load_routes(dup)


def test_yaml_words_are_kept_as_written(spark):
    text = "routing:\n  no: 012\n  1.50: on\n  'null': yes\n  2024-01-01: \"\"\n"
    got = {r["category"]: r["destination"] for r in routes_from_yaml(spark, text).collect()}
    assert got == {"no": "012", "1.50": "on", "null": "yes", "2024-01-01": ""}


def test_check_order_by_partition(spark, medium):
    recs = pq.read_table(os.path.join(medium, "records.parquet")).to_pylist()
    per = collections.defaultdict(list)
    for r in recs:
        per[(r["topic"], r["partition"])].append(r)
    expected = {}
    for k, rs in per.items():
        rs.sort(key=lambda r: r["offset"])
        bad = sum(1 for a, b in zip(rs, rs[1:]) if b["timestamp"] < a["timestamp"])
        expected[k] = (len(rs), bad)
    got = {(r["topic"], r["partition"]): (r["n_records"], r["n_violations"])
           for r in check_order(table(spark, medium, "records"), chunk=7, by="partition").collect()}
    assert got == expected
