"""Exact outputs of the publishing, republishing and ingestion jobs, against plain
Python over whole tables."""

import collections
import hashlib
import os

import pyarrow.parquet as pq
import pytest

from noteflow.plans import log_health as LH
from noteflow.plans import producer as P
from tests.test_bruteforce import SPACES, py_parse


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def rows_of(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def md5_mod(data: bytes, n: int) -> int:
    return int(hashlib.md5(data).hexdigest()[:8], 16) % n


def test_publish_task_notes(spark, folder):
    lists = [x for x in rows_of(folder, "task_lists") if x["title"] == "Capture Inbox"]
    got = {r["task_id"]: r for r in P.publish_task_notes(spark, folder).collect()}
    if not lists:
        assert got == {}
        return
    chosen = min(lists, key=lambda x: x["position"])["list_id"]
    latest = {}
    for t in rows_of(folder, "tasks"):
        cur = latest.get(t["id"])
        if cur is None or (t["fetched_at"], t["seq"]) > (cur["fetched_at"], cur["seq"]):
            latest[t["id"]] = t
    latest = {tid: t for tid, t in latest.items() if t["list_id"] == chosen}
    expected = {}
    published = collections.defaultdict(list)
    for tid, t in latest.items():
        if t["status"] == "completed" or t["hidden"] is True:
            continue
        title, notes = t["title"] or "", t["notes"] or ""
        clean, category, tags = py_parse(f"{title} {notes}")
        note = (clean or "Untitled", notes.strip(SPACES), category or "_default", tags)
        if not clean and not notes.strip(SPACES):
            outcome = "skipped"
        elif len(note[0].encode()) + len(note[1].encode()) > 1_000_000:
            outcome = "rejected"
        else:
            outcome = "published"
            published[md5_mod(note[2].encode(), 3)].append((t["seq"], tid))
        expected[tid] = [outcome, *note, None, None]
    for part, items in published.items():
        for offset, (_, tid) in enumerate(sorted(items)):
            expected[tid][5], expected[tid][6] = part, offset
    assert set(got) == set(expected)
    for tid, exp in expected.items():
        g = got[tid]
        assert [g["outcome"], g["title"], g["content"], g["category"], g["tags"], g["partition"],
                g["offset"]] == exp, tid


def test_republish_with_receipts(spark, folder):
    recs = rows_of(folder, "records")
    high = collections.Counter()
    for r in recs:
        if r["topic"] == "notes.inbound":
            high[r["partition"]] = max(high[r["partition"]], r["offset"] + 1)
    source = [r for r in recs if r["topic"] == "notes.retry"]
    expected = {}
    accepted = collections.defaultdict(list)
    for r in source:
        size = len(r["key"] or b"") + len(r["value"] or b"")
        k = (r["partition"], r["offset"])
        if size > 1_000_000:
            expected[k] = (None, None, "too_large")
            continue
        part = md5_mod(r["key"], 6) if r["key"] is not None else r["offset"] % 6
        accepted[part].append(((r["timestamp"], r["partition"], r["offset"]), k))
    for part, items in accepted.items():
        for i, (_, k) in enumerate(sorted(items)):
            expected[k] = (part, high[part] + i, None)
    got = {(r["source_partition"], r["source_offset"]): (r["partition"], r["offset"], r["error"])
           for r in LH.republish_with_receipts(spark, folder).collect()}
    assert got == expected


def test_ingest_task_exports(spark, folder):
    known = {x["list_id"] for x in rows_of(folder, "task_lists")}
    expected = {}
    for t in rows_of(folder, "tasks"):
        if not t["id"]:
            problem = "missing_id"
        elif t["list_id"] not in known:
            problem = "unknown_list"
        elif t["status"] is not None and t["status"] not in ("needsAction", "completed"):
            problem = "bad_status"
        elif t["updated"] is not None and t["fetched_at"] is not None and t["updated"] > t["fetched_at"]:
            problem = "bad_time"
        else:
            problem = None
        expected[t["seq"]] = problem
    got = {}
    for r in P.ingest_task_exports(spark, folder).collect():
        assert r["seq"] not in got
        got[r["seq"]] = r["problem"]
    assert got == expected
