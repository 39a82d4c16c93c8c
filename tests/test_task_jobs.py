"""Task-side reports and end-to-end runs against plain-Python versions of the rules."""

import collections
import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from noteflow.plans import consumer as C
from noteflow.plans import log_health as LH
from noteflow.plans import producer as P
from noteflow.plans import tasks as TK
from tests.test_bruteforce import SPACES, py_decode, py_entry, py_parse

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def rows_of(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def latest(tasks):
    out = {}
    for t in tasks:
        cur = out.get(t["id"])
        if cur is None or (t["fetched_at"], t["seq"]) > (cur["fetched_at"], cur["seq"]):
            out[t["id"]] = t
    return out


def pending(t):
    return t["status"] != "completed" and t["hidden"] is not True


def dropped(t):
    clean, _, _ = py_parse(f"{t['title'] or ''} {t['notes'] or ''}")
    return not clean and not (t["notes"] or "").strip(SPACES)


def test_list_status_summary(spark, folder):
    names = {x["list_id"]: x["title"] for x in rows_of(folder, "task_lists")}
    exp = collections.Counter()
    for t in latest(rows_of(folder, "tasks")).values():
        state = "hidden" if t["hidden"] is True else (
            "completed" if t["status"] == "completed" else "pending")
        _, category, _ = py_parse(f"{t['title'] or ''} {t['notes'] or ''}")
        exp[(t["list_id"], state, category is not None)] += 1
    got = {(r["list_id"], r["state"], r["tagged"]): (r["title"], r["n_tasks"])
           for r in TK.list_status_summary(spark, folder).collect()}
    assert got == {k: (names.get(k[0]), n) for k, n in exp.items()}


def test_pending_backlog(spark, folder):
    names = {x["list_id"]: x["title"] for x in rows_of(folder, "task_lists")}
    exp = collections.defaultdict(list)
    for t in latest(rows_of(folder, "tasks")).values():
        if pending(t):
            exp[t["list_id"]].append(t)
    got = {r["list_id"]: r for r in TK.pending_backlog(spark, folder).collect()}
    assert set(got) == set(exp)
    for lid, ts in exp.items():
        g = got[lid]
        assert (g["title"], g["n_pending"], g["n_empty"]) == \
            (names.get(lid), len(ts), sum(dropped(t) for t in ts))
        assert g["oldest_updated"].astimezone(UTC) == min(t["updated"] for t in ts)


def test_lag_over_time(spark, medium):
    recs = rows_of(medium, "records")
    commits = {c["commit_seq"]: c for c in rows_of(medium, "offset_commits")
               if c["group_id"] == "notebook-writer"}
    got = collections.defaultdict(dict)
    for r in LH.lag_over_time(spark, medium).collect():
        got[(r["topic"], r["partition"])][r["hour_end"].astimezone(UTC)] = (r["high"], r["position"], r["lag"])
    parts = {(c["topic"], c["partition"]) for c in commits.values()}
    assert set(got) == parts
    hour = dt.timedelta(hours=1)
    for tp in parts:
        rs = [r for r in recs if (r["topic"], r["partition"]) == tp]
        cs = [c for c in commits.values() if (c["topic"], c["partition"]) == tp]
        times = [r["timestamp"] for r in rs] + [c["committed_at"] for c in cs]
        lo, hi = min(times), max(times)
        e = lo.replace(minute=0, second=0, microsecond=0) + hour
        end = hi if hi == hi.replace(minute=0, second=0, microsecond=0) else \
            hi.replace(minute=0, second=0, microsecond=0) + hour
        expected = {}
        while e <= end:
            high = max((r["offset"] for r in rs if r["timestamp"] < e), default=-1) + 1
            before = [c for c in cs if c["committed_at"] < e]
            pos = max(before, key=lambda c: c["commit_seq"])["offset"] + 1 if before else 0
            expected[e] = (high, pos, max(high - pos, 0))
            e += hour
        assert got[tp] == expected


def test_sync_tasks_to_notebooks(spark, folder):
    routes = {r["category"]: r["destination"] for r in rows_of(folder, "routes")}
    outcome = {r["task_id"]: r for r in P.publish_task_notes(spark, folder).collect()}
    got = {r["task_id"]: r for r in P.sync_tasks_to_notebooks(spark, folder).collect()}
    published = {k for k, v in outcome.items() if v["outcome"] == "published"}
    assert set(got) == published
    tasks = latest(rows_of(folder, "tasks"))
    for tid in published:
        t = tasks[tid]
        o = outcome[tid]
        dest = routes.get(o["category"], routes.get("_default")) if o["category"] in routes \
            else routes.get("_default")
        g = got[tid]
        if not dest:
            assert (g["outcome"], g["destination"], g["entry"]) == ("unrouted", None, None)
            continue
        ts = t["fetched_at"].astimezone(UTC).isoformat()
        note = {"title": o["title"], "content": o["content"], "tags": o["tags"], "timestamp": ts}
        assert (g["outcome"], g["destination"]) == ("written", dest)
        assert g["entry"] == py_entry(note, "unused")


def test_run_counts_add_up(spark, medium):
    counts = P.run_counts(spark, medium).collect()
    producer = sum(r["n"] for r in counts if r["stage"] == "producer")
    consumer = sum(r["n"] for r in counts if r["stage"] == "consumer")
    assert producer == P.publish_task_notes(spark, medium).count()
    assert consumer == C.route_notebooks(spark, medium).count()
    assert all(r["reason"] is None for r in counts if r["outcome"] != "quarantined")


def test_merge_task_completions(spark, medium):
    merged = {r["id"]: r for r in P.merge_task_completions(spark, medium).collect()}
    outcome = {r["task_id"]: r["outcome"] for r in P.publish_task_notes(spark, medium).collect()}
    tasks = latest(rows_of(medium, "tasks"))
    assert set(merged) == set(tasks)
    for tid, t in tasks.items():
        done = outcome.get(tid) in ("published", "skipped")
        assert merged[tid]["completed_by_run"] is done
        assert merged[tid]["status"] == ("completed" if done else t["status"])
    # Merging the same outcomes again changes nothing.
    again = P.merge_completions(spark.createDataFrame([m.asDict() for m in merged.values()]),
                                P.publish_task_notes(spark, medium))
    assert {r["id"]: r["status"] for r in again.collect()} == \
        {k: v["status"] for k, v in merged.items()}


def test_encode_and_split_on_table(spark, folder):
    enc = {r["seq"]: r for r in TK.encode_notes(spark, folder).collect()}
    notes = {r["seq"]: r for r in TK.build_notes(spark, folder).collect()}
    sizes = {r["seq"]: r for r in TK.split_oversized(spark, folder).collect()}
    assert set(enc) == set(notes) == set(sizes)
    for seq, n in notes.items():
        value = json.loads(enc[seq]["value"].decode("utf-8"))
        assert value == {k: n[k] for k in ("title", "content", "category", "tags", "source",
                                           "timestamp", "google_task_id")}
        assert enc[seq]["key"] == n["category"].encode("utf-8")
        assert py_decode(enc[seq]["key"], enc[seq]["value"])[0] is None
        size = len(n["category"].encode()) + len(json.dumps(value, ensure_ascii=False,
                                                            separators=(",", ":")).encode())
        assert sizes[seq]["size"] == size
        assert sizes[seq]["accepted"] is (size <= 1_000_000)


def test_lag_forecast(spark, medium):
    history = collections.defaultdict(list)
    for r in LH.lag_over_time(spark, medium).collect():
        history[(r["topic"], r["partition"])].append(r)
    got = {(r["topic"], r["partition"]): r for r in LH.lag_forecast(spark, medium).collect()}
    assert set(got) == set(history)
    for k, rows in history.items():
        rows.sort(key=lambda r: r["hour_end"])
        lastrow = rows[-1]
        i = len(rows) - 1
        j = max(0, i - 24)
        hours = i - j
        rate = (lastrow["position"] - rows[j]["position"]) / hours if hours else None
        g = got[k]
        assert g["lag"] == lastrow["lag"] and g["hour_end"] == lastrow["hour_end"]
        assert g["rate_per_hour"] == (pytest.approx(rate) if rate is not None else None)
        if lastrow["lag"] == 0:
            assert g["hours_to_clear"] == 0.0
        elif rate and rate > 0:
            assert g["hours_to_clear"] == pytest.approx(lastrow["lag"] / rate)
        else:
            assert g["hours_to_clear"] is None
