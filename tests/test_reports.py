"""Reports over decoded notes, deliveries and tasks, checked against plain Python over
whole tables, and the approximate reports against their error bounds."""

import collections
import datetime as dt
import math
import os

import pyarrow.parquet as pq
import pytest

from noteflow.operators.suggest import holdout_accuracy
from noteflow.plans import consumer as C
from noteflow.plans import tasks as TK
from noteflow.plans import traffic as TR
from tests.test_bruteforce import py_decode, py_defaults, py_parse

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def rows_of(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def day(ts):
    return ts.astimezone(UTC).date()


def decoded(folder):
    for rec in rows_of(folder, "records"):
        reason, obj = py_decode(rec["key"], rec["value"])
        yield rec, reason, obj


def as_dict(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def test_category_daily_volume(spark, folder):
    exp = collections.defaultdict(lambda: [0, set()])
    for rec, reason, obj in decoded(folder):
        if reason or rec["topic"] != "notes.inbound":
            continue
        cat = py_defaults(rec["key"], obj)["category"] or "_default"
        e = exp[(day(rec["timestamp"]), cat)]
        e[0] += 1
        if obj.get("google_task_id") is not None:
            e[1].add(obj["google_task_id"])
    got = as_dict(TR.category_daily_volume(spark, folder), ["day", "category"])
    assert {k: (v["n_notes"], v["n_tasks"]) for k, v in got.items()} == \
        {k: (v[0], len(v[1])) for k, v in exp.items()}


def test_dead_letter_summary(spark, folder):
    exp = collections.defaultdict(list)
    for rec, reason, _ in decoded(folder):
        if reason:
            exp[(rec["topic"], day(rec["timestamp"]), reason)].append(rec)
    got = as_dict(TR.dead_letter_summary(spark, folder), ["topic", "day", "reason"])
    assert set(got) == set(exp)
    for k, recs in exp.items():
        g = got[k]
        assert g["n"] == len(recs)
        assert g["n_partitions"] == len({r["partition"] for r in recs})
        assert g["first_offset"] == min(r["offset"] for r in recs)
        assert g["last_offset"] == max(r["offset"] for r in recs)


def test_resent_notes(spark, folder):
    exp = collections.defaultdict(list)
    for rec, reason, obj in decoded(folder):
        if reason is None and obj.get("google_task_id") is not None:
            exp[obj["google_task_id"]].append(rec)
    exp = {k: v for k, v in exp.items() if len(v) >= 2}
    got = as_dict(TR.resent_notes(spark, folder), ["note_id"])
    assert set(g[0] for g in got) == set(exp)
    for k, recs in exp.items():
        g = got[(k,)]
        assert g["n_records"] == len(recs)
        assert g["n_topics"] == len({r["topic"] for r in recs})
        assert g["n_payloads"] == len({r["value"] for r in recs})
        assert g["first_ts"].astimezone(UTC) == min(r["timestamp"] for r in recs)


def test_route_coverage(spark, folder):
    routes = {r["category"]: r["destination"] for r in rows_of(folder, "routes")}
    exp = collections.Counter()
    for rec, reason, obj in decoded(folder):
        if reason is None:
            exp[py_defaults(rec["key"], obj)["category"]] += 1
    got = as_dict(C.route_coverage(spark, folder), ["category"])
    assert {k[0]: v["n_notes"] for k, v in got.items()} == dict(exp)
    for (cat,), g in got.items():
        if cat is not None and cat in routes:
            status = "own" if routes[cat] else "off"
            dest = routes[cat]
        else:
            status, dest = "fallback", routes.get("_default")
        assert (g["status"], g["destination"]) == (status, dest)


def test_tasks_completed_unpublished(spark, folder):
    published = {obj.get("google_task_id") for _, reason, obj in decoded(folder) if reason is None}
    latest = {}
    for t in rows_of(folder, "tasks"):
        cur = latest.get(t["id"])
        if cur is None or (t["fetched_at"], t["seq"]) > (cur["fetched_at"], cur["seq"]):
            latest[t["id"]] = t
    exp = {i for i, t in latest.items() if t["status"] == "completed" and i not in published}
    got = {r["id"] for r in TR.tasks_completed_unpublished(spark, folder).collect()}
    assert got == exp


def test_skip_written(spark, folder):
    routes = {r["category"]: r["destination"] for r in rows_of(folder, "routes")}
    written = {(d["destination"], d["note_id"]) for d in rows_of(folder, "deliveries")
               if d["outcome"] == "written" and d["note_id"] is not None}
    best = {}
    for rec, reason, obj in decoded(folder):
        if reason or rec["topic"] != "notes.inbound":
            continue
        cat = py_defaults(rec["key"], obj)["category"]
        dest = routes[cat] if cat is not None and cat in routes else routes.get("_default")
        if not dest:
            continue
        nid = obj.get("google_task_id")
        if nid is None:
            nid = f"{rec['topic']}:{rec['partition']}:{rec['offset']}"
        if (dest, nid) in written:
            continue
        order = (rec["timestamp"], rec["partition"], rec["offset"])
        if (dest, nid) not in best or order < best[(dest, nid)][0]:
            best[(dest, nid)] = (order, rec)
    got = as_dict(C.skip_written(spark, folder), ["destination", "id"])
    assert set(got) == set(best)
    for k, (_, rec) in best.items():
        assert (got[k]["partition"], got[k]["offset"]) == (rec["partition"], rec["offset"])


def test_tag_reports(spark, folder):
    latest = {}
    for t in rows_of(folder, "tasks"):
        cur = latest.get(t["id"])
        if cur is None or (t["fetched_at"], t["seq"]) > (cur["fetched_at"], cur["seq"]):
            latest[t["id"]] = t
    freq = collections.defaultdict(lambda: [0, 0, 0])
    pairs = collections.Counter()
    for t in latest.values():
        _, category, tags = py_parse(f"{t['title'] or ''} {t['notes'] or ''}")
        for tag in set(tags):
            freq[tag][0] += 1
        for tag in tags:
            freq[tag][1] += 1
        if category is not None:
            freq[category][2] += 1
        distinct = sorted(set(tags))
        for i, a in enumerate(distinct):
            for b in distinct[i + 1:]:
                pairs[(a, b)] += 1
    got = {r["tag"]: [r["n_tasks"], r["n_mentions"], r["n_category"]]
           for r in TK.tag_frequency(spark, folder).collect()}
    assert got == dict(freq)
    got_pairs = {(r["tag_a"], r["tag_b"]): r["n_tasks"]
                 for r in TK.tag_cooccurrence(spark, folder).collect()}
    assert got_pairs == dict(pairs)
    # Clusters: connected components over pairs used together at least twice.
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for (a, b), n in pairs.items():
        if n >= 2:
            parent.setdefault(a, a)
            parent.setdefault(b, b)
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    comps = collections.defaultdict(list)
    for x in parent:
        comps[find(x)].append(x)
    exp = {x: (min(c), len(c)) for c in comps.values() for x in c}
    got_cl = {r["tag"]: (r["cluster"], r["size"]) for r in TK.tag_clusters(spark, folder).collect()}
    assert got_cl == exp


def test_approx_reports_within_bounds(spark, folder):
    recs = rows_of(folder, "records")
    keys = collections.defaultdict(set)
    counts = collections.Counter()
    for r in recs:
        counts[(r["topic"], r["partition"])] += 1
        if r["key"] is not None:
            keys[(r["topic"], r["partition"])].add(r["key"])
    for r in TR.approx_distinct_keys(spark, folder).collect():
        exact = len(keys[(r["topic"], r["partition"])])
        assert abs(r["est_keys"] - exact) <= 0.05 * exact
        assert r["n_records"] == counts[(r["topic"], r["partition"])]
    sizes = collections.defaultdict(list)
    for r in recs:
        if r["value"] is not None:
            sizes[r["topic"]].append(len(r["value"]))
    for r in TR.approx_value_size_quantiles(spark, folder).collect():
        s = sorted(sizes[r["topic"]])
        n = len(s)
        assert r["n_values"] == n
        lo, hi = (r["q"] - 0.01) * n, (r["q"] + 0.01) * n
        ranks = [i + 1 for i, v in enumerate(s) if v == r["size_bytes"]]
        assert ranks and any(lo <= k <= hi for k in range(ranks[0], ranks[-1] + 1)) or \
            (ranks and ranks[0] <= hi and ranks[-1] >= lo)
    per_topic = collections.Counter(r["topic"] for r in recs)
    key_counts = collections.Counter((r["topic"], r["key"]) for r in recs if r["key"] is not None)
    got = {(r["topic"], r["key"]): r["est_count"] for r in TR.heavy_hitter_keys(spark, folder).collect()}
    for (topic, key), n in key_counts.items():
        share = n / per_topic[topic]
        if share >= 0.01:
            assert (topic, key) in got
        if share < 0.005:
            assert (topic, key) not in got
    for (topic, key), est in got.items():
        assert abs(est - key_counts[(topic, key)]) <= 0.001 * per_topic[topic]


def test_daily_active_within_bounds(spark, folder):
    exact = collections.defaultdict(set)
    notes = collections.Counter()
    for rec, reason, obj in decoded(folder):
        if reason is None and obj.get("google_task_id") is not None:
            exact[day(rec["timestamp"])].add(obj["google_task_id"])
            notes[day(rec["timestamp"])] += 1
    got = {r["day"]: r for r in TR.approx_daily_active_tasks(spark, folder).collect()}
    assert set(got) == set(exact)
    for d, ids in exact.items():
        assert abs(got[d]["est_tasks"] - len(ids)) <= 0.05 * len(ids)
        assert got[d]["n_notes"] == notes[d]


def test_delivery_reports(spark, folder):
    deliveries = rows_of(folder, "deliveries")
    recs = {(r["topic"], r["partition"], r["offset"]): r for r in rows_of(folder, "records")}
    first = {}
    for d in deliveries:
        if d["outcome"] != "written":
            continue
        k = (d["topic"], d["partition"], d["offset"])
        if k not in first or d["delivered_at"] < first[k]["delivered_at"]:
            first[k] = d
    lat = collections.defaultdict(list)
    for k, d in first.items():
        if k in recs:
            delta = d["delivered_at"] - recs[k]["timestamp"]
            lat[d["destination"]].append(delta / dt.timedelta(seconds=1))
    got = as_dict(TR.delivery_latency(spark, folder), ["destination"])
    assert set(k[0] for k in got) == set(lat)
    for dest, xs in lat.items():
        xs.sort()
        g = got[(dest,)]
        n = len(xs)
        assert g["n"] == n
        assert g["p50_seconds"] == pytest.approx(xs[math.ceil(0.5 * n) - 1])
        assert g["p95_seconds"] == pytest.approx(xs[math.ceil(0.95 * n) - 1])
        assert g["max_seconds"] == pytest.approx(xs[-1])
    # Notebook activity: first written attempt per record decides day and destination.
    act = collections.defaultdict(lambda: [0, set(), 0])
    n_written = collections.Counter((d["group_id"], d["topic"], d["partition"], d["offset"])
                                    for d in deliveries if d["outcome"] == "written")
    firsts = {}
    for d in deliveries:
        if d["outcome"] != "written":
            continue
        k = (d["group_id"], d["topic"], d["partition"], d["offset"])
        if k not in firsts or d["delivered_at"] < firsts[k]["delivered_at"]:
            firsts[k] = d
    for k, d in firsts.items():
        a = act[(d["destination"], day(d["delivered_at"]))]
        a[0] += 1
        if d["note_id"] is not None:
            a[1].add(d["note_id"])
        a[2] += n_written[k] - 1
    got = as_dict(TR.notebook_activity(spark, folder), ["destination", "day"])
    assert {k: (v["n_entries"], v["n_notes"], v["n_repeat_attempts"]) for k, v in got.items()} == \
        {k: (v[0], len(v[1]), v[2]) for k, v in act.items()}


def test_suggest_category_beats_majority(spark, medium):
    result = TK.suggest_category(spark, medium)
    acc, base = holdout_accuracy(result)
    assert acc > base
    rows = result.collect()
    labels = {r["label"] for r in rows if r["label"] is not None and not r["holdout"]}
    assert all(r["suggested"] in labels for r in rows)
    assert all(0.0 <= r["confidence"] <= 1.0 for r in rows)
