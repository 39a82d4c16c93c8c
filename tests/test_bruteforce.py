"""Decoding, tag parsing, note building, routing and rendering over whole tables,
checked row by row against plain-Python versions of the same rules."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest
import regex

from noteflow.plans import consumer as C
from noteflow.plans import tasks as TK

WORD = r"[\p{L}\p{N}_]"
SPACE = "[\t\n\x0b\x0c\r\x1c-\x1f\x85\\p{Zs}\\p{Zl}\\p{Zp}]"
SPACES = "".join(c for c in map(chr, range(0x110000)) if regex.match(SPACE, c))
WORD_SIGN, SPACE_SIGN = regex.compile(WORD), regex.compile(SPACE)


def py_parse(text):
    """Read the text sign by sign; a # before a word sign begins a tag and drops it."""
    kept, tags, at = [], [], 0
    while at < len(text):
        end = at + 1
        if text[at] == "#":
            while end < len(text) and WORD_SIGN.match(text[end]):
                end += 1
        if end > at + 1:
            tags.append(text[at + 1:end].lower())
            while kept and SPACE_SIGN.match(kept[-1]):
                kept.pop()
        else:
            kept.append(text[at])
        at = end
    return "".join(kept).strip(SPACES), next(iter(tags), None), tags


class Reject(ValueError):
    pass


def _no_constants(name):
    raise Reject(name)


def py_decode(key, value):
    """The decoding rules, written directly with Python's json module."""
    if value is None:
        return "null_value", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None
    try:
        obj = json.loads(text, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return "bad_json", None
    if key is not None:
        try:
            key.decode("utf-8")
        except UnicodeDecodeError:
            return "bad_key", None
    if not isinstance(obj, dict):
        return "not_object", None
    tags = obj.get("tags")
    bad = (("title" in obj and not isinstance(obj["title"], str))
           or ("content" in obj and not isinstance(obj["content"], str))
           or ("category" in obj and isinstance(obj["category"], (list, dict)))
           or ("tags" in obj and tags is not None
               and not (isinstance(tags, list) and all(isinstance(t, str) for t in tags)))
           or ("timestamp" in obj and obj["timestamp"] is not None
               and not isinstance(obj["timestamp"], str)))
    if bad:
        return "bad_field", None
    return None, obj


def py_defaults(key, obj):
    key_text = key.decode("utf-8") if key is not None else None
    if "category" in obj:
        cat = obj["category"]
        if cat is not None and not isinstance(cat, str):
            cat = json.dumps(cat)
    else:
        cat = key_text if key_text else "_default"
    return {"title": obj.get("title", "Untitled"), "content": obj.get("content", ""),
            "category": cat, "tags": obj.get("tags"), "timestamp": obj.get("timestamp")}


def py_entry(note, now):
    """The blocks of an entry, each followed by an empty line, closed by a rule."""
    blocks = ["\n## " + note["title"], "*" + (note["timestamp"] or now) + "*"]
    if note["tags"]:
        blocks.append("Tags: #" + ", #".join(note["tags"]))
    if note["content"] and note["content"].strip(SPACES) != note["title"].strip(SPACES):
        blocks.append(note["content"])
    return "\n\n".join([*blocks, "---\n"])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def rows_of(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def test_decode_records(spark, folder):
    got = {(r["topic"], r["partition"], r["offset"]): r
           for r in C.decode_records(spark, folder).collect()}
    records = rows_of(folder, "records")
    assert len(got) == len(records)
    for rec in records:
        reason, obj = py_decode(rec["key"], rec["value"])
        row = got[(rec["topic"], rec["partition"], rec["offset"])]
        assert row["reason"] == reason, (rec["value"][:200] if rec["value"] else None)
        if reason is None:
            assert row["title"] == obj.get("title")
            assert row["content"] == obj.get("content")
            assert row["tags"] == obj.get("tags")
            assert row["timestamp"] == obj.get("timestamp")
            state = "absent" if "category" not in obj else (
                "null" if obj["category"] is None else "value")
            assert row["category_state"] == state


def test_render_entries(spark, folder):
    got = {(r["topic"], r["partition"], r["offset"]): r["entry"]
           for r in C.render_entries(spark, folder).collect()}
    n = 0
    for rec in rows_of(folder, "records"):
        reason, obj = py_decode(rec["key"], rec["value"])
        if reason is not None:
            continue
        note = py_defaults(rec["key"], obj)
        assert got[(rec["topic"], rec["partition"], rec["offset"])] == \
            py_entry(note, "2024-04-01 00:00")
        n += 1
    assert n == len(got)


def test_route_notes(spark, folder):
    routes = {r["category"]: r["destination"] for r in rows_of(folder, "routes")}
    got = {(r["topic"], r["partition"], r["offset"]): r for r in C.route_notes(spark, folder).collect()}
    for rec in rows_of(folder, "records"):
        reason, obj = py_decode(rec["key"], rec["value"])
        if reason is not None:
            continue
        cat = py_defaults(rec["key"], obj)["category"]
        row = got[(rec["topic"], rec["partition"], rec["offset"])]
        matched = cat is not None and cat in routes
        assert row["matched"] == matched
        assert row["destination"] == (routes[cat] if matched else routes.get("_default"))


def test_parse_tags(spark, folder):
    got = {r["seq"]: r for r in TK.parse_tags(spark, folder).collect()}
    for t in rows_of(folder, "tasks"):
        text = f"{t['title'] or ''} {t['notes'] or ''}"
        clean, category, tags = py_parse(text)
        row = got[t["seq"]]
        assert (row["clean"], row["category"], row["tags"]) == (clean, category, tags)


def iso(ts):
    return ts.astimezone(dt.timezone.utc).isoformat()


def test_build_notes(spark, folder):
    got = {r["seq"]: r for r in TK.build_notes(spark, folder).collect()}
    expected = {}
    for t in rows_of(folder, "tasks"):
        title, notes = t["title"] or "", t["notes"] or ""
        clean, category, tags = py_parse(f"{title} {notes}")
        if not clean and not notes.strip(SPACES):
            continue
        expected[t["seq"]] = (clean or "Untitled", notes.strip(SPACES), category or "_default",
                              tags, "google_tasks", iso(t["fetched_at"]), t["id"])
    assert set(got) == set(expected)
    for seq, exp in expected.items():
        r = got[seq]
        assert (r["title"], r["content"], r["category"], r["tags"], r["source"], r["timestamp"],
                r["google_task_id"]) == exp


def test_consumer_outcomes(spark, folder):
    routes = {r["category"]: r["destination"] for r in rows_of(folder, "routes")}
    recs = C.table(spark, folder, "records")
    got = {(r["topic"], r["partition"], r["offset"]): r for r in
           C.consumer_outcomes(recs, C.validate_routes(C.table(spark, folder, "routes")),
                               "2024-04-01 00:00", keep_raw=True).collect()}
    records = rows_of(folder, "records")
    assert len(got) == len(records)
    for rec in records:
        row = got[(rec["topic"], rec["partition"], rec["offset"])]
        reason, obj = py_decode(rec["key"], rec["value"])
        if reason is not None:
            assert (row["outcome"], row["reason"], row["destination"], row["entry"]) == \
                ("quarantined", reason, None, None)
            assert (row["key"], row["value"]) == (rec["key"], rec["value"])
            continue
        note = py_defaults(rec["key"], obj)
        cat = note["category"]
        dest = routes[cat] if cat is not None and cat in routes else routes.get("_default")
        if not dest:
            assert (row["outcome"], row["destination"], row["entry"]) == ("unrouted", None, None)
        else:
            assert (row["outcome"], row["destination"]) == ("written", dest)
            assert row["entry"] == py_entry(note, "2024-04-01 00:00")
        assert row["reason"] is None and row["value"] is None
