"""Strict decoding, consumer defaults and encoding round trips."""

import json

import pytest

from noteflow.operators import codec

SCHEMA = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp"


def records(spark, pairs):
    rows = [("t", 0, i, k, v, None) for i, (k, v) in enumerate(pairs)]
    return spark.createDataFrame(rows, SCHEMA)


def b(s):
    return None if s is None else s.encode("utf-8")


# Deliberately malformed values, made up for the test.
REASON_CASES = [
    (b("k"), b("title: shopping, due: friday"), "bad_json"),
    (b("k"), b('{"title":"a"} x'), "bad_json"),
    (b("k"), b("{'a':1}"), "bad_json"),
    (b("k"), b(""), "bad_json"),
    (b("k"), b("   "), "bad_json"),
    (b("k"), b('{"a":NaN}'), "bad_json"),
    (b("k"), b("Infinity"), "bad_json"),
    (b("k"), b('1,"x"'), "bad_json"),
    (b("k"), b('"s"]'), "bad_json"),
    (b("k"), b('{"a":1,}'), "bad_json"),
    (b("k"), b('{"title":"a"},"\\u0000end-of-value\\u0000"]'), "bad_json"),
    (b("k"), b('{"title":"a"},"d41d8cd98f00b204e9800998ecf8427e"]'), "bad_json"),
    (b("k"), bytes([0xFF, 0xFE]), "bad_utf8"),
    (bytes([0xFF]), b("{}"), "bad_key"),
    (bytes([0xFF]), bytes([0xFF]), "bad_utf8"),
    (b("k"), None, "null_value"),
    (b("k"), b("[1]"), "not_object"),
    (b("k"), b("null"), "not_object"),
    (b("k"), b(' "text" '), "not_object"),
    (b("k"), b('{"title":null}'), "bad_field"),
    (b("k"), b('{"title":5}'), "bad_field"),
    (b("k"), b('{"content":null}'), "bad_field"),
    (b("k"), b('{"category":[1]}'), "bad_field"),
    (b("k"), b('{"category":{"a":1}}'), "bad_field"),
    (b("k"), b('{"tags":"ab"}'), "bad_field"),
    (b("k"), b('{"tags":["a",1]}'), "bad_field"),
    (b("k"), b('{"tags":["a",null]}'), "bad_field"),
    (b("k"), b('{"timestamp":5}'), "bad_field"),
    (b("k"), b('{"title":"x","title":5}'), "bad_field"),
    (b("k"), b('{"title":5,"title":"x"}'), None),
    (b("k"), b(' \n{"tags":[],"timestamp":null,"tags":null}\t'), None),
    (None, b("{}"), None),
    (b(""), b("{}"), None),
]


@pytest.mark.parametrize("key,value,reason", REASON_CASES)
def test_reason(spark, key, value, reason):
    row = codec.decode_records(records(spark, [(key, value)])).first()
    assert row["reason"] == reason


def test_fields_and_defaults(spark):
    pairs = [
        (b("unknown"), b('{"title":"x","category":"unknown"}')),
        (b("reise"), b('{"content":"K\\u00e4se, Brötchen für zwölf Gäste"}')),
        (b("kafka"), b("{}")),
        (b("kafka"), b('{"category":null}')),
        (None, b("{}")),
        (b(""), b("{}")),
        (b("k"), b('{"category":5,"title":""}')),
        (b("k"), b('{"category":true,"tags":["a","b"],"google_task_id":"g1"}')),
    ]
    pairs += [(b("k"), b(v)) for v in (
        '{"category":5.0}', '{"category":-1.50e3}', '{"category":7,"category":8.10}', '{"category":"5.0"}')]
    decoded = codec.decode_records(records(spark, pairs))
    rows = {r["offset"]: r for r in codec.apply_defaults(decoded).collect()}
    states = {r["offset"]: r["category_state"] for r in decoded.collect()}
    assert rows[0]["category"] == "unknown" and rows[0]["title"] == "x"
    assert rows[1]["content"] == "Käse, Brötchen für zwölf Gäste"
    assert rows[2]["category"] == "kafka" and rows[2]["title"] == "Untitled"
    assert rows[2]["content"] == ""
    assert rows[3]["category"] is None and states[3] == "null"
    assert rows[4]["category"] == "_default" and states[4] == "absent"
    assert rows[5]["category"] == "_default"
    assert rows[6]["category"] == "5" and rows[6]["title"] == ""
    assert rows[7]["category"] == "true" and rows[7]["tags"] == ["a", "b"]
    assert rows[7]["google_task_id"] == "g1"
    assert [rows[i]["category"] for i in range(8, 12)] == ["5.0", "-1.50e3", "8.10", "5.0"]


def test_encode_then_decode_round_trip(spark):
    notes = spark.createDataFrame(
        [(1, "Tïtle \"q\" \\ \n", "body\t\x01", "cat", ["a", "ü"], "google_tasks",
          "2024-01-01T00:00:00+00:00", "id1"),
         (2, "T", "", "_default", [], "google_tasks", None, None)],
        "seq long, title string, content string, category string, tags array<string>, "
        "source string, timestamp string, google_task_id string")
    enc = codec.encode_notes(notes)
    for row in enc.collect():
        value = json.loads(row["value"].decode("utf-8"))
        assert list(value) == ["title", "content", "category", "tags", "source", "timestamp",
                               "google_task_id"]
    recs = enc.selectExpr("'t' as topic", "0 as partition", "seq as offset", "key", "value",
                          "cast(null as timestamp) as timestamp")
    dec = {r["offset"]: r for r in codec.decode_records(recs).collect()}
    src = {r["seq"]: r for r in notes.collect()}
    for seq, note in src.items():
        d = dec[seq]
        assert d["reason"] is None
        for f in ("title", "content", "category", "tags", "timestamp", "google_task_id"):
            assert d[f] == note[f]
        assert d["key_text"] == note["category"]


def test_split_oversized_matches_python_compact_json(spark):
    notes = spark.createDataFrame(
        [(1, "ä\"\\\n\x01/", "x" * 10, "c", ["t"], "google_tasks", None, "i"),
         (2, "big", "y" * 1_000_001, "c", [], "google_tasks", "ts", "i")],
        "seq long, title string, content string, category string, tags array<string>, "
        "source string, timestamp string, google_task_id string")
    got = {r["seq"]: r for r in codec.split_oversized(notes).collect()}
    for row in notes.collect():
        obj = {k: row[k] for k in ("title", "content", "category", "tags", "source",
                                  "timestamp", "google_task_id")}
        text = json.dumps(obj, ensure_ascii=False, separators=(",", ":"))
        expected = len(row["category"].encode()) + len(text.encode())
        assert got[row["seq"]]["size"] == expected
    assert got[1]["accepted"] and not got[2]["accepted"]
    assert got[2]["reason"] == "too_large"


@pytest.mark.parametrize("text,category", [
    ('{"category": 1.50}', "1.50"), ('{"category":1E2,"title":"x"}', "1E2"), ('{"category":-1.50e3}', "-1.50e3"),
    ('{"category":100000000000000000000000.5}', "100000000000000000000000.5"), ('{"category":-0}', "-0"),
    ('{"source":{"category":5},"category"\n:\t7.0,"more":[{"category":9}, "category"]}', "7.0"),
    ('{"content":"\\"category\\": 8","category":1,"category":2.0}', "2.0"), ('{"category":true}', "true"),
    ('{"content":"' + "\\\\n" * 40000 + '","category":3.10}', "3.10"), ('{"category":"4.0"}', "4.0"),
])
def test_number_categories_stay_as_written(spark, text, category):
    got = codec.decode_records(records(spark, [(None, b(text))])).first()
    assert (got["reason"], got["category"]) == (None, category)
