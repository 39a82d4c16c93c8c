"""Property test: strict decoding agrees with Python's json module on generated values.

The values are made up for the test: notes with random field types, written in
different JSON styles, some of them damaged on purpose.
"""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from noteflow.operators import codec
from tests.test_bruteforce import py_decode

SCHEMA = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp"

scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6),
                    st.floats(allow_nan=False, allow_infinity=False, width=32),
                    st.text(max_size=12))
json_values = st.recursive(scalars, lambda inner: st.one_of(
    st.lists(inner, max_size=3), st.dictionaries(st.text(max_size=5), inner, max_size=3)),
    max_leaves=6)
field_names = st.sampled_from(["title", "content", "category", "tags", "source", "timestamp",
                               "google_task_id", "extra"])
notes = st.dictionaries(field_names, st.one_of(json_values, st.lists(st.text(max_size=6), max_size=3)),
                        max_size=7)
damage = st.sampled_from(["none", "none", "none", "truncate", "junk", "nan", "quotes", "bytes",
                          "dup", "space"])
styles = st.sampled_from(["compact", "spaced", "ascii"])


def encode(obj, style, how, cut):
    if style == "compact":
        text = json.dumps(obj, ensure_ascii=False, separators=(",", ":"))
    elif style == "spaced":
        text = json.dumps(obj, ensure_ascii=False)
    else:
        text = json.dumps(obj)
    if how == "truncate":
        text = text[:max(0, min(cut, len(text) - 1))]
    elif how == "junk":
        text = text + " x"
    elif how == "nan":
        text = text.replace("}", ',"n":NaN}', 1)
    elif how == "quotes":
        text = text.replace('"', "'")
    elif how == "dup" and text.startswith("{") and len(obj) > 0:
        text = text[:-1] + ',"title":"again"}'
    elif how == "space":
        text = "\n\t " + text + " \r\n"
    data = text.encode("utf-8")
    if how == "bytes":
        data = data + b"\xff"
    return data


records = st.lists(st.tuples(notes, styles, damage, st.integers(0, 60),
                             st.sampled_from([b"k", b"", None, b"\xfe"])),
                   min_size=20, max_size=60)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(records)
def test_decode_matches_python(spark, batch):
    rows = []
    for i, (obj, style, how, cut, key) in enumerate(batch):
        rows.append(("t", 0, i, key, encode(obj, style, how, cut), None))
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["offset"]: r for r in codec.decode_records(df).collect()}
    for (_, _, _, key, value, _), i in zip(rows, range(len(rows))):
        reason, obj = py_decode(key, value)
        row = got[i]
        assert row["reason"] == reason, value
        if reason is None:
            for f in ("title", "content", "timestamp"):
                assert row[f] == obj.get(f), (f, value)
            assert row["tags"] == obj.get("tags"), value
            cat = obj.get("category")
            if isinstance(cat, str) or cat is None:
                assert row["category"] == cat
