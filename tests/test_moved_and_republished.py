"""Moving a topic, republishing lost notes and reading notebooks back, against plain Python."""

import collections
import datetime as dt
import hashlib
import json
import random
import re

from noteflow import schemas
from noteflow.plans import repair, topics
from noteflow.sources import notebooks, sinks


def at(minute):
    return dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)


def partition_of(key, offset, n):
    return offset % n if key is None else int(hashlib.md5(key).hexdigest()[:8], 16) % n


def test_moved_topic_keeps_order_and_groups_miss_nothing(spark, scratch):
    rng = random.Random(4)
    rows = [("t", p, o * 2, rng.choice([None, b"a", b"b", b"hot", b"hot"]), bytearray(b"%d" % o), at(rng.randrange(90)))
            for p in range(3) for o in range(60)]
    log = spark.createDataFrame(rows + [("u", 0, 0, b"a", None, at(0))], schemas.RECORDS)
    groups = spark.createDataFrame([("g", "t", "earliest", at(0)), ("f", "t", "latest", at(0)), ("h", "u", "earliest", at(0))],
                                   "group_id string, topic string, reset string, created_at timestamp")
    commits = spark.createDataFrame([("g", "t", 0, 40, 1, at(5)), ("g", "t", 2, 10, 2, at(5))], schemas.OFFSET_COMMITS)
    got = {(r["partition"], r["offset"]): r for r in topics.move_topic(
        spark, log, groups, commits, scratch, "t", n=4).collect()}
    placed = collections.defaultdict(list)
    for p in range(3):
        arrival = at(0)
        for _, _, o, key, _, time in [r for r in rows if r[1] == p]:
            arrival = max(arrival, time)
            placed[partition_of(key, o, 4)].append((arrival, p, o))
    position = {"g": [41, 0, 11], "f": [119] * 3}
    want = {}
    for new, found in placed.items():
        for k, (_, p, o) in enumerate(sorted(found)):
            want[p, o] = (new, k, [])
        for group in ("f", "g"):
            first = next(((p, o) for _, p, o in sorted(found) if o >= position[group][p]), None)
            if first:
                want[first][2].append(group)
    assert {k: (r["new_partition"], r["new_offset"], r["resumes"]) for k, r in got.items()} == want
    copied = {(r["partition"], r["offset"]): (r["key"], r["value"], r["timestamp"])
              for r in sinks.read_log_batches(spark, f"{scratch}/log").collect()}
    original = {(r["partition"], r["offset"]): (r["key"], r["value"], r["timestamp"])
                for r in log.where("topic = 't'").collect()}
    assert copied == {want[k][:2]: v for k, v in original.items()}
    assert spark.read.parquet(f"{scratch}/commits").count() == 8


def test_lost_tasks_are_published_once(spark, scratch):
    fields = [f.name for f in schemas.TASKS.fields]
    base = {"list_id": "l", "status": "completed", "hidden": None, "notes": None, "updated": at(0), "fetched_at": at(0)}
    made = [{"id": "in log", "title": "a"}, {"id": "lost", "title": "b #x"}, {"id": "empty", "title": "#x"},
            {"id": "open", "title": "c", "status": "needsAction"}, {"id": "long", "title": "d" * 1_000_001},
            {"id": "other list", "title": "e", "list_id": "m"}, {"id": "lost too", "title": "f #x"}]
    tasks = spark.createDataFrame([tuple((base | {"seq": i} | t).get(f) for f in fields)
                                   for i, t in enumerate(made)], schemas.TASKS)
    lists = spark.createDataFrame([("l", "L", 0, at(0)), ("m", "M", 1, at(0))], schemas.TABLES["task_lists"])
    home = partition_of(b"x", 0, 6)
    log = spark.createDataFrame([("t", home, 7, b"x", bytearray(json.dumps({"google_task_id": "in log"}).encode()), at(0)),
                                 ("u", home, 99, b"x", bytearray(b"{"), at(0))], schemas.RECORDS)

    def run():
        return sorted((r["task_id"], r["outcome"], r["partition"], r["offset"]) for r in repair.republish(
            spark, tasks, lists, log, scratch, "L", "t").collect())

    assert run() == [("long", "rejected", None, None), ("lost", "published", home, 8), ("lost too", "published", home, 9)]
    assert run() == [("long", "rejected", None, None)]
    assert sinks.read_log_batches(spark, f"{scratch}/log").count() == 2


def plain_notes(text):
    """Entries of a notebook by the rules, read from its whole text."""
    found = []
    for entry in re.split(r"(?<=\n\n---\n)\n## ", "\n\n---\n" + text)[1:]:
        entry = entry.removesuffix("\n\n---\n")
        mark = re.search(r"\n\n\*([^\n]*)\*(?=\n\n|\Z)", entry)
        if not mark:
            found.append((entry, None, [], ""))
            continue
        rest, tags = entry[mark.end():], []
        if rest.startswith("\n\nTags: #"):
            listed, gap, rest = rest[9:].partition("\n\n")
            tags, rest = listed.split(", #"), gap + rest
        found.append((entry[:mark.start()], mark[1], tags, rest[2:]))
    return found


def test_notebooks_read_back(spark, scratch):
    rng = random.Random(8)
    pieces = ["\n", "\n\n", "## ", "---", "*", "*x*", "Tags: #", ", #", "é", "word", "\n## ", "\n\n---\n", " "]
    entries = []
    for i in range(900):
        title, body = ("".join(rng.choices(pieces, k=rng.randrange(6))) for _ in range(2))
        tags = rng.choice(["", "Tags: #a, #b\n\n"])
        entries.append((rng.choice(["a.md", "b c.md", "d=é.md"]), i % 3, i, f"\n## {title}\n\n*2024*\n\n{tags}{body}\n\n---\n"))
    df = spark.createDataFrame(entries, "destination string, partition int, offset long, entry string")
    sinks.write_notebooks(df.where("offset < 500"), scratch, 0, 3)
    sinks.write_notebooks(df.where("offset >= 500"), scratch, 1, 3)
    want = {}
    for r in sinks.read_notebook_texts(spark, scratch).collect():
        want |= {(r["destination"], i + 1): n for i, n in enumerate(plain_notes(r["text"]))}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in (before, "700"):  # whole files, and files cut anywhere
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            got = {(r["destination"], r["position"]): (r["title"], r["timestamp"], r["tags"], r["content"])
                   for r in notebooks.read_notebooks(spark, scratch).collect()}
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        assert got == want
