import hashlib
import random

from noteflow.llm import fingerprints
from tests.llm.helpers import corpus, frame


def edits(rows):
    """(doc_id, n_chars, sha256 of the edited text) by going through the documents in order."""
    rows = sorted((d, t or "") for d, t in rows)
    out = []
    for (d, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        k = len(text) // 4
        edited = text[:len(text) - k] + following[:k]
        out.append((d, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    return out


def query(spark, rows, path, schema="doc_id bigint, text string"):
    frame(spark, rows, schema).write.parquet(f"{path}/documents.parquet")
    return fingerprints.document_fingerprints(spark, path).collect()


def test_edited_texts_and_likeness(spark, scratch, monkeypatch):
    monkeypatch.setattr(fingerprints, "GROUP_BITS", 3)
    rows = [(d * 7 - 50, t) for d, t in corpus(n=60)]
    got = {r["doc_id"]: r for r in query(spark, rows, scratch)}
    assert sorted((r["doc_id"], r["n_chars"], r["edited_sha256"]) for r in got.values()) == edits(rows)
    texts = dict(rows)
    order = sorted(texts)
    marks = {}
    for d, following in zip(order, order[1:] + order[:1]):
        r = got[d]
        assert marks.setdefault(texts[d] or "", r["fingerprint"]) == r["fingerprint"]
        for other, near in ((r["edited_fingerprint"], r["near_edited"]), (got[following]["fingerprint"], r["near_next"])):
            assert near == 1 - (int(r["fingerprint"], 16) ^ int(other, 16)).bit_count() / 64
    long = [r for r in got.values() if len(set((texts[r["doc_id"]] or "").split())) > 40]
    assert sum(r["near_edited"] > r["near_next"] for r in long) > 0.9 * len(long)
    assert marks[""] == marks[" \n\t"] == "0" * 16


def test_search_finds_all_within_the_radius(spark):
    rng = random.Random(5)
    marks = [rng.getrandbits(64) for _ in range(40)]
    marks += [m ^ sum(1 << b for b in rng.sample(range(64), k)) for m in marks for k in range(6)]
    marks = sorted({m - (1 << 64) if m >> 63 else m for m in marks})
    probes = marks[::3]
    got = fingerprints.within_radius(*[frame(spark, [(m,) for m in ms], "fingerprint bigint") for ms in (probes, marks)])
    want = [(a, b, ((a ^ b) % (1 << 64)).bit_count()) for a in probes for b in marks]
    assert sorted(map(tuple, got.collect())) == sorted(w for w in want if w[2] <= 3)


def test_odd_rows(spark, scratch):
    rows = [(None, "a b"), (None, None), (1, "x y"), (1, "x y"), (1, None), (2, "\U0001f600 é"), (100, "x y")]
    got = query(spark, [(*r, "t") for r in rows], scratch, "doc_id int, text string, _row string")
    assert sorted(map(str, (r["doc_id"] for r in got))) == sorted(str(d) for d, _ in rows)
    assert {r["n_near"] for r in got if r["doc_id"] == 100} == {3}
    assert query(spark, [(5, "alone here now")], f"{scratch}/one")[0]["near_next"] == 1
    assert query(spark, [], f"{scratch}/none") == []
