import random

import pytest
import xxhash

from noteflow.llm import simhash
from tests.llm.helpers import corpus, frame


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").translate(
        {ord(c): " " for c in "\t\n\x0b\x0c\r"}).split(" ") if w]
    if not words:
        return 0
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(marks, distance=2):
    """Smallest id reachable, by comparing all pairs."""
    group = {d: d for d, _ in marks}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d

    for a, x in marks:
        for b, y in marks:
            if (x ^ y).bit_count() <= distance:
                lo, hi = sorted((root(a), root(b)))
                group[hi] = lo
    return {d: root(d) for d, _ in marks}


def test_groups_of_texts(spark):
    rows = corpus()
    got = {r["doc_id"]: r for r in simhash.duplicate_groups(frame(spark, rows)).collect()}
    marks = [(d, plain_fingerprint(t)) for d, t in rows]
    groups = plain_groups(marks)
    assert {d: (r["fingerprint"] % (1 << 64), r["component_id"]) for d, r in got.items()} == {
        d: (m, groups[d]) for d, m in marks}


@pytest.mark.parametrize("bucket", [2, 64])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, bucket):
    monkeypatch.setattr(simhash, "MAX_BUCKET", bucket)
    rng = random.Random(2)
    marks = [rng.getrandbits(64) for _ in range(60)]
    marks += [m ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for m in marks for _ in range(4)]
    marks += [m ^ 7 for m in marks[:40]]
    marks = sorted({m - (1 << 64) if m >> 63 else m for m in marks})
    table = frame(spark, [(m,) for m in marks], "fingerprint bigint")
    links = simhash.connected_components(simhash.close_pairs(table).toDF("src", "dst"))
    got = {r["node"]: r["component"] for r in links.collect()}
    want = plain_groups([(m, m % (1 << 64)) for m in marks])
    assert {m: got.get(m, m) for m in marks} == want


def test_thresholds_cost_least():
    assert simhash.thresholds([[0, 5, 50, 500], [0, 5, 50, 500], [0, 5, 50, 500]]) == [0, 0, 0]
    assert sum(simhash.thresholds([[0, 1, 2, 3], [0, 900, 999, 9999], [0, 900, 999, 9999]])) == 0


def test_empty_table(spark):
    assert simhash.duplicate_groups(frame(spark, [])).count() == 0
