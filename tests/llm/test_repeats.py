from collections import Counter

import numpy as np
import pytest

from noteflow.llm import passages, suffixes
from tests.llm.helpers import corpus, frame


def plain_bytes(rows, size=200):
    texts = {d: (t or "").encode() for d, t in rows}
    times = Counter(t[i:i + size] for t in texts.values() for i in range(len(t) - size + 1))
    out = {}
    for d, t in texts.items():
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - size + 1):
            if times[t[i:i + size]] > 1:
                gone[i:i + size] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out[d] = (len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), kept)
    return out


def plain_words(rows, size=50):
    texts = {d: (t or "").encode().split() for d, t in rows}
    first = {}
    for d, ws in sorted(texts.items()):
        for i in range(len(ws) - size + 1):
            first.setdefault(tuple(ws[i:i + size]), d)
    out = {}
    for d, ws in texts.items():
        gone = [False] * len(ws)
        for i in range(len(ws) - size + 1):
            if first[tuple(ws[i:i + size])] < d:
                gone[i:i + size] = [True] * size
        out[d] = (len(ws), sum(gone), b" ".join(w for w, g in zip(ws, gone) if not g).decode())
    return out


@pytest.mark.parametrize("together", [1, 2000])
def test_repeated_bytes(spark, monkeypatch, together):
    monkeypatch.setattr(suffixes, "MAX_TOGETHER", together)
    monkeypatch.setattr(suffixes, "SHARD_BYTES", 3000)
    rows = corpus(5)
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["data"]))
           for r in suffixes.drop_repeated_bytes(frame(spark, rows)).collect()}
    assert got == plain_bytes(rows)


def test_repeated_passages(spark):
    rows = corpus(6)
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"])
           for r in passages.drop_repeated_passages(frame(spark, rows)).collect()}
    assert got == plain_words(rows)


def test_empty_tables_and_null_ids(spark):
    assert suffixes.drop_repeated_bytes(frame(spark, [])).count() == 0
    assert passages.drop_repeated_passages(frame(spark, [])).count() == 0
    rows = frame(spark, [(None, "x " * 300), (1, "x " * 300), (1, "x " * 300)])
    assert {r["n_removed"] for r in suffixes.drop_repeated_bytes(rows).collect()} == {600}
    assert {r["n_removed"] for r in passages.drop_repeated_passages(rows).collect()} == {0}


def test_a_row_without_id_is_never_the_earliest(spark):
    text = " ".join(map(str, range(200)))
    got = passages.drop_repeated_passages(frame(spark, [(None, text), (5, text), (9, text)])).collect()
    assert {r["doc_id"]: r["n_removed"] for r in got} == {None: 0, 5: 0, 9: 200}


def test_suffix_ranks():
    data = np.frombuffer(b"banana bandana banana bandana" * 9 + b"x", np.uint8)
    rank = suffixes.suffix_ranks(data, 20)
    heads = [bytes(data[i:i + 20]) for i in range(len(data) - 20)]
    order = {h: i for i, h in enumerate(sorted(set(heads)))}
    ranks = {r: i for i, r in enumerate(sorted(set(rank[:len(heads)].tolist())))}
    assert [order[h] for h in heads] == [ranks[r] for r in rank[:len(heads)].tolist()]
