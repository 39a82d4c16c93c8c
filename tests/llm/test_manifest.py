import hashlib
import random
import zlib

import pytest

from noteflow.llm import manifest
from tests.llm.helpers import frame

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes, i):
    """The root over ``nodes`` and the siblings on the way up from node ``i``, by lists."""
    siblings = []
    while len(nodes) > 1:
        runs = [nodes[k:k + 3] for k in range(0, len(nodes), 3)]
        run = runs[i // 3]
        siblings.append((run[:i % 3], run[i % 3 + 1:]))
        nodes, i = [h(*r) for r in runs], i // 3
    return nodes[0], siblings


def plain_proofs(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = {s: sorted((r for r in rows if r[1] == s), key=lambda r: r[0]) for s in sources}
    leaves = {s: [leaf(*r) for r in groups[s]] for s in sources}
    subroots = [climb(leaves[s], 0)[0] for s in sources]
    out = set()
    for k, s in enumerate(sources):
        root, top = climb(subroots, k)
        for i, row in enumerate(groups[s]):
            path = climb(leaves[s], i)[1] + top
            text = row[4]
            if text is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0:
                text = text.replace("\n", "")
            node = leaf(*row[:4], text)
            for before, after in path:
                node = h(*before, node, *after)
            out.add((row[0], leaves[s][i], subroots[k], root, h(*[x for b, a in path for x in b + a]), node, node == root))
    return out


@pytest.mark.parametrize("n_sources", [1, 3, 11])
def test_proofs_of_documents(spark, scratch, n_sources):
    rng = random.Random(n_sources)
    names = [None, "", "é", "a", "Z", "\U0001f600", *"bcdefgh"][:n_sources]
    # One source holds most rows, others one or a few.
    rows = [(i * 977, names[min(int(rng.expovariate(0.9)), n_sources - 1)], rng.choice([None, "en"]), i or None,
             rng.choice([None, "", "one\nline", "two", "ü\n\n"])) for i in range(70)]
    frame(spark, rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    got = manifest.document_proofs(spark, scratch)
    found = {tuple(r) for r in got.collect()}
    assert found == plain_proofs(rows)
    assert {r[-1] for r in found} == {True, False}


def test_odd_rows(spark, scratch):
    twice = (4, "s", "en", 1, "x\n")
    rows = [twice, twice, (None, "s", None, None, None), (None, None, None, None, "y"), (4, "s", "en", 1, "z")]
    frame(spark, [(*r, 1) for r in rows], SCHEMA + ", digest int").write.parquet(f"{scratch}/documents.parquet")
    got = manifest.document_proofs(spark, scratch).collect()
    assert len(got) == 5 and len({r["root"] for r in got}) == 1
    assert len({(r["leaf"], r["proof_sha256"]) for r in got}) == 5


def test_empty_table(spark, scratch):
    frame(spark, [], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert manifest.document_proofs(spark, scratch).count() == 0
