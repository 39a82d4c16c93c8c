import math
import random
import re
from collections import Counter

import pytest

from noteflow.llm import search
from tests.llm.helpers import corpus, frame, sentence

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def plain_terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_search(docs, items, top):
    """Scores every document for every item."""
    counts = [(d, Counter(plain_terms(t))) for d, t in docs]
    counts = [(d, c, sum(c.values())) for d, c in counts if c]
    total, n_docs = sum(n for *_, n in counts), len(counts)
    held = Counter(t for _, c, _ in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        for d, c, n in counts:
            m = 50 + 50 * n * n_docs // total
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                    for t in set(plain_terms(text)))
            scored.append((-s, d))
        out += [(item, k + 1, d, -s) for k, (s, d) in enumerate(sorted(scored)[:top]) if s < 0]
    return sorted(out)


@pytest.mark.parametrize("top", [2, 7, 500])
def test_best_documents(spark, top):
    rng = random.Random(top)
    docs = corpus(top, 60)
    docs += [(1000 + i, docs[i % 9][1]) for i in range(30)] + [(2000, "Ta-ri ta_RI ta ri 7 ÄÖ " * 40)]
    items = [(i, sentence(rng, rng.randint(1, 12)) + " " + (docs[i][1] or "")[:40]) for i in range(20)]
    items += [(100, None), (101, "-- ."), (102, "nothingholdsthis"), (103, "la"), (104, "TA ta ri 7")]
    got = search.search(frame(spark, docs), frame(spark, items, "item_id int, text string"), top)
    assert sorted(map(tuple, got.collect())) == plain_search(docs, items, top)


def test_bounds_rule_documents_out(spark):
    rng = random.Random(9)
    docs = [(i, " ".join(rng.choice(["w%d" % rng.randrange(3000), "the"]) for _ in range(60))) for i in range(400)]
    index = search.build_index(frame(spark, docs))
    queries = search.Queries(index, [docs[5][1][:60], docs[6][1]])
    exact = {(0, d) for d, _ in docs} | {(1, d) for d, _ in docs}
    beat = [max(queries.score(q, Counter(search.terms_of(t)), queries.norm(60)) for _, t in docs) for q in (0, 1)]
    left = {(r["query"], r["doc_id"]) for r in search.candidates(index, queries, beat).collect()}
    assert {(0, 5), (1, 6)} <= left and len(left) < len(exact) / 20


def test_odd_rows(spark):
    docs = [(None, "a b"), (None, None), (1, "a"), (1, "a"), (1, "c")]
    got = search.search(frame(spark, [(*d, 1) for d in docs], "doc_id int, text string, queries int"),
                        frame(spark, [(None, "A")], "item_id bigint, text string"))
    assert sorted((r["rank"], str(r["doc_id"])) for r in got.collect()) == [(1, "1"), (2, "1"), (3, "None")]
    for d, i in (([], [(1, "a")]), (docs, [])):
        assert search.search(frame(spark, d), frame(spark, i, "item_id bigint, text string")).count() == 0
