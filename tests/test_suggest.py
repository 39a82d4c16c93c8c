"""Category suggestions: scores against a plain-Python count, and the disk that scoring takes."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path

from noteflow.operators import suggest

PARSED = "id string, clean string, category string"


def expected(rows):
    """``id: (suggested, confidence)`` by the definition, one task at a time."""
    training = [(set(text.lower().split()), label) for i, text, label in rows if label and not "A" <= i[0] <= "H"]
    n_label = Counter(label for _, label in training)
    by_word = defaultdict(Counter)
    for words, label in training:
        for w in words:
            by_word[w][label] += 1
    out = {}
    for i, text, _ in rows:
        scores = Counter()
        for w in set(text.lower().split()) & set(by_word):
            n = by_word[w].total()
            for label, c in by_word[w].items():
                scores[label] += math.log(len(training) / n + 1) * c / n
        if scores:
            best = max(scores, key=lambda x: (round(scores[x], 9), n_label[x], x))
            out[i] = best, scores[best] / sum(scores.values())
        else:
            top = min(n_label, key=lambda x: (-n_label[x], x))
            out[i] = top, n_label[top] / len(training)
    return out


def test_suggestions_do_not_depend_on_blocks_and_parts(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(f"{rng.choice('AHIZaz')}{i}", " ".join(rng.choices([f"Wort{k}" for k in range(40)], k=rng.randint(1, 9))),
             rng.choice([None, "a", "b", "b", "é", "z", "c1", "c2"])) for i in range(300)]
    rows += [("Zunknown", "nirgends", None), ("Aunknown", "... !", "a")]
    want = expected([r for r in rows if r[1] != "... !"]) | {"Aunknown": expected(rows)["Zunknown"]}
    parsed = spark.createDataFrame(rows, PARSED)
    for tasks, votes in ((200_000, 10_000_000), (20, 50)):
        monkeypatch.setattr(suggest, "BLOCK_TASKS", tasks)
        monkeypatch.setattr(suggest, "PART_VOTES", votes)
        got = {r["id"]: r for r in suggest.suggest_category(parsed).collect()}
        assert got.keys() == want.keys()
        for i, (label, confidence) in want.items():
            assert got[i]["suggested"] == label
            assert math.isclose(got[i]["confidence"], confidence, rel_tol=1e-9)


def test_nothing_to_learn_from(spark):
    rows = suggest.suggest_category(spark.createDataFrame([("Z1", "text", None)], PARSED)).collect()
    assert [tuple(r) for r in rows] == [("Z1", None, False, None, 0.0)]


def test_common_words_with_many_labels_take_little_disk(spark):
    """Every task shares its words with all labels: 1,500 tasks times 1,500 labels must not reach the disk."""
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    folders = [Path(d.getPath()) for d in disk.localDirs()]

    def shuffled():
        return {f: f.stat().st_size for d in folders for f in d.rglob("shuffle_*.data")}

    rows = [(f"Z{i}", "red green blue", f"label{i}") for i in range(1500)]
    before = shuffled()
    assert len(suggest.suggest_category(spark.createDataFrame(rows, PARSED)).collect()) == 1500
    assert sum(size for f, size in shuffled().items() if f not in before) < 3_000_000
