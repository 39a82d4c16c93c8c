"""Small corpora for the tests of the corpus operators, with odd rows. All texts are made up."""

import random

SYLLABLES = ["ta", "ri", "mo", "ne", "ku", "sel", "dor", "vi", "ä", "ßu", "é", "lan"]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4))) for _ in range(n))


def corpus(seed: int = 1, n: int = 40) -> list[tuple]:
    """(doc_id, text) rows: random texts, exact and near copies, shared passages, odd ones."""
    rng = random.Random(seed)
    texts = [sentence(rng, rng.randint(5, 160)) for _ in range(n)]
    shared = sentence(rng, 80)
    texts += [texts[0], texts[1], texts[1] + " more", texts[2].replace(" ", "\n", 3),
              shared, texts[3] + " " + shared, shared + "\n" + texts[4], shared[7:] + texts[5],
              "la " * 300, "la " * 299 + "x", "", " \n\t", "one", "\u00a0\u2003x \U0001f600 e\u0301",
              "a" * 1200, texts[6] + "  " + texts[6]]
    return [*enumerate(texts), (len(texts), None), (len(texts) + 1, None)]


def frame(spark, rows, schema="doc_id bigint, text string"):
    return spark.createDataFrame(rows, schema).repartition(4)
