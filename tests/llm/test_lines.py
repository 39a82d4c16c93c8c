import random

from noteflow.llm.lines import MIN_WORDS, drop_repeated_lines
from noteflow.llm.text import BLANKS
from tests.llm.helpers import corpus, frame, sentence


def split(line):
    return [w for w in line.lower().translate({ord(c): " " for c in BLANKS}).split(" ") if w]


def one_edit(a, b):
    """Whether one word replaced, added or missing turns a into b, by trying them all."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(rows):
    seen, short, out = [], [], {}
    for d, text in sorted(rows):
        kept = []
        for line in text.split("\n"):
            ws = split(line)
            if len(ws) < MIN_WORDS:
                if not ws or ws not in short:
                    kept.append(line)
                short.append(ws)
                continue
            if not any(one_edit(ws, s) for s in seen):
                kept.append(line)
            seen.append(ws)
        out[d] = "\n".join(kept)
    return out


def changed(rng, line):
    ws = line.split(" ")
    i = rng.randrange(len(ws))
    kind = rng.randrange(4)
    return " ".join([ws[:i] + ["new"] + ws[i + 1:], ws[:i] + ws[i + 1:], ws[:i] + ["new"] + ws[i:],
                     ws[::-1]][kind])


def test_earliest_of_close_lines_stays(spark):
    rng = random.Random(7)
    base = [sentence(rng, rng.randint(6, 30)) for _ in range(40)] + ["ha " * 20, "Ha " * 21]
    rows = [(i, "\n".join(rng.choice(base) if rng.random() < 0.4 else changed(rng, changed(
        rng, rng.choice(base)) if rng.random() < 0.3 else rng.choice(base)) for _ in range(6)))
            for i in range(60)]
    rows += [(100 + d, t) for d, t in corpus() if t is not None]
    df = drop_repeated_lines(frame(spark, [*rows, (999, None)]))
    got = {r["doc_id"]: r["text"] for r in df.collect()}
    assert got.pop(999) is None
    assert got == plain(rows)
    assert df.columns == ["doc_id", "text", "n_dropped_lines"]


def test_repeated_rows_and_empty_table(spark):
    line = "one two three four five six seven eight nine"
    df = frame(spark, [(1, line), (1, line), (None, "x " + line), (2, line + "\nend"), (3, "")])
    got = sorted((r["doc_id"] or 0, r["text"]) for r in drop_repeated_lines(df).collect())
    assert got == [(0, "x " + line), (1, ""), (1, ""), (2, "end"), (3, "")]
    assert drop_repeated_lines(frame(spark, [])).count() == 0


def test_short_lines_go_only_if_repeated(spark):
    rows = [(1, "All rights reserved.\n\nRead more"), (2, "new\nAll rights reserved.\n\nread  more\nRead it"),
            (3, "All rights waived.\nnew\n ")]
    got = {r["doc_id"]: (r["text"], r["n_dropped_lines"]) for r in drop_repeated_lines(frame(spark, rows)).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("new\n\nRead it", 2), 3: ("All rights waived.\n ", 1)}
