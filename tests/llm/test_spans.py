"""Personal data and secrets against plain Python searches. All finds are made up for the tests."""

import random
import re

from noteflow.llm import pii, secrets
from noteflow.llm.text import listing
from tests.llm.helpers import corpus, frame

PERSONAL = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
            "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
SECRET = {"assign": r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
          "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}


def luhn(digits):
    values = [int(c) for c in reversed(digits)]
    return sum(v if i % 2 == 0 else sum(divmod(2 * v, 10)) for i, v in enumerate(values)) % 10 == 0


def counts(kind, m):
    digits = re.sub("[^0-9]", "", m[0])
    return {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else 0,
            "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15,
            "assign": len(m[m.re.groups]) >= 6 if kind == "assign" else 0,
            "access": len(m[0]) >= 20, "hex": len(m[0]) >= 24}[kind]


def plain(text, patterns):
    found = [(m.start(), i, k, m.end()) for i, (k, p) in enumerate(patterns.items())
             for m in re.finditer(p, text or "") if counts(k, m)]
    return ",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(found))


def texts(pieces, seed):
    rng = random.Random(seed)
    made = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 14))) for _ in range(400)]
    rows = [t for _, t in corpus()] + made + [made[0]]
    return [*enumerate(rows)]


def test_personal_data(spark):
    rows = texts(["ann.b%", "@", "mail.example", ".org", ".", " ", "-", "_", "+", "+1 (516) 555-2642", "é",
                  "4111 1111 1111 1111", "4111111111111111", "12", "0255.1.2.3", "8.8.8.8", ".256", "(", ")",
                  "\U0001f600", "\n", "49 30 1234567"], 1)
    rows += [(9000, "x" * 50_000 + "@a.b" + ".c" * 20_000 + " 1.2" * 3000), (9001, "a@b.c " * 3000)]
    table = pii.find(frame(spark, rows)).select(
        "doc_id", listing("exact").alias("exact"), listing("added").alias("added"))
    got = {r["doc_id"]: r["exact"] for r in table.collect()}
    assert got == {d: plain(t, PERSONAL) for d, t in rows}
    assert pii.find(frame(spark, [])).count() == 0


def test_added_spans_look_like_certain_ones(spark):
    rng = random.Random(5)
    number = lambda: f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    rows = [(i, f"so it was +1 {number()} then and {rng.randint(10**6, 10**8)} of them") for i in range(600)]
    rows.append((1000, "so it was 1 (516) 555-2642 then"))
    found = {r["doc_id"]: r["added"] for r in pii.find(frame(spark, rows)).collect()}
    assert [(s["kind"], s["start"], s["end"]) for s in found[1000]] == [("phone", 10, 26)]
    assert not any(found[i] for i in range(600))


def test_common_formats_without_exact_finds_are_added(spark):
    rng = random.Random(6)
    number = lambda: f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    rows = [(i, f"call +1 {number()} or write to ann{i}@mail.example.org, not {rng.randint(10**6, 10**8)}")
            for i in range(300)]
    rows += [(1000 + i, f"call {number()} or write to ann{i} [at] mail [dot] org") for i in range(900)]
    found = {r["doc_id"]: r["added"] for r in pii.find(frame(spark, rows)).collect()}
    assert all([s["kind"] for s in found[1000 + i]] == ["phone", "email"] for i in range(900))
    assert not any(found[i] for i in range(300))


def test_account_numbers(spark):
    """Right check digits are enough; wrong ones need a word that announces the number."""
    def number(i, off=0):
        body = f"37040044{i:010d}"
        check = 98 - int(body + "131400") % 97
        return f"DE{(check + off) % 97:02d} " + " ".join(re.findall(".{1,4}", body))

    rows = [(i, f"paid to {number(i)} today") for i in range(200)]
    rows += [(1000 + i, f"order {number(i, 5)} was sent") for i in range(200)]
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["added"]]
             for r in pii.find(frame(spark, rows)).collect()}
    assert all(found[i] == [("account", 8, 8 + len(number(i)))] for i in range(200))
    assert not any(found[1000 + i] for i in range(200))


def test_ledger_lasts_between_runs(spark, scratch):
    rows = [(1, "token: abcdefgh"), (2, "nothing"), (3, "token: abcdefgh"), (None, None)]
    files = frame(spark, rows, "path bigint, content string")

    def run(df, rules=secrets.RULES):
        return sorted(((r["path"] or 0, r["s"]) for r in secrets.scan_with_ledger(df, scratch, rules).select(
            "path", listing("found").alias("s")).collect()))

    first = run(files)
    assert first == [(0, ""), (1, "assign:0:15"), (2, ""), (3, "assign:0:15")]
    # What the ledger knows is not scanned again: rules that find nothing leave its finds as they are.
    blind = [r._replace(pattern="(?!)x") for r in secrets.RULES]
    assert run(files, blind) == first
    assert spark.read.parquet(scratch).groupBy("batch").count().collect()[0]["count"] == 3


def test_secrets_and_ledger(spark):
    rows = texts(["password", "Token", "api_key", "=", ":", "'", '"', " ", "AKIA", "ABCDEFGH12345678", "abc",
                  "0123456789abcdef", "secret=", "é", "\n", "x/y", "ſecret: abcdefgh", "-"], 2)
    files = frame(spark, rows, "path bigint, content string")
    found, ledger = secrets.scan(files)

    def base(df):
        return {r["path"]: r["s"] for r in df.selectExpr(
            "path", "filter(found, s -> s.kind in ('assign', 'access', 'hex')) as found").select(
            "path", listing("found").alias("s")).collect()}

    assert base(found) == {d: plain(t, SECRET) for d, t in rows}
    assert ledger.count() == len({t or "" for _, t in rows})
    # A second run scans only new content and only with changed rules.
    more = frame(spark, [*rows[:50], (7777, "token: abcdefgh")], "path bigint, content string")
    again, new = secrets.scan(more, ledger)
    assert new.count() == 1 and base(again)[7777] == "assign:0:15"
    changed = [secrets.RULES[0]._replace(version=2), *secrets.RULES[1:]]
    _, new = secrets.scan(files, ledger, changed)
    assert {tuple(r["scanned"]) for r in new.collect()} == {("assign@2",)}
