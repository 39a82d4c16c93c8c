import random

from noteflow.llm import urls
from tests.llm.helpers import frame


def expected(url, rules):
    """The longest rule whose domain and path prefix fit the URL, by trying every rule."""
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    cut = min([i for i in (rest.find(c) for c in "/?#") if i >= 0], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(r), r, v) for r, v in rules for h, _, p in [r.partition("/")]
            if (host == h or host.endswith("." + h))
            and (path.startswith("/" + p) if r.endswith("/") else path == "/" + p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_longest_rule_decides(spark):
    rng = random.Random(4)
    rules = [*urls.RULES, ("a.org/x/y.html", "block"), ("org/", "block"), ("b.net/en/deep/er/", "block")]
    made = ["".join([rng.choice(["http://", "HTTPS://", ""]), rng.choice(["", "www.", "A.b."]),
                     rng.choice(["example.", "a.", "b.", "examplé.", "."]), rng.choice(["net", "ORG", "com"]),
                     rng.choice(["", "/", "/en/", "/en", "/fr/q", "/x/y.html", "/en/deep/er/z", "/de//"]),
                     rng.choice(["", "?u=http://net/", "#/fr/"])]) for _ in range(300)]
    made += [None, "", "://", "x://net", "x:///fr/", "a\n://net/" + "d/" * 3000, made[0], made[0]]
    found = {r["url"]: (r["entry"], r["verdict"]) for r in urls.decide(
        frame(spark, [(u, 1) for u in made], "url string, entry int"),
        frame(spark, [*rules, (None, "block"), rules[0]], "entry string, verdict string")).collect()}
    for url in made:
        assert found.get(url, (None, None)) == expected(url, rules)[2:], url
    parts = frame(spark, [(u,) for u in made], "url string").select(
        "url", urls.host_of("url").alias("h"), urls.path_of("url").alias("p")).collect()
    for r in parts:
        assert (r["h"], r["p"]) == expected(r["url"], rules)[:2], r["url"]


def test_empty_tables(spark):
    none = frame(spark, [], "url string")
    rules = frame(spark, urls.RULES, "entry string, verdict string")
    assert urls.decide(none, rules).count() == 0
    assert urls.decide(frame(spark, [("http://a.net/",)], "url string"), rules.limit(0)).count() == 0


def test_copies_of_other_sites_are_blocked(spark):
    def page(text, n):
        return f"<html><nav>menu {n}</nav><article><p>{text}</p>\n</article><footer>{n}</footer></html>"

    # Made-up pages; each comment says what the page is.
    rows = [(1, "http://first.com/a", page("a long story", 1)),
            (2, "https://copy.com/b?id=1#top", page("a  long <b>story</b>", 2)),  # copied
            (3, "http://copy.com/b?id=2", page("own words", 3)),  # other query, own text
            (4, "http://m.first.com/a", page("a long story", 4)),  # same site
            (5, "http://copy.com/b?id=1", page("a long story", 5)),  # the copy again
            (6, "http://x.example.net/en/", page("a long story", 6)),  # a rule allows it
            (7, "http://mixed.com/", page("a long story", 7)), (8, "http://mixed.com/", page("news", 8)),
            (9, None, page("own words", 9)), (10, "http://none.com/", None), (11, "http://void.com/", page("", 1)),
            (None, "http://late.com/", page("own words", 1))]
    got = {r["page_id"]: r["verdict"] for r in urls.judge(
        frame(spark, rows, "page_id bigint, url string, html string")).collect()}
    assert len(got) == len(rows)
    assert {i for i, v in got.items() if v == "block"} == {2, 5, None}


def test_one_address_for_all_forms_of_a_url(spark):
    forms = {"http://A.org": "a.org/", "http://a.org:80/": "a.org/", "HTTPS://a.org:443?q=1#x": "a.org/?q=1",
             "http://a.org:443/b": "a.org:443/b", "https://a.org:80": "a.org:80/", "http://a.org:8080/": "a.org:8080/"}
    got = frame(spark, [(u,) for u in forms], "url string").select("url", urls.address_of("url").alias("a")).collect()
    assert {r["url"]: r["a"] for r in got} == forms
