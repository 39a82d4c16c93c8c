"""URL filters: find the listed site or page that decides about a URL.

A list entry is a canonical ``host/path`` with a verdict. An entry whose path ends in ``/``
covers every page below it, any other entry exactly one page; both cover all subdomains. The
entries that could cover a URL are few: its host without leading labels, joined with the
leading folders of its path. A blocked Bloom filter of the list, of bounded size and therefore
safe to broadcast, drops nearly all of these candidates; an exact join with the list settles
the rest. The filter never loses an entry, and a longer list only lets more candidates pass.

Where no rule decides, pages are looked up the same way in a list of copies, made from the pages
themselves: addresses that only show articles which another site had first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noteflow.llm.bloom import keep_members
from noteflow.llm.text import let
from noteflow.session import stored
from noteflow.sources.tables import table_path

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"),
         ("org/fr/", "allow")]


def host_of(url: Column) -> Column:
    """Host of a URL with ASCII letters in lower case; empty without ``://`` and for null."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """Path of a URL up to its query or fragment; empty without ``://`` and for null."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def candidates(host: Column, path: Column, folders: Column) -> Column:
    """Entries that could cover a page: each parent domain with each of the leading folders.

    ``folders`` is the depth of the deepest entry of the list: deeper folders cannot match.
    """
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels) - i + 1), "."))
    steps = F.split(path, "/")
    depth = F.least(F.size(steps) - 1, folders)
    paths = F.when(depth < 1, F.array().cast("array<string>")).otherwise(F.transform(
        F.sequence(F.lit(1), F.greatest(depth, F.lit(1))),
        lambda i: F.concat(F.array_join(F.slice(steps, F.lit(1), i), "/"), F.lit("/"))))
    return let(F.array_distinct(F.concat(paths, F.array(path))), lambda ps: F.flatten(
        F.transform(hosts, lambda h: F.transform(ps, lambda p: F.concat(h, p)))))


def decide(urls: DataFrame, listed: DataFrame) -> DataFrame:
    """The longest list entry that covers each distinct URL: (url, entry, verdict).

    ``urls`` has ``url``; ``listed`` has ``entry`` and ``verdict``. URLs that nothing covers,
    null ones and ones without a host have no row. Entries listed twice count once, with the
    alphabetically first verdict; null entries are ignored. Distinct URLs are settled once,
    so a URL that fills a large part of the table costs no more than any other.
    """
    listed = stored(listed.where("entry is not null").groupBy("entry").agg(
        F.min("verdict").alias("verdict")), "entries")
    depth = listed.agg(F.max(F.size(F.split("entry", "/")) - 1)).first()[0] or 0
    pages = urls.select("url").where("url is not null").distinct().select(
        "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    tried = pages.where("host != ''").select(
        "url", F.explode(candidates(F.col("host"), F.col("path"), F.lit(depth))).alias("entry"))
    passed = keep_members(tried, "entry", listed)
    best = F.struct(F.length("entry").alias("n"), "entry", "verdict")
    return passed.join(listed, "entry").groupBy("url").agg(F.max(best).alias("best")).select(
        "url", "best.entry", "best.verdict")


def address_of(url: Column) -> Column:
    """Host, path and query of a URL: what tells pages apart, whatever the scheme and fragment.

    The scheme's default port is left out, and an empty path is the same as ``/``.
    """
    scheme, host, path = F.lower(F.substring_index(url, "://", 1)), host_of(url), path_of(url)
    usual = ((scheme == "http") & host.endswith(":80")) | ((scheme == "https") & host.endswith(":443"))
    query = F.regexp_extract(url, r"^(?s:.*?)://[^?#]*(\?[^#]*)", 1)
    return F.concat(F.when(usual, F.substring_index(host, ":", 1)).otherwise(host),
                    F.when(path == "", "/").otherwise(path), query)


def article(html: Column) -> Column:
    """Words of a page's article, or of the whole page if it marks none, joined by one space."""
    marked = F.regexp_extract(html, r"(?is)<article\b[^>]*+>(.*?)</article", 1)
    text = F.regexp_replace(F.when(marked == "", html).otherwise(marked), "<[^>]*+>", " ")
    return F.btrim(F.regexp_replace(text, r"\s++", " "))


def copied_pages(pages: DataFrame) -> DataFrame:
    """Addresses in ``pages`` (page_id, url, html) that only show articles of other sites.

    An article belongs to the site of the page with the smallest page_id that has it; a site's
    www. and m. hosts are the same site. Pages without a host or text have no say.
    """
    shown = stored(pages.where(host_of(F.col("url")) != "").select(
        "page_id", address_of(F.col("url")).alias("address"), article(F.col("html")).alias("text")).where(
        "text != ''").select("page_id", "address", F.regexp_replace(
            F.substring_index("address", "/", 1), r"^(?:www|m)\.", "").alias("site"),
            F.md5("text").alias("text")), "articles")
    # Stored first, so that Spark can split the join where one article has very many copies.
    owners = stored(shown.groupBy("text").agg(F.min(F.struct(
        F.isnull("page_id").alias("unnumbered"), "page_id", "site")).alias("owner")), "owners")
    return shown.join(owners, "text").groupBy("address").agg(
        F.every(F.col("site") != F.col("owner.site")).alias("copied")).where("copied").select("address")


def judge(pages: DataFrame) -> DataFrame:
    """Host, path, deciding rule and verdict of ``pages`` (page_id, url, html); others are allowed.

    Rules come before the list of copies, which only decides where no rule does.
    """
    rules = pages.sparkSession.createDataFrame(RULES, "entry string, verdict string")
    copies = stored(copied_pages(pages), "copies")
    pages = pages.select("page_id", "url")
    found = stored(decide(pages, rules).select("url", F.col("entry").alias("rule"), "verdict"), "rules")
    asked = pages.select("url").where("url is not null").distinct().select(
        "url", address_of(F.col("url")).alias("address"))
    listed = keep_members(asked, "address", copies).join(
        copies, "address").select("url", F.lit("block").alias("listed")).distinct()
    return pages.join(found, "url", "left").join(listed, "url", "left").select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "rule",
        F.coalesce("verdict", "listed", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    return judge(spark.read.parquet(table_path(root, "pages")))
