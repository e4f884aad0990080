"""URL verdicts against a plain version that tries every rule, and cascades against sets."""

import itertools

from pyspark.sql import functions as F

from pitwall.llm import url_filter as U

RULES = [*U.RULES, ("a.org", "/x", "block"), ("org", "/xyz", "allow"), ("net", "", "block"), ("net", "", "allow")]
SITES = ["bad.com", "cheap-pills.example.com"]


def plain(url):
    """Host, path, rule and verdict of one URL."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
    within = lambda domain: host == domain or host.endswith("." + domain)
    fits = [(len(h + p), len(h), v == "block", h + p) for h, p, v in RULES if within(h) and path.startswith(p)]
    if fits:
        _, _, block, rule = max(fits)
    else:
        rule, block = None, any(map(within, SITES))
    return host, path, rule, "block" if block else "allow"


def test_verdicts_equal_trying_every_rule(spark):
    hosts = ["org", "A.org", "b.a.ORG", "www.example.org", "x.com", "bad.com", "sub.bad.com", "notbad.com", "m.cheap-pills.example.com", "De.de", "Ä.de", "k.net", ""]
    paths = ["", "/", "/es/1", "/en/12", "/en/2", "/fr/", "/de/x#y?z", "/xyz", "/x?/de/", "?a=/es/", "#://q"]
    urls = [f"http://{h}{p}" for h, p in itertools.product(hosts, paths)]
    urls += [None, "", "org/", "mailto:a@b.org", "://org/", "a://b://c.org/", "http://org/\n/x?"] + urls[:5]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    sites = spark.createDataFrame([(s,) for s in SITES], "host string")
    found = U.judge_urls(pages, rules, sites)
    assert found.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    rows = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found.collect()}
    assert rows == {i: plain(u) for i, u in enumerate(urls)}
    assert "Python" not in found._jdf.queryExecution().toString()


def test_nothing_listed_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x")], "page_id long, url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert [r["verdict"] for r in U.judge_urls(pages, rules, rules.select("host")).collect()] == ["allow"]
    some = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert U.judge_urls(pages.limit(0), some, some.select("host")).count() == 0


def test_a_cascade_is_exact_for_all_its_keys(spark):
    keys = spark.range(30_000).select(F.col("id").cast("string").alias("key"), (F.col("id") % 13 == 0).alias("listed"))
    cascade = U.build_cascade(keys)
    assert len(cascade.levels) > 1
    assert keys.where(cascade.holds(F.col("key")) != F.col("listed")).count() == 0


def test_unwanted_sites_need_a_whole_word(spark):
    hosts = ["www.casino-win.example.org", "ads.example.org", "loads.example.org", "spammer.example.org"]
    found = U.unwanted_sites(spark.createDataFrame([(h,) for h in hosts], "host string"))
    assert {r["host"] for r in found.collect()} == set(hosts[:2])
