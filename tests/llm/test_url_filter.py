"""Rules and reputations of hosts."""

from __future__ import annotations

from pyspark.sql import functions as F

from plugwatch.llm.url_filter import host_reputation, judge_urls


def test_rules(spark):
    cases = [
        (1, "http://A.Example.NET/en/1?x#y", "a.example.net", "/en/1", "example.net/en/", "allow"),
        (2, "https://example.net/de/1", "example.net", "/de/1", "net/", "block"),
        (3, "https://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
        (4, "https://x.example.com/de/a#b", "x.example.com", "/de/a", "example.com/de/", "block"),
        (5, "https://x.example.com/DE/a", "x.example.com", "/DE/a", None, "allow"),
        (6, "http://q.net?a://b", "q.net", "", None, "allow"), (7, None, "", "", None, "allow"),
        (8, "no scheme.net/", "", "", None, "allow"), (9, "", "", "", None, "allow"),
        (10, "http://w.org/fr/a", "w.org", "/fr/a", "org/fr/", "allow"), (10, "http://\u00c9a.net/", "\u00c9a.net", "/", "net/", "block")]
    pages = spark.createDataFrame([(*c[:2], "x") for c in cases], "page_id long, url string, host string")
    outcomes = spark.createDataFrame([], "host string, bad boolean")
    found = judge_urls(pages, outcomes).select("page_id", "host", "path", "rule", "verdict").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(str((c[0], *c[2:])) for c in cases)
    assert judge_urls(pages.limit(0), outcomes).count() == 0


def test_hosts_are_shrunk_to_their_domain(spark):
    rows = [("bad.spam.com", True)] * 200 + [("ok.news.com", False)] * 300 + [("few.news.com", True)] * 1
    rows += [(f"h{i}.spam.com", True) for i in range(30)] + [("ok.news.com", None)]
    outcomes = spark.createDataFrame(rows, "host string, bad boolean")
    hosts = outcomes.select("host").distinct().union(spark.createDataFrame([("new.spam.com",), ("",)], "host string"))
    found = {r.host: r for r in host_reputation(hosts, outcomes).collect()}
    assert found["bad.spam.com"].bad_share_low > 0.5 > found["ok.news.com"].bad_share
    assert found["few.news.com"].bad_share < 1  # one label is not believed
    assert found["new.spam.com"].labelled == 0
    assert found["new.spam.com"].bad_share > found["ok.news.com"].bad_share
    pages = hosts.select(F.lit(1).alias("page_id"), F.concat(F.lit("http://"), "host", F.lit("/")).alias("url"))
    verdicts = {r.host: r.verdict for r in judge_urls(pages, outcomes).collect()}
    assert verdicts["bad.spam.com"] == "block" and verdicts["ok.news.com"] == "allow"


def test_domains_below_a_country_suffix_are_told_apart(spark):
    rows = [(f"h{i}.{name}.co.in", name == "spam") for name in ("spam", "news") for i in range(40)]
    outcomes = spark.createDataFrame(rows, "host string, bad boolean")
    hosts = outcomes.select("host").union(spark.createDataFrame([("new.spam.co.in",), ("new.news.co.in",)], "host string"))
    found = {r.host: r.bad_share for r in host_reputation(hosts, outcomes).collect()}
    assert found["new.spam.co.in"] > 0.8 and found["new.news.co.in"] < 0.2
