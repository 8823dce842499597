"""Verdicts on URLs against a check of every rule."""

import itertools
import re

from tabmill.llm import url_rules

RULES = [("allow", "com", "/"), ("block", "shop.com", "/ads"), ("allow", "www.shop.com", "/ads/help"), ("block", "org", ""),
         ("block", "Blog.ORG", "/"), ("allow", "blog.org", "/"), ("block", "a.com", "/xyz"), ("allow", "b.a.com", "/x")]
URLS = [None, "", "no scheme", "://", "http://", "http://shop.com", "http://shop.com/", "https://SHOP.com/ads-track?x#y",
        "http://www.shop.com/ads/help/1", "http://myshop.com/ads", "http://x.org#/ads", "http://blog.org/A?b",
        "http://b.a.com/xyz", "x://y://shop.com/ads", "http://..com/", "http://shop.com./ads", "http://com/",
        "http://a\nb.com/\n", "http://shop.com/" + "é" * 100_000, "http://" + "a." * 5_000 + "com/"]


def expected(url, rules, otherwise="allow"):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = host.lower()
    fits = [(len(h + p), len(h), verdict, h.lower() + p) for verdict, h, p in rules
            if (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
    return (host, path, *(max(fits)[:1:-1] if fits else (None, otherwise)))


def test_longest_fitting_rule_counts(spark):
    # Rows and ids repeat, one id is null, and other columns have the names of results.
    ids = [None, 1, 1, 2]
    rows = [(i, url, "x", "y") for i, url in itertools.product(ids, URLS)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, rule string")
    rules = spark.createDataFrame([*RULES, (RULES[1])], "verdict string, host string, path string")
    found = [tuple(r) for r in url_rules.judge_urls(pages, rules).collect()]
    assert sorted(map(repr, found)) == sorted(repr((i, *expected(url, RULES))) for i, url, *_ in rows)


def test_same_verdicts_without_broadcast(spark, monkeypatch):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    monkeypatch.setattr(url_rules, "BROADCAST_RULES", 2)
    assert {tuple(r) for r in url_rules.judge_urls(pages, rules).collect()} == {
        (i, *expected(url, RULES)) for i, url in enumerate(URLS)}


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.com/b")], "page_id long, url string")
    none = spark.createDataFrame([], "verdict string, host string, path string")
    assert [tuple(r) for r in url_rules.judge_urls(pages, none, otherwise="block").collect()] == [
        (1, "a.com", "/b", None, "block")]
    rules = spark.createDataFrame(RULES, none.schema)
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
