"""Longest-match url rules, against plain string comparison."""

import itertools

import pytest
from pyspark.sql import functions as F

from kirana.llm import url_rules

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "example.com/en/old/")]


def plain(host, path):
    fits = []
    for verdict, rule in RULES:
        h, _, p = rule.partition("/")
        if (host == h or host.endswith("." + h)) and path.startswith("/" + p):
            fits.append((len(h), len(p), verdict, rule))
    return max(fits)[2:] if fits else ("allow", None)


def test_equals_plain_comparison(spark):
    hosts = ["com", "example.com", "EXAMPLE.com", "www.example.com", "a.www.example.com", "badexample.com", "x.net", "", "a..com", "example.com:80"]
    tails = ["", "/", "/en", "/en/", "/en/old/x", "/english/", "/es/1", "?a=/en/", "#/en/", "//en/", "/en?x://y/"]
    urls = [f"http://{h}{t}" for h, t in itertools.product(hosts, tails)] + [None, "", "no scheme/en/", "x\n://example.com/en/a"]
    df = spark.createDataFrame([(u,) for u in urls], "url string").select("url", url_rules.host(F.col("url")).alias("host"), url_rules.path(F.col("url")).alias("path"))
    rows = df.select("*", url_rules.judge(F.col("host"), F.col("path"), url_rules.trie(RULES)).alias("j")).collect()
    assert len(rows) == len(urls)
    for r in rows:
        assert (r.j.verdict, r.j.rule) == plain(r.host, r.path), r
        if r.url and "://" in r.url:
            rest = r.url.split("://", 1)[1]
            ends = [rest.find(c) for c in "/?#" if c in rest] or [len(rest)]
            assert r.host == rest[: min(ends)].lower()
            assert r.path == rest[min(ends) :].split("?")[0].split("#")[0]
        else:
            assert r.host == r.path == ""


def test_refuses_what_is_no_rule():
    for rule in [("deny", "com/"), ("allow", "com"), ("allow", "com/en")]:
        with pytest.raises(ValueError):
            url_rules.trie([rule])
