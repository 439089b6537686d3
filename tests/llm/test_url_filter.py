import re

import pytest
from pyspark.sql import functions as F

from sunledger.llm import url_filter

# URLs made up for the test.
URLS = [
    "http://a.NET/x",
    "http://a.net",
    "https://example.net/en/1?q=/de/",
    "https://www.example.net/en",
    "https://notexample.com/de/1",
    "https://de.example.com/de/",
    "ftp://x.org/fr/#a",
    "x.org/fr/",
    "",
    None,
    "http://",
    "http://?a://b.net/",
    "http://net/\n",
    "http://..net/",
    "http://a.net/x",
]


def verdict(url, rules):
    m = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S) if url and "://" in url else None
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (url, host, path, *(max(fits)[1:] if fits else (None, "allow")))


@pytest.mark.parametrize("rules", [url_filter.RULES, url_filter.RULES[:1], (("example.net", "", "block"), ("net", "/x", "block"))])
def test_verdicts_equal_a_plain_reading_of_the_rules(spark, rules):
    urls = spark.createDataFrame([(u, "kept") for u in URLS], "url string, rule string")
    got = url_filter.judge_urls(urls, url_filter.rule_table(spark, rules)).select("url", "host", "path", "rule", "verdict").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(repr(verdict(u, rules)) for u in URLS)


def test_no_pages_and_no_rules(spark):
    urls = spark.createDataFrame([("http://a.net/",)], "url string")
    rules = url_filter.rule_table(spark)
    assert url_filter.judge_urls(urls.limit(0), rules).count() == 0
    assert url_filter.judge_urls(urls, rules.limit(0)).first()["verdict"] == "allow"


def test_cascade_is_exact_for_the_whole_universe(spark):
    universe = spark.range(30_000).select(F.col("id").cast("string").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    levels = url_filter.build_cascade(universe)
    assert len(levels) > 1
    assert universe.filter(url_filter.is_listed(levels, F.col("key")) != F.col("listed")).count() == 0


def test_filters_do_not_grow_with_unlisted_keys(spark):
    universe = spark.range(300_000).select(F.col("id").cast("string").alias("key"), (F.col("id") % 30_000 == 0).alias("listed"))
    levels = url_filter.build_cascade(universe)
    assert sum(map(len, levels)) < 200
    assert universe.filter(url_filter.is_listed(levels, F.col("key")) != F.col("listed")).count() == 0
