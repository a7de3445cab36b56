"""URL rules against a version that tries every rule on every URL; all hosts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from leadflow.llm import url_filter


def by_trying_all(url, rules):
    _, found, rest = (url or "").partition("://")
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = [(len(h + p), len(h), h + p, v) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
    return host, path, *(max(fitting)[2:] if fitting else (None, "allow"))


def pages(spark, urls):
    """A table of URLs with columns whose names the operator uses inside."""
    rows = [(i, url, "x", "y") for i, url in enumerate(urls)]
    return spark.createDataFrame(rows, "page_id long, url string, host string, starts string")


def test_same_as_trying_all_rules(spark):
    rng = random.Random(9)
    hosts = [".".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(60)]
    paths = ["/" + "/".join(rng.choices(["x", "yy", "é"], k=rng.randint(0, 3))) for _ in range(30)]
    rules = sorted({(rng.choice(hosts), rng.choice([*paths, ""])): rng.choice(["allow", "block"]) for _ in range(80)}.items())
    rules = [(*key, verdict) for key, verdict in rules]
    urls = [f"http://{rng.choice(hosts).upper()}{rng.choice(paths)}{rng.choice(['', '?q=://a/', '#x', '/'])}" for _ in range(500)]
    urls += [None, "", "a.b/x", "://", "http://", "http://a..b./x", "x://a?/x", "https://É.a/\nx", "a://b://c/x"] + ["http://a.b/x"] * 50
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = url_filter.judged_urls(pages(spark, urls), table).collect()
    assert Counter(map(tuple, got)) == Counter((i, *by_trying_all(url, rules)) for i, url in enumerate(urls))
    assert len({r.verdict for r in got}) == 2 and any(r.rule is None for r in got)


def test_odd_rules_and_no_pages(spark):
    schema = "host string, path string, verdict string"
    odd = spark.createDataFrame([(None, "/", "block"), ("", "/", "block"), ("a", None, "block"), ("a", "/", None)], schema)
    some = pages(spark, ["http://a/", None])
    assert [(r.rule, r.verdict) for r in url_filter.judged_urls(some, odd).collect()] == [(None, "allow")] * 2
    twice = spark.createDataFrame([("a", "/", "allow"), ("a", "/", "block")], schema)
    assert {(r.page_id, r.verdict) for r in url_filter.judged_urls(some, twice).collect()} == {(0, "block"), (1, "allow")}
    assert url_filter.judged_urls(some.limit(0), twice).count() == 0


def test_filter_holds_all_keys_and_few_others(spark):
    keys = spark.range(20_000).select(F.xxhash64("id").alias("key"))
    known = url_filter.BlockedBloomFilter(keys)
    asked = spark.range(40_000).select("id", known.may_hold(F.array(F.xxhash64("id"))).alias("hits"))
    found = asked.where(F.size("hits") > 0)
    assert found.where("id < 20000").count() == 20_000
    assert found.where("id >= 20000").count() < 400
