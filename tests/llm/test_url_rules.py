import random

from pyspark.sql import functions as F

from hoopcast.llm.url_rules import judge_urls


def expected(url, rules):
    """Host, path, rule and verdict of one url by trying every rule."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h) + len(p), len(h), h + p, v) for h, p, v in rules if ("." + host).endswith("." + h) and path.startswith(p)]
    best = max(fits, default=None)
    return (host, path, best[2], best[3]) if best else (host, path, None, "allow")


RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("com", "", "block"), ("a.com", "/x", "allow"), ("a.com", "/x/y", "block")]


def test_equals_trying_every_rule(spark):
    draw = random.Random(3)
    hosts = ["example.net", "www.Example.net", "net", "badexample.net", "a.com", "b.a.com", "xa.com", "org", "", "net.com", "a..net"]
    paths = ["", "/", "/en/", "/en/1?q=/x#f", "/x", "/x/y/z", "#/en/", "?a=://b"]
    urls = [f"http://{draw.choice(hosts)}{draw.choice(paths)}" for _ in range(300)]
    urls += [None, "", "no scheme", "mailto:x@a.com", "://a.com/x"] + ["https://a.com/x"] * 200
    pages = spark.createDataFrame(list(enumerate(urls)), "id bigint, url string").withColumn("host", F.lit("other")).withColumn("key", F.lit(1))
    rules = spark.createDataFrame([*RULES, (None, "/", "block")], "host string, path string, verdict string")
    found = {r.id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert found == {i: expected(u, RULES) for i, u in enumerate(urls)}


def test_without_rows(spark):
    pages = spark.createDataFrame([], "id bigint, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert judge_urls(pages, rules).collect() == []
    one = spark.createDataFrame([(1, "http://a.com/")], "id bigint, url string")
    assert [tuple(r) for r in judge_urls(one, rules.limit(0)).collect()] == [(1, "a.com", "/", None, "allow")]
