"""URL verdicts against plain rule matching; cascades against plain sets."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tessera.llm import url_rules
from tessera.llm.url_rules import RULES, Cascade, judge_urls

URLS = [
    "http://a.example.org/es/1", "http://example.org/es/1", "http://EXAMPLE.org/en/12", "http://example.org/en/21", "http://notexample.org/es/1",
    "https://x.com/fr/a?b#c", "https://x.com/de/", "https://x.com/de", "http://x.com#/de/", "http://org", "http://org/", "http://x.net/de/",
    "ftp://com/de/x://y", "no scheme/de/", "", None, "://", "http:///de/", "http://É.Com/de/\n", "http://x.com/de/" + "y/" * 40_000, "http://" + "a." * 20_000 + "org/q", "http://x.com/de/",
]


def plain(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split(r"[/?#]", rest)[0]
        path = re.split(r"[?#]", rest[len(host):])[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


@pytest.mark.parametrize("keys", [url_rules.MAX_KEYS, 2])
def test_verdicts(spark, monkeypatch, keys):
    monkeypatch.setattr(url_rules, "MAX_KEYS", keys)
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(URLS)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {k: plain(u) for k, u in enumerate(URLS)}
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_cascade_is_exact_for_its_universe(spark):
    universe = spark.range(60_000).select(F.concat(F.lit("host"), "id").alias("key"))
    listed = universe.where("hash(key) % 7 = 0")
    cascade = Cascade(listed.union(listed.limit(3)).union(spark.createDataFrame([(None,)], "key string")), universe)
    assert len(cascade.levels) > 1
    assert universe.where(cascade.contains(F.col("key"))).exceptAll(listed).count() == 0
    assert universe.where(cascade.contains(F.col("key"))).count() == listed.count()
