"""Ranked search against SQL over whole tables and a plain count of words."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.oracle import assert_same
from tessera.llm import lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def plain(docs, items, kept):
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    total, df = sum(c.total() for _, c in counts), Counter(w for _, c in counts for w in c)
    words = defaultdict(set)
    for item, text in items:
        words[item] |= set(terms(text))
    for item, of in words.items():
        scored = []
        for i, c in counts:
            m = 10 + 90 * c.total() * len(counts) // total
            s = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in of if c[w])
            if s > 0:
                scored.append((-s, i is None, i or 0, i))
        for rank, (s, _, _, i) in enumerate(sorted(scored)[:kept], 1):
            yield item, rank, i, -s


@pytest.mark.parametrize("limits", [{}, {"BLOCK_BYTES": 200, "CELLS": 50}])
def test_matches_plain_count(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(lexical_search, name, value)
    rng = random.Random(4)
    words = ["the", "The", "of", "ÉCOLE", "école", "x1", "one-two", "中文", "a", "a_b", "tail"] + [f"w{k}" for k in range(40)]
    text = lambda n: rng.choice([" ", "\n", ", "]).join(rng.choice(words) for _ in range(rng.randrange(n)))
    docs = [(i, text(40)) for i in range(200)] + [(300 + i, "same words here") for i in range(30)]
    docs += [(400, None), (401, ""), (402, "!!"), (403, "of the " * 5_000), (None, "same words here"), (None, "w1 w2")]
    items = [(i, text(12)) for i in range(25)] + [(30, "same here"), (31, None), (32, "nowhere"), (30, "w1"), (None, "w2 w3"), (None, "of")]
    found = lexical_search.search(spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, rank int"),
                                  spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, plain(docs, items, 10)))


def test_same_as_sql(spark, sf001):
    assert_same(lexical_search.benchmark_matches(spark, sf001), lexical_search.BENCHMARK_MATCHES_SQL, sf001)


def test_empty_tables(spark):
    none, some = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    for docs, items in ((none, some), (some, none), (none, none)):
        assert lexical_search.search(docs, items.withColumnRenamed("doc_id", "item_id")).count() == 0
