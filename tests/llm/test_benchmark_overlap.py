"""Benchmark overlap against a direct comparison of all windows."""

from __future__ import annotations

import random
import re

from tessera.llm import benchmark_overlap
from tessera.llm.benchmark_overlap import drop_contaminated, mark_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_overlap(text, items, window=10):
    words, hit, found = plain_words(text), set(), set()
    for item, item_text in items:
        of = plain_words(item_text)
        size = min(window, len(of))
        for k in range(len(of) - size + 1) if size else ():
            for at in range(len(words) - size + 1):
                if words[at:at + size] == of[k:k + size]:
                    hit |= set(range(at, at + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def sample():
    rng = random.Random(3)
    word = lambda: rng.choice(["the", "of", "a", "été", "x1", "Blue", "sky", "run"])
    items = [(k, " ".join(word() for _ in range(rng.choice([3, 9, 10, 14, 40])))) for k in range(25)]
    items += [(30, ""), (31, None), (32, "!?"), (33, "single"), (7, items[7][1])]
    docs = []
    for k in range(120):
        words = [word() for _ in range(rng.randrange(80))]
        if k % 2:
            words[5:5] = rng.choice(items[:25])[1].upper().split()
        docs.append((k, (", " if k % 3 else "\n").join(words)))
    docs += [(200, None), (201, ""), (202, "single"), (203, "the sky " * 20_000), (203, "the sky"), (None, items[0][1])]
    return docs, items


def check(spark):
    docs, items = sample()
    got = mark_overlap(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(got) == len(docs)
    short = [r for r in got if len(r.text or "") < 5000]
    assert sum(len(r.hit_items) > 0 for r in short) > 40
    for r in short:
        assert (r.n_words, sum(s.end - s.start for s in r.hit_spans), r.hit_items) == plain_overlap(r.text, items), r


def test_matches_direct_comparison(spark):
    check(spark)


def test_items_searched_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(benchmark_overlap, "TABLE_WORDS", 60)
    monkeypatch.setattr(benchmark_overlap, "SEGMENT_WORDS", 7)
    check(spark)


def test_contaminated_rows_go(spark):
    docs = spark.createDataFrame([(1, "a b c d", 5), (1, "a b c d", 5), (2, "x y z", 6), (3, None, None)], "doc_id long, text string, n_words int")
    items = spark.createDataFrame([(None, "y Z")], "item_id long, text string")
    out = drop_contaminated(docs, items)
    assert out.columns == docs.columns and sorted(map(str, out.collect())) == sorted(map(str, docs.where("doc_id <> 2").collect()))
    assert drop_contaminated(docs, items.limit(0)).count() == 4 and drop_contaminated(docs.limit(0), items).count() == 0
