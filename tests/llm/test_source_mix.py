"""The mix against hand-worked targets and the promises of its rounding."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tessera.llm.source_mix import document_sizes, mix_sources, source_targets, take_mix


def plain_targets(sizes, weights=(1, 2, 3), most=3):
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[k % 3] for k, s in enumerate(order)}
    total, capped = sum(sizes.values()), {}
    while True:
        left, share = total - sum(capped.values()), sum(weight[s] for s in order if s not in capped)
        target = {s: capped.get(s, left * weight[s] / share if share else 0) for s in order}
        over = {s: most * sizes[s] for s in order if s not in capped and target[s] > most * sizes[s]}
        if not over:
            return target
        capped |= over


def sample():
    rng = random.Random(1)
    rows = [(k, "big" if k % 3 else f"s{k % 12}", rng.choice([0, 1, 5, 80, 900])) for k in range(9000)]
    return rows + [(9001, None, 40), (9002, None, 7), (None, "s3", 11), (None, "s3", 11), (9003, "Ünique", 3), (9003, "Ünique", 3), (9004, "void", 0)]


def test_targets_share_by_weight_below_the_most(spark):
    sizes = defaultdict(int)
    for _, s, n in sample():
        sizes[s] += n
    got = {r.source: r.target for r in source_targets(spark.createDataFrame(sample(), "doc_id long, source string, size long")).collect()}
    assert got == pytest.approx(plain_targets(dict(sizes)))


def test_mix_meets_targets(spark):
    sizes = spark.createDataFrame(sample(), "doc_id long, source string, size long")
    got = mix_sources(sizes).collect()
    assert sorted(map(str, ((r.doc_id, r.source, r.size) for r in got))) == sorted(map(str, sample()))
    taken = defaultdict(int)
    for r in got:
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 3
        assert r.size == 0 or abs(r.copies - r.target / r.source_size) < 1 + 1e-9
        taken[r.source, r.target] += r.taken
    assert all(abs(n - target) <= 900 for (_, target), n in taken.items())
    assert sorted(map(str, mix_sources(sizes.repartition(5)).collect())) == sorted(map(str, got))


def test_rounding_keeps_each_chance(spark):
    sizes = spark.createDataFrame([(k, "a" if k < 200 else "b", 1 + k % 9) for k in range(600)], "doc_id long, source string, size long")
    runs = [{r.doc_id: (r.copies, r.target / r.source_size) for r in mix_sources(sizes, seed=100 * s).collect()} for s in range(12)]
    for part in (range(0, 200), range(200, 600)):
        for size in range(9):
            of = [run[k] for run in runs for k in part if k % 9 == size]
            assert sum(c for c, _ in of) / len(of) == pytest.approx(of[0][1], abs=0.12)


def test_taken_rows_repeat(spark):
    docs = spark.createDataFrame([(1, "a b\tc", "x", "m"), (2, "d", "y", "n"), (2, "d", "y", "n"), (3, None, None, "o"), (4, "", "x", None)],
                                 "doc_id long, text string, source string, mix_id string")
    assert [r.size for r in document_sizes(docs).orderBy("doc_id").collect()] == [3, 1, 1, 0, 0]
    out = take_mix(docs)
    assert out.columns == docs.columns and 0 < out.count() <= 15
    assert take_mix(docs.limit(0)).count() == 0
