"""Vector codes against plain k-means in whole numbers, component by component."""

from __future__ import annotations

import math
import random

import pytest

from tessera.llm import vector_codes


def plain(vectors, rounds=4, entries=256):
    """Codes, errors and codebooks of ``{id: vector}``."""
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in sorted(vectors.items())}
    width = len(next(iter(whole.values()))) // 4
    codes, errors, books = {i: [] for i in whole}, dict.fromkeys(whole, 0), []
    for p in range(4):
        parts = {i: v[p * width:(p + 1) * width] for i, v in whole.items()}
        book = [parts[i] for i in list(parts)[:entries]]
        for last in [False] * rounds + [True]:
            near = {i: min((sum((a - b) ** 2 for a, b in zip(v, e)), k) for k, e in enumerate(book)) for i, v in parts.items()}
            if not last:
                for k in range(len(book)):
                    mine = [parts[i] for i, (_, e) in near.items() if e == k]
                    book[k] = [sum(x) // len(mine) for x in zip(*mine)] if mine else book[k]
        books.append(book)
        for i, (d, k) in near.items():
            codes[i].append(k)
            errors[i] += d
    return {i: bytes(c) for i, c in codes.items()}, errors, books


@pytest.mark.parametrize("size,spread", [(300, 0.0), (700, 0.02), (40, 1.0)])
def test_matches_plain_kmeans(spark, monkeypatch, size, spread):
    monkeypatch.setattr(vector_codes, "TREE_ROWS", 150)
    monkeypatch.setattr(vector_codes, "LEAF", 4)
    rng = random.Random(size)
    centers = [[rng.choice([-0.5, 0.0, 0.25, 3.0]) for _ in range(8)] for _ in range(12)]
    vectors = {i * 7 - 50: [c + rng.gauss(0, spread) for c in rng.choice(centers)] for i in range(size)}
    rows = [(i, v, "x") for i, v in vectors.items()]
    odd = [(-900, None, "x"), (-901, [None] * 8, "x"), (-902, [float("nan")] * 8, "x"), (-903, [float("inf")] * 8, "x")]
    unfit = [(9_000, [], "x"), (9_001, [1.0], "x"), (9_002, [1e300] * 8, "x")]
    table = spark.createDataFrame(rows + odd + unfit, "vec_id long, v array<double>, order string").repartition(3)
    coded, books = vector_codes.compress(table, "v", "vec_id")
    codes, errors, want = plain(vectors)
    assert books.tolist() == want
    assert {r.vec_id: (bytes(r.code) if r.code else None, r.error, r.order) for r in coded.collect()} == (
        {i: (codes[i], errors[i], "x") for i in vectors} | {i: (None, None, "x") for i, _, _ in unfit})


def test_few_or_no_vectors(spark):
    for rows in ([], [(1, None)], [(1, [])], [(2, [1e300])]):
        coded, books = vector_codes.compress(spark.createDataFrame(rows, "vec_id long, v array<float>"), "v", "vec_id")
        assert books is None and all(r.code is None for r in coded.collect())
    coded, books = vector_codes.compress(spark.createDataFrame([(1, [0.5] * 4), (1, [0.5] * 4), (None, [0.0] * 4)], "vec_id long, v array<float>"), "v", "vec_id")
    assert sorted(r.error for r in coded.collect()) == [0, 0, 0]
