"""Exact distributed quantiles against numpy's linear interpolation."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.operators.quantiles import exact_quantiles, grouped_quantiles

PROBS = [0.0, 0.25, 0.5, 0.75, 1.0, 0.1]


@pytest.mark.parametrize("buckets", [2, 3, 16, 4096])
def test_matches_numpy_with_ties_nulls_and_spread(spark, buckets):
    rng = np.random.default_rng(7)
    a = np.concatenate([rng.normal(size=300), [1e9, -1e9], np.full(50, 3.0)])
    b = np.concatenate([rng.integers(0, 4, size=100).astype(float), [np.nan] * 5])
    rows = [(float(x), (float(b[i]) if i < len(b) and not np.isnan(b[i]) else None), 5.0, None)
            for i, x in enumerate(a)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = exact_quantiles(df, ["a", "b", "c", "d"], PROBS, buckets=buckets)
    bb = b[~np.isnan(b)]
    for name, arr in (("a", a), ("b", bb), ("c", np.full(len(a), 5.0))):
        want = np.quantile(arr, PROBS)
        assert np.allclose(got[name], want, rtol=0, atol=1e-9), (name, got[name], want)
    assert got["d"] == [None] * len(PROBS)


def test_single_value_and_empty_table(spark):
    one = spark.createDataFrame([(2.5,)], "x double")
    assert exact_quantiles(one, ["x"], [0.25, 0.5]) == {"x": [2.5, 2.5]}
    empty = spark.createDataFrame([], "x double")
    assert exact_quantiles(empty, ["x"], [0.5]) == {"x": [None]}


@pytest.mark.parametrize("buckets,broadcast_groups", [(2, 100), (5, 0), (4096, 100)])
def test_grouped_matches_numpy(spark, buckets, broadcast_groups):
    rng = np.random.default_rng(11)
    rows = [("hot", float(x)) for x in rng.normal(size=400)] + [("hot", 2.0)] * 30
    rows += [("one", 4.0), ("pair", 1.0), ("pair", 3.0), ("allnull", None), (None, 9.0)]
    rows += [("ties", 1.0)] * 5 + [("ties", 2.0)] * 5
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r["quantiles"] for r in
           grouped_quantiles(df, "x", ["g"], [0.5, 0.25, 0.9], buckets=buckets,
                             broadcast_groups=broadcast_groups).collect()}
    assert set(got) == {"hot", "one", "pair", "ties"}
    for g in got:
        arr = np.array([x for k, x in rows if k == g and x is not None])
        assert np.allclose(got[g], np.quantile(arr, [0.5, 0.25, 0.9]), atol=1e-9), (g, got[g])


def test_infinite_and_huge_values_leave_the_median_exact(spark):
    values = [float(x) for x in range(101)] + [float("inf"), float("-inf"), 1.7e308, -1.7e308]
    df = spark.createDataFrame([("a", x) for x in values], "g string, x double")
    assert exact_quantiles(df, ["x"], [0.0, 0.5, 1.0], buckets=16) == {"x": [float("-inf"), 50.0, float("inf")]}
    assert grouped_quantiles(df, "x", ["g"], [0.5], buckets=16).first()["quantiles"] == [50.0]
