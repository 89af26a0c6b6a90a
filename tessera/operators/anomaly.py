"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) as Spark jobs.

Fitting: every row is hashed into the sub-samples of the trees it belongs to
(about 2 x 256 rows per tree), the sub-samples are shuffled by tree id and each
tree is grown in a pandas worker. The forest is a few hundred small arrays; it
is shipped to the executors with the scoring function and every row is scored
in Arrow batches by ``mapInPandas``. No step gathers the data in one place.

Score: s = 2 ** (-E[h(x)] / c(psi)). We report ``anomaly_score = 0.5 - s``
(lower is more anomalous) and flag s > 0.5, or the top ``contamination``
share when one is given.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.quantiles import column_bounds, exact_quantiles, order_statistics
from tessera.session import cut_lineage

EULER = 0.5772156649015329

TREE_SCHEMA = T.StructType([
    T.StructField("tree", T.IntegerType()),
    T.StructField("feat", T.ArrayType(T.IntegerType())),
    T.StructField("thr", T.ArrayType(T.DoubleType())),
    T.StructField("left", T.ArrayType(T.IntegerType())),
    T.StructField("right", T.ArrayType(T.IntegerType())),
    T.StructField("size", T.ArrayType(T.IntegerType())),
    T.StructField("psi", T.IntegerType()),
])


def c_factor(n: np.ndarray | float) -> np.ndarray | float:
    """Average path length of an unsuccessful binary-search-tree lookup among n points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def _grow(X: np.ndarray, rng: np.random.Generator, limit: int):
    feat, thr, left, right, size = [], [], [], [], []

    def node(idx: np.ndarray, depth: int) -> int:
        me = len(feat)
        feat.append(-1)
        thr.append(0.0)
        left.append(-1)
        right.append(-1)
        size.append(int(idx.size))
        if depth >= limit or idx.size <= 1:
            return me
        sub = X[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            return me
        q = int(rng.choice(usable))
        p = float(rng.uniform(lo[q], hi[q]))
        mask = sub[:, q] < p
        feat[me], thr[me] = q, p
        left[me] = node(idx[mask], depth + 1)
        right[me] = node(idx[~mask], depth + 1)
        return me

    node(np.arange(X.shape[0]), 0)
    return feat, thr, left, right, size


def fit_forest(df: DataFrame, features: Sequence[str], key: str, trees: int = 200, sample_size: int = 256,
               seed: int = 42) -> list[dict]:
    """Grow ``trees`` isolation trees on hashed sub-samples of ``df``."""
    n = df.count()
    psi = int(min(sample_size, n))
    if psi < 2:
        return []
    p = min(1.0, 2.0 * psi / n)
    cols = list(features)
    u = (F.abs(F.xxhash64(F.col(key).cast("string"), F.col("tree"), F.lit(seed))) % 1000003) / F.lit(1000003.0)
    expanded = df.select(key, *cols, F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree")) \
        if p >= 1.0 else df.select(key, *cols, F.explode(F.filter(
            F.sequence(F.lit(0), F.lit(trees - 1)),
            lambda t: (F.abs(F.xxhash64(F.col(key).cast("string"), t, F.lit(seed))) % 1000003) / F.lit(1000003.0)
            < F.lit(p))).alias("tree"))
    ranked = expanded.withColumn("_u", u)
    limit = int(math.ceil(math.log2(psi)))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["tree"].iloc[0])
        pdf = pdf.sort_values(["_u", key]).head(psi)
        X = pdf[cols].to_numpy(dtype=float)
        rng = np.random.default_rng(seed * 100003 + t)
        f, th, lf, rt, sz = _grow(X, rng, limit)
        return pd.DataFrame({"tree": [t], "feat": [f], "thr": [th], "left": [lf], "right": [rt], "size": [sz],
                             "psi": [int(X.shape[0])]})

    fitted = ranked.groupBy("tree").applyInPandas(grow, TREE_SCHEMA).collect()
    return [{k: (np.asarray(r[k]) if isinstance(r[k], list) else r[k]) for k in r.asDict()} for r in fitted]


def path_lengths(X: np.ndarray, forest: list[dict]) -> np.ndarray:
    """Mean path length of each row over the forest."""
    total = np.zeros(X.shape[0])
    for tr in forest:
        feat, thr, left, right, size = tr["feat"], tr["thr"], tr["left"], tr["right"], tr["size"]
        idx = np.zeros(X.shape[0], dtype=int)
        depth = np.zeros(X.shape[0])
        active = feat[idx] >= 0
        while active.any():
            rows = np.flatnonzero(active)
            nodes = idx[rows]
            go_left = X[rows, feat[nodes]] < thr[nodes]
            idx[rows] = np.where(go_left, left[nodes], right[nodes])
            depth[rows] += 1
            active = feat[idx] >= 0
        total += depth + c_factor(size[idx])
    return total / max(len(forest), 1)


def isolation_forest(df: DataFrame, features: Sequence[str], key: str, trees: int = 200, sample_size: int = 256,
                     contamination: float | None = None, seed: int = 42) -> DataFrame:
    """``key``, ``anomaly_score`` (0.5 - s, lower is more anomalous) and ``is_anomaly`` per row.

    Null features are scored as the column's median would be: they are filled
    with it before fitting and scoring.
    """
    cols = list(features)
    meds = {c: m[0] for c, m in exact_quantiles(df, cols, [0.5]).items()}
    filled = df.select(key, *[F.coalesce(F.col(c).cast("double"), F.lit(meds[c] if meds[c] is not None else 0.0))
                              .alias(c) for c in cols])
    forest = fit_forest(filled, cols, key, trees, sample_size, seed)
    psi = forest[0]["psi"] if forest else 2
    cpsi = float(c_factor(np.array([psi]))[0]) or 1.0
    out_schema = T.StructType([filled.schema[key], T.StructField("anomaly_score", T.DoubleType())])

    def score(batches):
        for pdf in batches:
            X = pdf[cols].to_numpy(dtype=float)
            s = np.power(2.0, -path_lengths(X, forest) / cpsi) if forest else np.full(len(pdf), 0.5)
            yield pd.DataFrame({key: pdf[key], "anomaly_score": 0.5 - s})

    scored = filled.mapInPandas(score, out_schema)
    if contamination is None:
        return scored.withColumn("is_anomaly", F.col("anomaly_score") < 0)
    cut = scored.agg(F.percentile_approx("anomaly_score", float(contamination), 10000)).first()[0]
    return scored.withColumn("is_anomaly", F.col("anomaly_score") <= F.lit(cut))


def multivariate_outliers(df: DataFrame, features: Sequence[str], keys: Sequence[str], share: float = 0.03,
                          trees: int = 100, sample_size: int = 256, seed: int = 42) -> DataFrame:
    """``df`` without repeated keys, plus ``score`` (lower is more anomalous) and
    ``is_outlier`` for the ``share`` of rows with the lowest scores.

    Nulls count as the column's median. Rows get into the trees' samples by a
    hash of their keys and values, so their order plays no part. The cut is the
    exact score at that rank; rows that tie with it are marked too. Under ten
    rows nothing is marked.
    """
    cols = list(features)
    rows = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in cols]).dropDuplicates(list(keys))
    medians = {c: m[0] for c, m in exact_quantiles(rows, cols, [0.5]).items()}
    rows = rows.fillna({c: 0.0 if m is None else m for c, m in medians.items()}, cols)
    n = rows.count()
    # A tree needs few rows; most are left out before they are dealt to trees.
    row = F.xxhash64(*keys, *cols)
    pool = min(1.0, 8.0 * trees * sample_size / max(n, 1))
    forest = fit_forest(rows.withColumn("_row", row).where(F.pmod("_row", F.lit(1_000_003)) < 1_000_003 * pool),
                        cols, "_row", trees, sample_size, seed)
    usual = float(c_factor(float(forest[0]["psi"]))) or 1.0 if forest else 1.0

    @F.pandas_udf("double")
    def score(values: pd.DataFrame) -> pd.Series:
        if not forest:
            return pd.Series(np.zeros(len(values)))
        return pd.Series(0.5 - np.power(2.0, -path_lengths(values.to_numpy(dtype=float), forest) / usual))

    scored = cut_lineage(rows.withColumn("score", score(F.struct(*cols))))
    marked = round(n * share) if n >= 10 else 0
    if not marked:
        return scored.withColumn("is_outlier", F.lit(False))
    counts, bounds = column_bounds(scored, ["score"])
    cut = order_statistics(scored, ["score"], {"score": [marked - 1]}, counts, bounds)["score", marked - 1]
    return scored.withColumn("is_outlier", F.col("score") <= cut)
