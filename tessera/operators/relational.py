"""General relational helpers shared by the domain jobs: composite top-k per
owner, sorted previews, and dimension lookups with defaults."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_by_composite(df: DataFrame, keys: Sequence[str], scores: Sequence[str], order_key: str, k: int = 5,
                      out: str = "overall") -> DataFrame:
    """Adds ``out`` (the mean of ``scores``) and ``rank``, and keeps the ``k`` best
    rows per ``keys``; ties go to the smaller ``order_key``. Rows with a null score
    or key can't be compared and are left out.

    ``row_number() <= k`` is planned as a group limit before the shuffle, so a
    busy owner ships at most ``k`` rows per task.
    """
    mean = sum((F.col(c).cast("double") for c in scores), F.lit(0.0)) / len(scores)
    scored = df.dropna(subset=[*keys, *scores]).withColumn(out, mean)
    w = Window.partitionBy(*keys).orderBy(F.col(out).desc(), F.col(order_key).asc())
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def ordered_preview(df: DataFrame, order_by: Sequence[str | F.Column], n: int = 100) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a distributed top-n, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def lookup_with_default(df: DataFrame, dim: DataFrame, key: str, defaults: dict[str, object],
                        dim_key: str | None = None) -> DataFrame:
    """Left-join ``dim`` on ``key`` and fill each looked-up column with its
    default when the key is unknown.

    Spark broadcasts ``dim`` if its measured size in bytes allows it.
    """
    dim_key = dim_key or key
    cols = list(defaults)
    clash = [c for c in cols if c in df.columns]
    if clash:
        raise ValueError(f"lookup columns already present: {clash}")
    d = dim.select(F.col(dim_key).alias("_lk"), *cols)
    j = df.join(d, F.col(key) == F.col("_lk"), "left").drop("_lk")
    return j.select(*df.columns, *[F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in defaults.items()])
