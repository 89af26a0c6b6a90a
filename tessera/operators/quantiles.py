"""Exact quantiles without gathering a column in one task.

Spark's exact ``percentile`` aggregate keeps every distinct value of a column
in one aggregation buffer, and a global aggregate merges those buffers in a
single task. Here the order statistics that a linearly interpolated quantile
needs (ranks ``floor(h)`` and ``floor(h) + 1`` for ``h = (n - 1) p``, as in
pandas and DuckDB ``quantile_cont``) are found by repeated bucketing:

1. one aggregate gives each column's count, minimum and maximum;
2. each pass splits every unresolved target's value interval into
   ``buckets`` buckets (of equal width, or of equal ratio where the interval
   spans many magnitudes or is infinite) and counts them with a grouped aggregate
   (map-side combined, so each task ships at most ``buckets`` rows per
   target); the bucket holding the wanted rank, narrowed to its own minimum
   and maximum, becomes the next interval;
3. a target is resolved when its interval holds one distinct value, or when
   it holds at most ``buckets`` values, which are then fetched and ranked.

Each pass is one scan; smooth data needs two or three. Only bucket counts and
at most ``buckets`` values per target reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def _magnitude(v: Column) -> Column:
    """A signed logarithm that gives infinite values a finite place beyond all others."""
    return F.signum(v) * F.least(F.log1p(F.abs(v)), F.lit(1000.0))


def _bucket(v: Column, lo: Column, hi: Column, buckets: int) -> Column:
    """Bucket of ``v`` in ``[lo, hi]``. ``lo`` and ``hi`` never share one, so every pass narrows the interval."""
    wide = _magnitude(hi) - _magnitude(lo) > 20
    share = F.when(wide, (_magnitude(v) - _magnitude(lo)) / (_magnitude(hi) - _magnitude(lo))).otherwise((v - lo) / (hi - lo))
    return F.least(F.floor(share * buckets), F.lit(buckets - 1)).cast("int")


def _long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    cells = F.explode(F.array(*[
        F.struct(F.lit(i).alias("cid"), F.col(f"`{c}`").cast("double").alias("v")) for i, c in enumerate(columns)
    ])).alias("cell")
    return df.select(cells).select("cell.*").where(F.col("v").isNotNull() & ~F.isnan("v"))


def order_statistics(df: DataFrame, columns: Sequence[str], ranks: dict[str, Sequence[int]],
                     counts: dict[str, int], bounds: dict[str, tuple[float, float]], buckets: int = 4096
                     ) -> dict[tuple[str, int], float]:
    """The value at each 0-based ``rank`` of each column (nulls and NaN left out)."""
    spark = df.sparkSession
    cols = list(columns)
    if not cols:
        return {}
    cid = {c: i for i, c in enumerate(cols)}
    long = _long(df, cols)
    # target -> [column, rank within interval, lo, hi, values in interval]
    open_: dict[tuple[str, int], list] = {}
    done: dict[tuple[str, int], float] = {}
    for c in cols:
        lo, hi = bounds[c]
        for k in sorted(set(ranks.get(c, ()))):
            if lo == hi:
                done[(c, k)] = lo
            else:
                open_[(c, k)] = [c, k, lo, hi, counts[c]]
    while open_:
        keys = list(open_)
        fetch = [t for t in keys if open_[t][4] <= buckets]
        split = [t for t in keys if t not in fetch]
        if fetch:
            tbl = spark.createDataFrame(
                [(j, cid[open_[t][0]], float(open_[t][2]), float(open_[t][3])) for j, t in enumerate(fetch)],
                "tid int, cid int, lo double, hi double")
            got: dict[int, list[float]] = {}
            for r in long.join(F.broadcast(tbl), "cid").where(F.col("v").between(F.col("lo"), F.col("hi"))) \
                    .select("tid", "v").collect():
                got.setdefault(r["tid"], []).append(r["v"])
            for j, t in enumerate(fetch):
                vals = sorted(got.get(j, []))
                done[t] = vals[open_[t][1]]
                del open_[t]
        if split:
            tbl = spark.createDataFrame(
                [(j, cid[open_[t][0]], float(open_[t][2]), float(open_[t][3])) for j, t in enumerate(split)],
                "tid int, cid int, lo double, hi double")
            b = _bucket(F.col("v"), F.col("lo"), F.col("hi"), buckets)
            hist: dict[int, list] = {}
            for r in (long.join(F.broadcast(tbl), "cid").where(F.col("v").between(F.col("lo"), F.col("hi")))
                      .groupBy("tid", b.alias("b")).agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("mn"),
                                                          F.max("v").alias("mx")).collect()):
                hist.setdefault(r["tid"], []).append((r["b"], r["n"], r["mn"], r["mx"]))
            for j, t in enumerate(split):
                state = open_[t]
                rank = state[1]
                for _, n, mn, mx in sorted(hist.get(j, [])):
                    if rank < n:
                        if mn == mx:
                            done[t] = mn
                            del open_[t]
                        else:
                            open_[t] = [state[0], rank, mn, mx, n]
                        break
                    rank -= n
    return done


def column_bounds(df: DataFrame, columns: Sequence[str]) -> tuple[dict[str, int], dict[str, tuple]]:
    """Non-null, non-NaN count, minimum and maximum of each column, in one aggregate."""
    cols = list(columns)
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(f"`{c}`").cast("double")
        v = F.when(~F.isnan(v), v)
        aggs += [F.count(v).alias(f"n{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    r = df.agg(*aggs).first() if cols else None
    counts = {c: int(r[f"n{i}"]) for i, c in enumerate(cols)} if r else {}
    bounds = {c: (r[f"lo{i}"], r[f"hi{i}"]) for i, c in enumerate(cols)} if r else {}
    return counts, bounds


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], buckets: int = 4096
                    ) -> dict[str, list[float | None]]:
    """Linearly interpolated quantiles of each column at each ``prob``; a column
    without values gets ``None``."""
    cols = list(columns)
    if not cols:
        return {}
    counts, bounds = column_bounds(df, cols)
    ranks: dict[str, list[int]] = {}
    pos: dict[str, list[tuple[int, int, float]]] = {}
    for c in cols:
        n = counts[c]
        if n == 0:
            continue
        for p in probs:
            h = (n - 1) * float(p)
            k0 = int(math.floor(h))
            k1 = min(k0 + 1, n - 1)
            ranks.setdefault(c, []).extend([k0, k1])
            pos.setdefault(c, []).append((k0, k1, h - k0))
    stats = order_statistics(df, [c for c in cols if c in ranks], ranks, counts, bounds, buckets)
    out: dict[str, list[float | None]] = {}
    for c in cols:
        if counts[c] == 0:
            out[c] = [None for _ in probs]
            continue
        # Without a difference nothing is added: infinite values have none that is a number.
        out[c] = [stats[(c, k0)] + (f * (stats[(c, k1)] - stats[(c, k0)]) if f and stats[(c, k0)] != stats[(c, k1)] else 0.0)
                  for k0, k1, f in pos[c]]
    return out


def exact_median(df: DataFrame, column: str) -> float | None:
    return exact_quantiles(df, [column], [0.5])[column][0]


def grouped_quantiles(df: DataFrame, value: str, keys: Sequence[str], probs: Sequence[float],
                      buckets: int = 4096, broadcast_groups: int = 100_000) -> DataFrame:
    """``(*keys, quantiles)``: linearly interpolated quantiles of ``value`` per
    group, one array element per ``prob``; rows with a null key form no group.

    The same rank selection as :func:`exact_quantiles`, with the per-target
    state kept in a small DataFrame (a few rows per group) instead of on the
    driver. A group holding a large share of all rows is split across
    ``buckets`` grouped counts in every pass, so no task receives its values.
    The state is broadcast to the scan when there are at most
    ``broadcast_groups`` groups, otherwise joined by key.
    """
    kc = [f"_k{i}" for i in range(len(keys))]
    v = F.col(f"`{value}`").cast("double")
    base = df.select(*[F.col(f"`{k}`").alias(c) for k, c in zip(keys, kc)], v.alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v"))
    for c in kc:
        base = base.where(F.col(c).isNotNull())
    stats = base.groupBy(*kc).agg(F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_lo"),
                                  F.max("_v").alias("_hi"))
    plan = stats.select(*kc, "_n", "_lo", "_hi", F.explode(F.array(*[
        F.struct(F.lit(j).alias("j"), F.floor((F.col("_n") - 1) * F.lit(float(p))).cast("long").alias("k0"),
                 ((F.col("_n") - 1) * F.lit(float(p)) - F.floor((F.col("_n") - 1) * F.lit(float(p)))).alias("f"))
        for j, p in enumerate(probs)])).alias("t")).select(
        *kc, "_n", "_lo", "_hi", "t.j", "t.k0", F.least(F.col("t.k0") + 1, F.col("_n") - 1).alias("k1"), "t.f")
    plan = plan.cache()
    n_groups = stats.count()
    ranks = plan.select(*kc, F.explode(F.array("k0", "k1")).alias("rank"), "_n", "_lo", "_hi").distinct()
    state = ranks.select(*kc, "rank", F.col("rank").alias("r"), F.col("_lo").alias("lo"), F.col("_hi").alias("hi"),
                         F.col("_n").alias("cnt"), F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("val"))
    state = cut_lineage(state)
    small_state = n_groups <= broadcast_groups

    def attach(targets: DataFrame) -> DataFrame:
        t = F.broadcast(targets) if small_state else targets
        return base.join(t, kc).where(F.col("_v").between(F.col("lo"), F.col("hi")))

    while True:
        open_ = state.where(F.col("val").isNull())
        if open_.count() == 0:
            break
        settled = state.where(F.col("val").isNotNull())
        fetch = open_.where(F.col("cnt") <= buckets)
        split = open_.where(F.col("cnt") > buckets)
        w = Window.partitionBy(*kc, "rank").orderBy("_v")
        picked = attach(fetch).withColumn("_rn", F.row_number().over(w) - 1).where(F.col("_rn") == F.col("r")).select(
            *kc, "rank", "r", "lo", "hi", "cnt", F.col("_v").alias("val"))
        b = _bucket(F.col("_v"), F.col("lo"), F.col("hi"), buckets)
        hist = attach(split).groupBy(*kc, "rank", "r", b.alias("_b")).agg(
            F.count(F.lit(1)).alias("_nb"), F.min("_v").alias("_mn"), F.max("_v").alias("_mx"))
        wc = Window.partitionBy(*kc, "rank").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
        hist = hist.withColumn("_cum", F.sum("_nb").over(wc))
        chosen = hist.where((F.col("_cum") - F.col("_nb") <= F.col("r")) & (F.col("r") < F.col("_cum"))).select(
            *kc, "rank", (F.col("r") - (F.col("_cum") - F.col("_nb"))).alias("r"), F.col("_mn").alias("lo"),
            F.col("_mx").alias("hi"), F.col("_nb").alias("cnt"),
            F.when(F.col("_mn") == F.col("_mx"), F.col("_mn")).alias("val"))
        # The state is a few rows per group; checkpointing it keeps the plan of
        # pass n from embedding passes 1..n-1.
        state = cut_lineage(settled.unionByName(picked).unionByName(chosen))
    vals = state.select(*kc, "rank", "val")
    lo_v = vals.select(*kc, F.col("rank").alias("k0"), F.col("val").alias("_x0"))
    hi_v = vals.select(*kc, F.col("rank").alias("k1"), F.col("val").alias("_x1"))
    q = plan.join(lo_v, [*kc, "k0"]).join(hi_v, [*kc, "k1"]).select(
        *kc, "j", F.when((F.col("f") == 0) | (F.col("_x0") == F.col("_x1")), F.col("_x0"))
        .otherwise(F.col("_x0") + F.col("f") * (F.col("_x1") - F.col("_x0"))).alias("_q"))
    out = q.groupBy(*kc).agg(F.sort_array(F.collect_list(F.struct("j", "_q"))).alias("_qs"))
    return out.select(*[F.col(c).alias(k) for c, k in zip(kc, keys)],
                      F.transform("_qs", lambda s: s["_q"]).alias("quantiles"))
