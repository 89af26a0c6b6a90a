"""Profiling: logical types, per-column statistics, outliers and the six
quality dimensions.

Statistics are computed with one wide aggregate per pass and brought to the
driver as a handful of numbers per column; rows never leave the executors.
Exact quantiles come from :mod:`tessera.operators.quantiles`, which narrows
each wanted rank with bucketed counts instead of gathering a column's values
in one aggregation buffer.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.scalars import BOOLEAN_TOKENS, SENTINELS, null_if_sentinel, severity, trim_ws
from tessera.operators.quantiles import exact_quantiles

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
NUMBER_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
ID_NAMES = ["id", "uuid", "index", "pk", "key"]
DATE_FORMATS = [
    "yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "yyyy/MM/dd", "dd/MM/yyyy", "dd-MM-yyyy",
    "dd/MM/yy", "dd-MM-yy", "MM/dd/yyyy", "dd-MMM-yyyy", "dd MMM yyyy", "yyyy-MM-dd HH:mm", "HH:mm:ss", "HH:mm",
]
WEIGHTS = {"completeness": 1.5, "uniqueness": 1.0, "validity": 1.5, "consistency": 1.0, "accuracy": 1.2,
           "integrity": 0.8}


def is_numeric_type(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC_TYPES)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric_type(f.dataType)]


def q(name: str) -> str:
    """Back-quote a column name for use in expressions."""
    return "`" + name.replace("`", "``") + "`"


def normalize_sentinels(df: DataFrame, tokens: Sequence[str] = SENTINELS) -> DataFrame:
    """Trim text, turn sentinel tokens into nulls, and cast a text column to
    double when every remaining value is a plain decimal number.

    One aggregate pass counts, per text column, the non-null values that are
    not plain numbers; the casts follow from those counts.
    """
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    cleaned = df.select(
        *[null_if_sentinel(F.col(q(f.name)), tokens).alias(f.name) if f.name in text else F.col(q(f.name))
          for f in df.schema.fields]
    )
    if not text:
        return cleaned
    plain = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
    stats = cleaned.agg(
        *[F.count_if(F.col(q(c)).isNotNull() & ~F.col(q(c)).rlike(plain)).alias(c) for c in text],
        *[F.count(F.col(q(c))).alias(f"__n_{c}") for c in text],
    ).first()
    to_cast = {c for c in text if stats[c] == 0 and stats[f"__n_{c}"] > 0}
    return cleaned.select(
        *[F.col(q(f.name)).cast("double").alias(f.name) if f.name in to_cast else F.col(q(f.name))
          for f in cleaned.schema.fields]
    )


def parse_any_date(c) -> F.Column:
    """Text to timestamp under any of the common layouts; null if none fits."""
    t = trim_ws(c)
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(fmt)) for fmt in DATE_FORMATS])


def long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value)`` for every cell of the given columns, as text."""
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(q(c)).cast("string").alias("value"))
                      for c in columns])
        ).alias("cell")
    ).select("cell.*")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, n)`` over non-null cells: one shuffle for every column.

    This table feeds distinct counts, modes, top values and type inference, so
    a wide profile does not need one ``count_distinct`` per column.
    """
    return (long_values(df, columns).where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))


def infer_column_types(df: DataFrame, order_by: Sequence[str] | None = None,
                       columns: Sequence[str] | None = None) -> DataFrame:
    """One logical type per column: Boolean, Numeric, DateTime, Categorical or Text.

    First rule that holds: all null is Categorical; at most two distinct values,
    all boolean tokens, is Boolean; every value a number is Numeric; a first
    value that looks like a date (has ``-``, ``/`` or ``:`` and 6+ characters)
    with every value parsing as one is DateTime; a distinct ratio under 0.15 or
    fewer than 25 distinct values is Categorical; anything else is Text.
    ``order_by`` gives the row order for "first value" (default: as read);
    ``columns`` limits the result to some columns (default: all others).
    """
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in (order_by or [])]
    counts = value_counts(df, cols)
    native = {f.name: is_numeric_type(f.dataType) for f in df.schema.fields}
    per = counts.groupBy("column_name").agg(
        F.sum("n").alias("n_non_null"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.bool_and(F.lower(trim_ws("value")).isin(BOOLEAN_TOKENS)).alias("all_bool"),
        F.bool_and(trim_ws("value").rlike(NUMBER_TEXT)).alias("all_num"),
        # No layout fits a plain number, and each try at one is slow.
        F.bool_and(F.when(~trim_ws("value").rlike(NUMBER_TEXT), parse_any_date("value")).isNotNull()).alias("all_date"),
    )
    ordered = df
    order = [F.col(c) for c in order_by] if order_by else [F.monotonically_increasing_id()]
    firsts = ordered.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(q(c)).cast("string").alias("value"))
                            for c in cols])).alias("cell"), F.struct(*order).alias("_o")
    ).select("cell.*", "_o").where(F.col("value").isNotNull()).groupBy("column_name").agg(
        F.min_by("value", "_o").alias("first_value")
    )
    names = df.sparkSession.createDataFrame([(c, i, native[c]) for i, c in enumerate(cols)],
                                            "column_name string, position int, native_numeric boolean")
    j = names.join(per, "column_name", "left").join(firsts, "column_name", "left")
    looks_date = F.col("first_value").rlike("[-/:]") & (F.length("first_value") >= 6)
    nn = F.coalesce(F.col("n_non_null"), F.lit(0))
    nd = F.coalesce(F.col("n_distinct"), F.lit(0))
    logical = (
        F.when(nn == 0, F.lit("Categorical"))
        .when((nd <= 2) & F.col("all_bool"), F.lit("Boolean"))
        .when(F.col("native_numeric") | F.col("all_num"), F.lit("Numeric"))
        .when(looks_date & F.col("all_date"), F.lit("DateTime"))
        .when((nd / nn < 0.15) | (nd < 25), F.lit("Categorical"))
        .otherwise(F.lit("Text"))
    )
    return j.select(
        "column_name", logical.alias("logical_type"), nn.cast("long").alias("n_non_null"),
        nd.cast("long").alias("n_distinct"), "position",
    ).orderBy("position").drop("position")


def types_map(types: DataFrame) -> dict[str, str]:
    return {r["column_name"]: r["logical_type"] for r in types.collect()}


def detect_id_columns(df: DataFrame) -> list[str]:
    """Identifier columns: named like an id, or numeric, all distinct over more
    than 5 rows, and without ``name`` or ``ticket`` in the name."""
    named = [c for c in df.columns if c.strip().lower() in ID_NAMES]
    cands = [c for c in numeric_columns(df) if c not in named
             and "name" not in c.lower() and "ticket" not in c.lower()]
    if not cands:
        return sorted(named)
    stats = df.agg(F.count(F.lit(1)).alias("__rows"),
                   *[F.count_distinct(F.col(q(c))).alias(c) for c in cands]).first()
    rows = stats["__rows"]
    found = [c for c in cands if rows > 5 and stats[c] == rows]
    return sorted(named + found)


def completeness(df: DataFrame) -> DataFrame:
    """Null cells per column and overall, with score and severity (High > 40%, Medium > 5%)."""
    cols = list(df.columns)
    stats = df.agg(F.count(F.lit(1)).alias("__rows"),
                   *[F.count_if(F.col(q(c)).isNull()).alias(c) for c in cols]).first()
    rows = stats["__rows"]
    recs = [(c, int(stats[c]), rows) for c in cols]
    recs.append(("__all__", sum(int(stats[c]) for c in cols), rows * len(cols)))
    out = df.sparkSession.createDataFrame(recs, "column_name string, null_cells long, cells long")
    pct = F.when(F.col("cells") == 0, F.lit(0.0)).otherwise(F.lit(100.0) * F.col("null_cells") / F.col("cells"))
    return out.select(
        "column_name", "null_cells", pct.alias("null_pct"),
        F.when(F.col("cells") == 0, F.lit(100.0)).otherwise(F.lit(100.0) - pct).alias("score"),
        severity(pct, 40, 5).alias("severity"),
    )


def uniqueness(df: DataFrame, id_columns: Sequence[str] | None = None) -> DataFrame:
    """Rows repeating an earlier row on every non-identifier column."""
    ids = detect_id_columns(df) if id_columns is None else sorted(id_columns)
    rest = [c for c in df.columns if c not in ids] or list(df.columns)
    rows = df.count()
    distinct_rows = df.select(*[F.col(q(c)) for c in rest]).distinct().count()
    repeated = rows - distinct_rows
    score = 100.0 if rows == 0 else 100.0 * (1 - repeated / rows)
    sev = "High" if 100 - score > 10 else ("Medium" if 100 - score > 2 else "Low")
    schema = ("rows long, distinct_rows long, repeated_rows long, score double, severity string, "
              "id_columns array<string>")
    return df.sparkSession.createDataFrame([(rows, distinct_rows, repeated, score, sev, ids)], schema)


def quartiles(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Linearly interpolated Q1 and Q3 of the non-null values of each column."""
    if not columns:
        return {}
    qs = exact_quantiles(df, columns, [0.25, 0.75])
    return {c: (qs[c][0], qs[c][1]) for c in columns}


def iqr_bounds(df: DataFrame, columns: Sequence[str], multiplier: float = 1.5) -> dict[str, tuple]:
    out = {}
    for c, (q1, q3) in quartiles(df, columns).items():
        if q1 is None:
            out[c] = (None, None)
        else:
            iqr = q3 - q1
            out[c] = (q1 - multiplier * iqr, q3 + multiplier * iqr)
    return out


def iqr_flag(c: str, lo, hi) -> F.Column:
    x = F.col(q(c))
    if lo is None:
        return F.lit(False)
    return F.coalesce((x < F.lit(lo)) | (x > F.lit(hi)), F.lit(False))


def iqr_outliers(df: DataFrame, columns: Sequence[str], keep: Sequence[str], multiplier: float = 1.5) -> DataFrame:
    """One boolean ``<column>_out`` per column: strictly outside the IQR fences."""
    bounds = iqr_bounds(df, columns, multiplier)
    return df.select(*[F.col(q(k)) for k in keep],
                     *[iqr_flag(c, *bounds[c]).alias(f"{c}_out") for c in columns])


def mean_std(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple]:
    if not columns:
        return {}
    r = df.agg(*[F.avg(F.col(q(c))).alias(f"m_{c}") for c in columns],
               *[F.stddev_samp(F.col(q(c))).alias(f"s_{c}") for c in columns]).first()
    return {c: (r[f"m_{c}"], r[f"s_{c}"]) for c in columns}


def zscore_column(c: str, mean, std) -> F.Column:
    if mean is None or std is None or std == 0 or std != std:
        return F.lit(None).cast("double")
    return (F.col(q(c)) - F.lit(mean)) / F.lit(std)


def zscore_outliers(df: DataFrame, column: str, keep: Sequence[str], threshold: float = 3.0) -> DataFrame:
    """z against the column's mean and sample std; outlier when abs(z) > threshold."""
    mean, std = mean_std(df, [column])[column]
    z = zscore_column(column, mean, std)
    return df.select(*[F.col(q(k)) for k in keep], F.col(q(column)), z.alias("z"),
                     F.coalesce(F.abs(z) > threshold, F.lit(False)).alias("is_outlier"))


def correlation_pairs(df: DataFrame, columns: Sequence[str], moderate: float = 0.5, strong: float = 0.7,
                      keep_all: bool = False) -> DataFrame:
    """Pairwise-complete Pearson r to 3 places for each unordered pair.

    ``regr_sxy / sqrt(regr_sxx * regr_syy)`` skips rows where either side is
    null and gives null instead of an error on a constant column.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    if not pairs:
        return df.sparkSession.createDataFrame([], "col_a string, col_b string, r double, strength string")
    aggs = []
    for i, (a, b) in enumerate(pairs):
        y, x = F.col(q(b)).cast("double"), F.col(q(a)).cast("double")
        den = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
        aggs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                             F.when(F.regr_count(y, x) >= 2, F.try_divide(F.regr_sxy(y, x), den)).alias("r")
                             ).alias(f"p{i}"))
    one = df.agg(*aggs)
    long = one.select(F.explode(F.array(*[F.col(f"p{i}") for i in range(len(pairs))])).alias("p")).select("p.*")
    long = long.where(F.col("r").isNotNull() & ~F.isnan("r")).withColumn("r", F.round("r", 3))
    if not keep_all:
        long = long.where(F.abs("r") > moderate)
    return long.withColumn(
        "strength", F.when(F.abs("r") > strong, "Strong").when(F.abs("r") > moderate, "Moderate").otherwise("Weak")
    )


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Equal-width bins between min and max; the maximum goes to the last bin."""
    x = F.col(q(column)).cast("double")
    lo, hi = df.agg(F.min(x), F.max(x)).first()
    spark = df.sparkSession
    schema = "bin int, lower double, upper double, count long"
    if lo is None:
        return spark.createDataFrame([], schema)
    if lo == hi:
        n = df.where(x.isNotNull()).count()
        return spark.createDataFrame([(1, float(lo), float(hi), n)], schema)
    width = (hi - lo) / bins
    b = F.least(F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = df.where(x.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def value_distribution(df: DataFrame, column: str, domain: Sequence[str] = (), weight: str | None = None
                       ) -> DataFrame:
    """Count and percent per value, nulls as their own row, zero-filled over ``domain``."""
    w = F.col(q(weight)) if weight else F.lit(1)
    counts = df.groupBy(F.col(q(column)).alias("value")).agg(F.sum(w).cast("long").alias("count"))
    total = df.agg(F.sum(w)).first()[0] or 0
    spark = df.sparkSession
    if domain:
        dom = spark.createDataFrame([(v,) for v in domain], "value string")
        missing = dom.join(counts, counts["value"].eqNullSafe(dom["value"]), "left_anti").withColumn(
            "count", F.lit(0).cast("long"))
        counts = counts.unionByName(missing)
    pct = F.lit(100.0) * F.col("count") / F.lit(total) if total else F.lit(0.0)
    return counts.select("value", "count", pct.alias("pct"))


def null_matrix(df: DataFrame, order_by: str, columns: Sequence[str], n: int = 500) -> DataFrame:
    """0/1 missingness per listed column for the first ``n`` rows by ``order_by``."""
    return df.orderBy(order_by).limit(n).select(
        order_by, *[F.col(q(c)).isNull().cast("int").alias(c) for c in columns]
    )


def column_profile(df: DataFrame, types: dict[str, str] | None = None, top_k: int = 5) -> DataFrame:
    """Per column: logical type, nulls, null %, distinct, numeric moments, IQR
    outliers, and the top values of categorical and boolean columns."""
    spark = df.sparkSession
    types = types or types_map(infer_column_types(df))
    cols = list(df.columns)
    nums = [c for c in cols if types.get(c) == "Numeric"]
    vc = value_counts(df, cols).cache()
    distinct = {r["column_name"]: r["d"] for r in vc.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("d")).collect()}
    rank = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    tops: dict[str, list] = {}
    for r in vc.withColumn("r", F.row_number().over(rank)).where(F.col("r") <= top_k).orderBy(
            "column_name", "r").collect():
        tops.setdefault(r["column_name"], []).append(f"{r['value']}:{r['n']}")
    vc.unpersist()
    rows = df.count()
    nulls = df.agg(*[F.count_if(F.col(q(c)).isNull()).alias(c) for c in cols]).first() if cols else {}
    numeric = df.select(*[F.col(q(c)).cast("double").alias(c) for c in nums]) if nums else None
    stats = {}
    if numeric is not None:
        medians = exact_quantiles(numeric, nums, [0.5])
        r = numeric.agg(*[F.struct(F.avg(c).alias("mean"), F.min(c).alias("min"), F.max(c).alias("max"),
                                   F.stddev_samp(c).alias("std"), F.skewness(c).alias("skew_pop"),
                                   F.count(c).alias("n")).alias(c) for c in nums]).first()
        bounds = iqr_bounds(numeric, nums)
        outs = numeric.agg(*[F.count_if(iqr_flag(c, *bounds[c])).alias(c) for c in nums]).first()
        for c in nums:
            s = r[c]
            n = s["n"]
            skew = 0.0
            if n > 2 and s["skew_pop"] is not None and s["skew_pop"] == s["skew_pop"]:
                skew = s["skew_pop"] * (n * (n - 1)) ** 0.5 / (n - 2)
            stats[c] = (s["mean"], medians[c][0], s["min"], s["max"], s["std"], skew, int(outs[c]))
    recs = []
    for c in cols:
        st = stats.get(c, (None,) * 7)
        top = tops.get(c) if types.get(c) in ("Categorical", "Boolean") else None
        recs.append((c, types.get(c), int(nulls[c]) if cols else 0,
                     (100.0 * nulls[c] / rows) if rows else 0.0, int(distinct.get(c, 0)),
                     *[None if v is None else float(v) for v in st[:6]], st[6], top))
    schema = ("column_name string, logical_type string, null_count long, null_pct double, n_distinct long, "
              "mean double, median double, min double, max double, std double, skew double, outliers long, "
              "top_values array<string>")
    return spark.createDataFrame(recs, schema)


def type_changes(before: DataFrame, after: DataFrame, columns: Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """Logical type, nulls and distinct values of ``columns`` in two versions of a table.

    A column stored as a date is DateTime whatever its values, unless all are null.
    """
    def side(df: DataFrame, name: str, order: Sequence[str] | None) -> DataFrame:
        dates = [c for c in columns if isinstance(df.schema[c].dataType, (T.DateType, T.TimestampType, T.TimestampNTZType))]
        kind = F.when(F.col("column_name").isin(dates) & (F.col("n_non_null") > 0), "DateTime").otherwise(F.col("logical_type"))
        return infer_column_types(df, order, columns).select("column_name", kind.alias(f"type_{name}"),
                                                             (F.lit(df.count()) - F.col("n_non_null")).alias(f"nulls_{name}"), F.col("n_distinct").alias(f"distinct_{name}"))

    both = side(before, "before", order_by).join(side(after, "after", None), "column_name")
    return both.select("column_name", "type_before", "type_after", (F.col("type_before") != F.col("type_after")).alias("changed"), "nulls_before", "nulls_after",
                       (F.col("nulls_before") - F.col("nulls_after")).alias("null_reduction"), "distinct_before", "distinct_after")
