"""Exploring a statement-like table by the role of its columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.scalars import parse_money, trim_ws
from tessera.operators.profile import q

ROLE_KEYWORDS = {
    "date": ["date"],
    "description": ["detail", "desc", "narration", "particular", "remark"],
    "amount": ["amt", "amount", "withdrawal", "deposit", "debit", "credit"],
    "account": ["account", "acct"],
}
STATEMENT_DATE_FORMATS = ["dd/MM/yy", "dd/MM/yyyy", "dd-MMM-yyyy", "dd-MM-yyyy", "yyyy-MM-dd", "dd MMM yyyy"]


def roles(df: DataFrame) -> dict[str, list[str]]:
    """Columns per role, found by keywords in their lower-cased names."""
    out: dict[str, list[str]] = {r: [] for r in ROLE_KEYWORDS}
    for c in df.columns:
        lc = c.lower()
        for role, words in ROLE_KEYWORDS.items():
            if any(w in lc for w in words):
                out[role].append(c)
                break
    return out


def statement_date(c) -> F.Column:
    t = trim_ws(c)
    return F.coalesce(*[F.try_to_date(t, fmt) for fmt in STATEMENT_DATE_FORMATS])


def explore_by_role(df: DataFrame, top_k: int = 30) -> DataFrame:
    """``(role, column_name, metric, value)``: date range and unparsed dates,
    amount minimum, maximum and mean, distinct accounts, and the most frequent
    description texts (lower-cased, trimmed) with their counts."""
    spark = df.sparkSession
    found = roles(df)
    aggs = []
    for c in found["date"]:
        d = statement_date(F.col(q(c)))
        aggs += [F.min(d).cast("string").alias(f"date|{c}|min"), F.max(d).cast("string").alias(f"date|{c}|max"),
                 F.count_if(F.col(q(c)).isNotNull() & d.isNull()).cast("string").alias(f"date|{c}|unparsed")]
    for c in found["amount"]:
        x = parse_money(F.col(q(c)).cast("string"))
        aggs += [F.min(x).cast("string").alias(f"amount|{c}|min"), F.max(x).cast("string").alias(f"amount|{c}|max"),
                 F.avg(x).cast("string").alias(f"amount|{c}|mean"),
                 F.count(x).cast("string").alias(f"amount|{c}|count")]
    for c in found["account"]:
        aggs.append(F.count_distinct(F.col(q(c))).cast("string").alias(f"account|{c}|distinct"))
    recs = []
    if aggs:
        r = df.agg(*aggs).first().asDict()
        for k, v in r.items():
            role, col, metric = k.split("|")
            recs.append((role, col, metric, v))
    out = spark.createDataFrame(recs, "role string, column_name string, metric string, value string")
    for c in found["description"]:
        t = F.lower(trim_ws(F.col(q(c))))
        top = (df.where(t.isNotNull() & (t != "")).groupBy(t.alias("text")).count()
               .orderBy(F.desc("count"), "text").limit(top_k))
        out = out.unionByName(top.select(F.lit("description").alias("role"), F.lit(c).alias("column_name"),
                                         F.concat(F.lit("top:"), F.col("text")).alias("metric"),
                                         F.col("count").cast("string").alias("value")))
    return out
