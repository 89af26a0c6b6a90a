"""Clean a table step by step, by rules. What the rules need to know of a column
is measured once and again only after a step has changed that column."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.scalars import trim_ws
from tessera.operators import cleaning as C
from tessera.operators.profile import is_numeric_type, q
from tessera.operators.quantiles import exact_quantiles
from tessera.session import cut_lineage

#: Fences in interquartile ranges, beyond which values are clamped.
FENCES = 3.0
SENT_BYTES, SALTS = 32 << 20, 64


@dataclass
class RuleStep:
    action: str
    column: str | None
    arguments: dict
    reason: str
    cells_changed: int
    apply: Callable[[DataFrame], DataFrame]
    rows_before: int = 0
    rows_after: int = 0


def repeated_rows(df: DataFrame, rows: int) -> int:
    """How many rows repeat an earlier one. Two hashes stand for a row, so wide tables shuffle little."""
    return rows - df.select(F.xxhash64(*map(q, df.columns)), F.xxhash64(F.lit(1), *map(q, df.columns))).distinct().count()


def spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """``raw, usual, n``: labels that differ from a more frequent one only in case
    or outer white space. Of equally frequent spellings the alphabetically first counts."""
    labels = df.where(F.col(q(column)).isNotNull()).groupBy(F.col(q(column)).alias("raw")).agg(F.count(F.lit(1)).alias("n"))
    labels = labels.withColumn("folded", F.lower(trim_ws("raw")))
    usual = labels.groupBy("folded").agg(F.min(F.struct((-F.col("n")).alias("least"), "raw"))["raw"].alias("usual"))
    return labels.join(usual, "folded").where("raw <> usual").select("raw", "usual", "n")


def with_usual_spelling(df: DataFrame, column: str) -> DataFrame:
    """Every label in its most frequent spelling.

    Up to ``SENT_BYTES`` of spellings are sent to all tasks. More are joined in
    ``SALTS`` copies, so that the rows of a very frequent label, or of none, are
    spread over as many tasks.
    """
    usual = spelling_variants(df, column).select("raw", "usual")
    if (usual.agg(F.sum(F.octet_length("raw") + F.octet_length("usual"))).first()[0] or 0) <= SENT_BYTES:
        joined = df.join(F.broadcast(usual), F.col(q(column)) == F.col("raw"), "left")
    else:
        dealt = df.withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)))
        copies = usual.select("raw", "usual", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_copy"))
        joined = dealt.join(copies, (F.col(q(column)) == F.col("raw")) & (F.col("_salt") == F.col("_copy")), "left")
    return joined.select(*[F.coalesce("usual", q(c)).alias(c) if c == column else F.col(q(c)) for c in df.columns])


class Facts:
    """Figures of a table's columns, measured when a rule first asks for them."""

    def __init__(self) -> None:
        self.nulls: dict[str, int] = {}
        self.variants: dict[str, int] = {}
        self.outliers: dict[str, int] = {}

    def forget(self, column: str | None) -> None:
        """``column`` has changed; None: all have."""
        for known in (self.nulls, self.variants, self.outliers):
            if column is None:
                known.clear()
            known.pop(column, None)

    def variants_of(self, df: DataFrame, column: str) -> int:
        if column not in self.variants:
            self.variants[column] = spelling_variants(df, column).agg(F.sum("n")).first()[0] or 0
        return self.variants[column]

    def nulls_of(self, df: DataFrame, column: str) -> int:
        if missing := [c for c in df.columns if c not in self.nulls]:
            counts = df.agg(*[F.count_if(F.col(q(c)).isNull()) for c in missing]).first()
            self.nulls.update(zip(missing, counts))
        return self.nulls[column]

    def outliers_of(self, df: DataFrame, column: str, columns: list[str]) -> int:
        if missing := [c for c in columns if c not in self.outliers]:
            fences = exact_quantiles(df, missing, [0.25, 0.75])
            beyond = []
            for c in missing:
                q1, q3 = fences[c]
                x = F.col(q(c)).cast("double")
                beyond.append(F.lit(0) if q1 is None else F.count_if((x < q1 - FENCES * (q3 - q1)) | (x > q3 + FENCES * (q3 - q1))))
            self.outliers.update(zip(missing, df.agg(F.count(F.lit(1)), *beyond).first()[1:]))
        return self.outliers[column]


def next_step(df: DataFrame, rows: int, facts: Facts, clamped: set[str]) -> RuleStep | None:
    """The first rule that applies to ``df``."""
    if n := repeated_rows(df, rows):
        return RuleStep("remove_duplicates", None, {}, f"{n} rows repeat another", 0, C.remove_duplicates)
    kinds = {f.name: f.dataType for f in df.schema}
    for c in (c for c, kind in kinds.items() if isinstance(kind, T.StringType)):
        if n := facts.variants_of(df, c):
            return RuleStep("normalize_categories", c, {}, f"{n} labels differ from the usual spelling", n, lambda t, c=c: with_usual_spelling(t, c))
    for c, kind in kinds.items():
        n = facts.nulls_of(df, c)
        if not 0 < n < rows:
            continue
        reason = f"{100 * n / rows:.1f}% missing"
        if is_numeric_type(kind):
            return RuleStep("median_imputation", c, {}, reason, n, lambda t, c=c: C.median_imputation(t, c))
        if n > rows / 2:
            return RuleStep("fill_placeholders", c, {"placeholder": "Unknown"}, reason, n, lambda t, c=c: C.fill_placeholders(t, c, "Unknown"))
        return RuleStep("mode_imputation", c, {}, reason, n, lambda t, c=c: C.mode_imputation(t, c))
    open_ = [c for c, kind in kinds.items() if is_numeric_type(kind) and c not in clamped]
    for c in open_:
        if n := facts.outliers_of(df, c, open_):
            return RuleStep("clamp_iqr_outliers", c, {"multiplier": FENCES}, f"{n} values beyond {FENCES:g} interquartile ranges", n,
                            lambda t, c=c: C.clamp_iqr_outliers(t, c, FENCES))
    return None


def clean_by_rules(df: DataFrame, max_loss: float = 0.2, checkpoint: Callable[[DataFrame], DataFrame] = cut_lineage) -> tuple[DataFrame, list[RuleStep]]:
    """Apply the first rule that fits until none does, and return the table with its steps.

    The rules: rows that repeat whole go; labels get their usual spelling; nulls
    are filled by median, mode or, where most are null, a placeholder; far values
    are clamped once a column. A step is kept only if it loses at most
    ``max_loss`` of the rows and adds no nulls to its column; otherwise it is
    undone and ends the run.
    """
    current, facts, clamped, steps = checkpoint(df), Facts(), set(), []
    rows = current.count()
    while rows and (step := next_step(current, rows, facts, clamped)):
        candidate = checkpoint(step.apply(current))
        measured = [F.count(F.lit(1))] + ([F.count_if(F.col(q(step.column)).isNull())] if step.column else [])
        after, *nulls = candidate.agg(*measured).first()
        if rows - after > max_loss * rows or (nulls and nulls[0] > facts.nulls_of(current, step.column)):
            break
        step.rows_before, step.rows_after = rows, after
        steps.append(step)
        facts.forget(step.column)
        if step.action == "clamp_iqr_outliers":
            clamped.add(step.column)
        current, rows = candidate, after
    return current, steps


def step_rows(spark, steps: list[RuleStep]) -> DataFrame:
    return spark.createDataFrame(
        [(k, s.action, s.column, json.dumps(s.arguments), s.reason, s.rows_before, s.rows_after, s.cells_changed) for k, s in enumerate(steps, 1)],
        "step int, action string, column_name string, arguments string, reason string, rows_before long, rows_after long, cells_changed long")
