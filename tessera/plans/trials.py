"""Clinical-trial screening roll-up over ``trial_decisions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.json_text import extract_json
from tessera.functions.scalars import trim_ws
from tessera.sources.tables import read_table


def eligibility_rollup(decisions: DataFrame, keys=("patient_id", "trial_id"), review_share: float = 0.4
                       ) -> DataFrame:
    """Overall status per (patient, trial) from per-criterion decisions.

    NOT ELIGIBLE when an exclusion criterion matched or an inclusion criterion
    did not; else FURTHER REVIEW NEEDED when more than 40% of criteria are
    uncertain; else POTENTIALLY ELIGIBLE. Null decisions count as uncertain.
    """
    t = F.lower(trim_ws("type"))
    d = F.lower(trim_ws("decision"))
    g = decisions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(d == "match").alias("matched"),
        F.count_if(d == "no match").alias("not_matched"),
        F.count_if(d.isNull() | ~d.isin("match", "no match")).alias("uncertain"),
        F.bool_or(F.coalesce((t == "exclusion") & (d == "match"), F.lit(False))
                  | F.coalesce((t == "inclusion") & (d == "no match"), F.lit(False))).alias("_fail"),
        F.avg("confidence").alias("mean_confidence"),
    )
    status = (F.when(F.col("_fail"), "NOT ELIGIBLE")
              .when(F.col("uncertain") > F.lit(review_share) * F.col("total"), "FURTHER REVIEW NEEDED")
              .otherwise("POTENTIALLY ELIGIBLE"))
    return g.select(*keys, status.alias("status"), "total", "matched", "not_matched", "uncertain",
                    "mean_confidence")


def trial_eligibility_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Eligibility status per patient and trial, repeated decision rows counted once."""
    # Rows that share patient and criterion are copies of one decision.
    d = read_table(spark, folder, "trial_decisions").select("patient_id", "trial_id", "criterion_id", "type",
                                                            "decision", "confidence")
    return eligibility_rollup(d.dropDuplicates(["patient_id", "criterion_id"]))


TRIAL_ELIGIBILITY_ROLLUP_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM trial_decisions),
t AS (SELECT patient_id, trial_id, confidence, lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) AS ty,
      lower(regexp_replace(decision, '^\s+|\s+$', '', 'g')) AS de FROM d),
g AS (SELECT patient_id, trial_id, count(*) AS total, count(*) FILTER (WHERE de = 'match') AS matched,
  count(*) FILTER (WHERE de = 'no match') AS not_matched,
  count(*) FILTER (WHERE de IS NULL OR de NOT IN ('match', 'no match')) AS uncertain,
  bool_or(coalesce(ty = 'exclusion' AND de = 'match', false) OR coalesce(ty = 'inclusion' AND de = 'no match', false)) AS f,
  avg(confidence) AS mean_confidence FROM t GROUP BY ALL)
SELECT patient_id, trial_id, CASE WHEN f THEN 'NOT ELIGIBLE' WHEN uncertain > 0.4 * total THEN 'FURTHER REVIEW NEEDED'
  ELSE 'POTENTIALLY ELIGIBLE' END AS status, total, matched, not_matched, uncertain, mean_confidence FROM g
"""


# Fields read from a screening model's JSON answer about one criterion.
DECISION_SCHEMA = "patient_id bigint, criterion_id string, decision string, confidence double, rationale string"
FALLBACK_DECISION = "Uncertain"


def decision_payloads(replies: DataFrame, column: str = "reply") -> DataFrame:
    """Recover each reply's JSON decision and type its fields.

    A reply whose object cannot be recovered, or lacks a decision, falls back
    to an ``Uncertain`` decision with no confidence, so it counts toward
    further review in :func:`eligibility_rollup` instead of being lost.
    """
    parsed = extract_json(replies, column, DECISION_SCHEMA, out="answer", required=("decision",))
    ok = F.col("answer_ok")
    return parsed.select(
        *replies.columns,
        F.col("answer_method").alias("method"),
        ok.alias("recovered"),
        F.when(ok, F.col("answer.decision")).otherwise(F.lit(FALLBACK_DECISION)).alias("decision"),
        F.when(ok, F.col("answer.confidence")).alias("confidence"),
        F.when(ok, F.col("answer.rationale")).alias("rationale"),
    )
