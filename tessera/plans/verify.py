"""Verification jobs: distribution drift and before/after checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import drift as D
from tessera.operators.series import column_literal
from tessera.sources.tables import read_table

DRIFT_COLUMNS = ["voltage_v", "current_a", "power_w", "brightness_pct"]


def split_by_span(df: DataFrame, ts: str, days: int) -> tuple[DataFrame, DataFrame]:
    """Rows in the first ``days`` of the table's own time span, and the rest."""
    cut = column_literal(df, F.min(ts), ts) + F.expr(f"INTERVAL {int(days)} DAYS")
    return df.where(F.col(ts) < cut), df.where(F.col(ts) >= cut)


def ks_drift(spark: SparkSession, folder: str) -> DataFrame:
    """KS drift of the telemetry measures between the first 15 days and the rest."""
    before, after = split_by_span(read_table(spark, folder, "light_readings"), "timestamp", 15)
    return D.ks_drift(before, after, DRIFT_COLUMNS)


KS_DRIFT_SQL = """
WITH s AS (SELECT min(timestamp) + INTERVAL 15 DAY AS cut FROM light_readings),
c AS (SELECT CASE WHEN timestamp < cut THEN 0 ELSE 1 END AS side, voltage_v, current_a, power_w, brightness_pct
      FROM light_readings, s),
u AS (SELECT side, 'voltage_v' AS column_name, voltage_v AS v FROM c UNION ALL
      SELECT side, 'current_a', current_a FROM c UNION ALL SELECT side, 'power_w', power_w FROM c UNION ALL
      SELECT side, 'brightness_pct', brightness_pct FROM c),
v AS (SELECT column_name, v, count(*) FILTER (WHERE side = 0) AS c1, count(*) FILTER (WHERE side = 1) AS c2
      FROM u WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY ALL),
n AS (SELECT column_name, sum(c1) AS n1, sum(c2) AS n2 FROM v GROUP BY ALL),
f AS (SELECT column_name, sum(c1) OVER w / n1 AS f1, sum(c2) OVER w / n2 AS f2 FROM v JOIN n USING (column_name)
      WINDOW w AS (PARTITION BY column_name ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
d AS (SELECT column_name, max(abs(f1 - f2)) AS d_stat FROM f GROUP BY ALL),
z AS (SELECT column_name, n1, n2, d_stat, sqrt(n1 * n2 / (n1 + n2)) * d_stat AS z FROM d JOIN n USING (column_name)
      WHERE n1 > 10 AND n2 > 10),
p AS (SELECT column_name, least(greatest(sum(2 * (CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END) * exp(-2 * k * k * z * z)),
      0), 1) AS p FROM z, range(1, 101) t(k) WHERE z > 0 GROUP BY ALL)
SELECT z.column_name, n1::BIGINT AS n_before, n2::BIGINT AS n_after, d_stat, coalesce(p.p, 1.0) AS p_value,
  coalesce(p.p, 1.0) < 0.01 AS drift FROM z LEFT JOIN p USING (column_name)
"""


def verify_transformation(spark: SparkSession, folder: str) -> DataFrame:
    """Checks of a cleaned lot table (no null or negative quantities, stage
    filled with 'Processing') against the raw one."""
    before = read_table(spark, folder, "produce_lots")
    after = before.where(F.col("quantity_kg").isNotNull() & (F.col("quantity_kg") >= 0)).withColumn(
        "stage", F.coalesce("stage", F.lit("Processing")))
    return D.verify(before, after, max_loss=0.2)
