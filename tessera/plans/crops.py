"""Post-harvest jobs over ``produce_lots`` and the fixed ``loss_factors`` survey."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalars import parse_number, trim_ws
from tessera.sources.tables import read_table

LOSS_CAP_PCT = 16.0
DEFAULT_LOSS_PCT = 2.0
VALUE_PER_KG = 25.0


def crop_loss_rates(lots: DataFrame, losses: DataFrame) -> DataFrame:
    """Summed loss percentage per distinct lower-cased crop.

    The loss survey is a fixed table of a few hundred rows, so the substring
    match runs as a broadcast nested-loop join against the distinct crops, not
    against the lots; the per-crop result is then equi-joined back to lots.
    """
    crops = lots.select(F.lower(trim_ws("crop")).alias("crop_key")).where(F.col("crop_key").isNotNull()).distinct()
    usable = losses.select(F.lower(F.col("commodity")).alias("commodity"),
                           parse_number(trim_ws("loss_percentage")).alias("pct")).where(F.col("pct").isNotNull())
    matched = crops.join(F.broadcast(usable), F.col("commodity").contains(F.col("crop_key")))
    return matched.groupBy("crop_key").agg(F.sum("pct").alias("uncapped_pct"))


def capped_loss(lots: DataFrame, losses: DataFrame) -> DataFrame:
    """Expected loss per lot: percentage capped at 16 (2.0 without a usable
    survey row), loss in kg and its value at 25 per kg."""
    rates = crop_loss_rates(lots, losses)
    j = lots.withColumn("crop_key", F.lower(trim_ws("crop"))).join(rates, "crop_key", "left")
    pct = F.when(F.col("uncapped_pct").isNull(), F.lit(DEFAULT_LOSS_PCT)).otherwise(
        F.round(F.least(F.col("uncapped_pct"), F.lit(LOSS_CAP_PCT)), 1))
    kg = F.round(F.col("quantity_kg") * F.col("loss_pct") / 100.0, 1)
    return j.withColumn("loss_pct", pct).withColumn("loss_kg", kg).select(
        "lot_id", "loss_pct", "uncapped_pct", "loss_kg", F.round(F.lit(VALUE_PER_KG) * F.col("loss_kg"), 0).alias(
            "loss_value"))


def capped_crop_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Expected post-harvest loss of every lot."""
    return capped_loss(read_table(spark, folder, "produce_lots"), read_table(spark, folder, "loss_factors"))


CAPPED_CROP_LOSS_SQL = r"""
WITH l AS (SELECT lot_id, quantity_kg, lower(regexp_replace(crop, '^\s+|\s+$', '', 'g')) AS k FROM produce_lots),
f AS (SELECT lower(commodity) AS c, regexp_replace(loss_percentage, '^\s+|\s+$', '', 'g') AS p FROM loss_factors),
u AS (SELECT c, p::DOUBLE AS pct FROM f WHERE regexp_full_match(p, '[+-]?(\d+(\.\d*)?|\.\d+)')),
r AS (SELECT k, sum(pct) AS s FROM (SELECT DISTINCT k FROM l WHERE k IS NOT NULL) d JOIN u ON contains(u.c, d.k) GROUP BY k),
x AS (SELECT l.lot_id, l.quantity_kg, r.s AS uncapped_pct,
      CASE WHEN r.s IS NULL THEN 2.0 ELSE round(least(r.s, 16), 1) END AS loss_pct FROM l LEFT JOIN r USING (k))
SELECT lot_id, loss_pct, uncapped_pct, round(quantity_kg * loss_pct / 100, 1) AS loss_kg,
  round(25 * round(quantity_kg * loss_pct / 100, 1), 0) AS loss_value FROM x
"""


def scheme_rules(home_region: str = "valora", staple_crops=("Rice", "Wheat")):
    """``(scheme, condition)`` in order; a lot qualifies for every scheme whose condition holds."""
    qty = F.col("quantity_kg")
    return [
        ("warehouse", qty >= 1000),
        ("free_storage", (qty >= 500) & trim_ws("crop").isin(list(staple_crops))
         & F.lower(F.col("region")).contains(home_region)),
        ("direct_benefit", F.lit(True)),
    ]


def eligible_schemes(lots: DataFrame, rules=None) -> DataFrame:
    rules = rules or scheme_rules()
    arr = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in rules]))
    return lots.select("lot_id", F.explode(arr).alias("scheme"))


def scheme_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """Every support scheme each lot qualifies for."""
    return eligible_schemes(read_table(spark, folder, "produce_lots"))


SCHEME_ELIGIBILITY_SQL = r"""
SELECT lot_id, 'warehouse' AS scheme FROM produce_lots WHERE quantity_kg >= 1000
UNION ALL
SELECT lot_id, 'free_storage' FROM produce_lots WHERE quantity_kg >= 500
  AND regexp_replace(crop, '^\s+|\s+$', '', 'g') IN ('Rice', 'Wheat') AND contains(lower(region), 'valora')
UNION ALL
SELECT lot_id, 'direct_benefit' FROM produce_lots
"""


SEVERITIES = ["severe", "high", "medium", "low"]


def lot_pest_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The pests that threaten each produce lot, by its crop, with their highest
    listed severity; unknown severities count as Medium. A lot without any has the pest ``none``."""
    folded = lambda c: F.nullif(F.lower(trim_ws(c)), F.lit(""))
    listed = read_table(spark, folder, "crop_pests").select(folded("crop").alias("crop_key"), folded("pest").alias("pest"), folded("severity").alias("severity"))
    place = F.array_position(F.array(*map(F.lit, SEVERITIES)), F.coalesce("severity", F.lit("")))
    worst = listed.dropna(subset=["crop_key", "pest"]).groupBy("crop_key", "pest").agg(F.min(F.when(place > 0, place).otherwise(3)).cast("int").alias("place"))
    lots = read_table(spark, folder, "produce_lots").select("lot_id", folded("crop").alias("crop_key"))
    return lots.join(worst, "crop_key", "left").select(
        "lot_id", F.coalesce("pest", F.lit("none")).alias("pest"), F.initcap(F.get(F.array(*map(F.lit, SEVERITIES)), F.col("place") - 1)).alias("severity"))


def _folded(c: str) -> str:
    return f"nullif(lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')), '')"


LOT_PEST_LOOKUP_SQL = f"""
WITH p AS (SELECT {_folded('crop')} AS crop, {_folded('pest')} AS pest,
  min(CASE {_folded('severity')} WHEN 'severe' THEN 1 WHEN 'high' THEN 2 WHEN 'low' THEN 4 ELSE 3 END) AS s FROM crop_pests GROUP BY ALL)
SELECT lot_id, coalesce(p.pest, 'none') AS pest, ['Severe', 'High', 'Medium', 'Low'][s] AS severity
FROM produce_lots l LEFT JOIN p ON p.crop = {_folded('l.crop')} AND p.pest IS NOT NULL
"""
