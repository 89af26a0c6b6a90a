"""Land-surface temperature jobs over ``surface_temps``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table


def clean_thermal_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Celsius readings that are clear-sky (mask exactly ``Clear``) and above freezing."""
    df = read_table(spark, folder, "surface_temps")
    c = (F.col("lst_kelvin") - F.lit(273.15)).alias("lst_c")
    return df.where((F.col("lst_kelvin") - 273.15 > 0) & (F.col("cloud_mask") == "Clear")).select(
        "location", "category", "latitude", "longitude", "date", c)


CLEAN_THERMAL_READINGS_SQL = """
SELECT location, category, latitude, longitude, date, lst_kelvin - 273.15 AS lst_c FROM surface_temps
WHERE lst_kelvin - 273.15 > 0 AND cloud_mask = 'Clear'
"""


def zoned(clean: DataFrame) -> DataFrame:
    """Adds ``zone`` by standard deviations above the mean (sample sigma over all rows)."""
    mu, sigma = clean.agg(F.avg("lst_c"), F.stddev_samp("lst_c")).first()
    if mu is None:
        return clean.withColumn("zone", F.lit("Normal"))
    sigma = sigma if sigma is not None and sigma == sigma else 0.0
    x = F.col("lst_c")
    zone = (F.when(x > mu + 2 * sigma, "Critical").when(x > mu + sigma, "High").when(x > mu, "Moderate")
            .otherwise("Normal"))
    return clean.withColumn("zone", zone)


def sigma_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Zone of every clear-sky reading."""
    return zoned(clean_thermal_readings(spark, folder)).select("location", "date", "lst_c", "zone")


SIGMA_ZONES_SQL = f"""
WITH c AS ({CLEAN_THERMAL_READINGS_SQL}), s AS (SELECT avg(lst_c) AS mu, stddev_samp(lst_c) AS sd FROM c)
SELECT location, date, lst_c, CASE WHEN lst_c > mu + 2 * sd THEN 'Critical' WHEN lst_c > mu + sd THEN 'High'
  WHEN lst_c > mu THEN 'Moderate' ELSE 'Normal' END AS zone FROM c, s
"""


def zone_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature statistics and the share of readings per zone."""
    z = sigma_zones(spark, folder)
    n = F.count(F.lit(1))
    return z.agg(
        F.avg("lst_c").alias("mean_c"), F.stddev_samp("lst_c").alias("std_c"), F.min("lst_c").alias("min_c"),
        F.max("lst_c").alias("max_c"),
        *[(F.lit(100.0) * F.count_if(F.col("zone") == zn) / n).alias(f"pct_{zn.lower()}")
          for zn in ["Critical", "High", "Moderate", "Normal"]])


ZONE_SUMMARY_SQL = f"""
WITH z AS ({SIGMA_ZONES_SQL})
SELECT avg(lst_c) AS mean_c, stddev_samp(lst_c) AS std_c, min(lst_c) AS min_c, max(lst_c) AS max_c,
  100.0 * count(*) FILTER (WHERE zone = 'Critical') / count(*) AS pct_critical,
  100.0 * count(*) FILTER (WHERE zone = 'High') / count(*) AS pct_high,
  100.0 * count(*) FILTER (WHERE zone = 'Moderate') / count(*) AS pct_moderate,
  100.0 * count(*) FILTER (WHERE zone = 'Normal') / count(*) AS pct_normal
FROM z
"""


def location_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per location: mean, max, min, modal zone, earliest coordinates and the mean scaled across locations."""
    z = zoned(clean_thermal_readings(spark, folder))
    per = z.groupBy("location").agg(
        F.avg("lst_c").alias("mean"), F.max("lst_c").alias("max_c"), F.min("lst_c").alias("min_c"),
        F.min(F.struct("date", "latitude", "longitude")).alias("first"),
    )
    zones = z.groupBy("location", "zone").agg(F.count(F.lit(1)).alias("n")).groupBy("location").agg(
        F.min(F.struct(F.negative("n").alias("neg"), F.col("zone"))).alias("mz"))
    lo, hi = per.agg(F.min("mean"), F.max("mean")).first()
    scaled = F.lit(0.5) if lo is None or hi == lo else (F.col("mean") - F.lit(lo)) / F.lit(hi - lo)
    return per.join(zones, "location").select(
        "location", F.round("mean", 2).alias("mean_c"), F.round("max_c", 2).alias("max_c"),
        F.round("min_c", 2).alias("min_c"), F.col("mz.zone").alias("modal_zone"),
        F.col("first.latitude").alias("latitude"), F.col("first.longitude").alias("longitude"),
        scaled.alias("scaled"))


LOCATION_SUMMARY_SQL = f"""
WITH c AS ({CLEAN_THERMAL_READINGS_SQL}), s AS (SELECT avg(lst_c) AS mu, stddev_samp(lst_c) AS sd FROM c),
z AS (SELECT c.*, CASE WHEN lst_c > mu + 2 * sd THEN 'Critical' WHEN lst_c > mu + sd THEN 'High'
  WHEN lst_c > mu THEN 'Moderate' ELSE 'Normal' END AS zone FROM c, s),
p AS (SELECT location, avg(lst_c) AS m, max(lst_c) AS mx, min(lst_c) AS mn FROM z GROUP BY location),
f AS (SELECT location, latitude, longitude FROM (SELECT *, row_number() OVER (PARTITION BY location
      ORDER BY date, latitude, longitude) AS r FROM z) WHERE r = 1),
mz AS (SELECT location, zone FROM (SELECT location, zone, row_number() OVER (PARTITION BY location
       ORDER BY count(*) DESC, zone) AS r FROM z GROUP BY location, zone) WHERE r = 1),
b AS (SELECT min(m) AS lo, max(m) AS hi FROM p)
SELECT p.location, round(m, 2) AS mean_c, round(mx, 2) AS max_c, round(mn, 2) AS min_c, mz.zone AS modal_zone,
  f.latitude, f.longitude, CASE WHEN hi = lo THEN 0.5 ELSE (m - lo) / (hi - lo) END AS scaled
FROM p JOIN mz USING (location) JOIN f USING (location), b
"""


def temperature_trend_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature for every (date, location) of the date x location grid, gaps as nulls.

    The result is the whole grid, so the distinct dates and locations are crossed.
    """
    clean = clean_thermal_readings(spark, folder)
    means = clean.groupBy("date", "location").agg(F.avg("lst_c").alias("mean_c"))
    grid = clean.select("date").distinct().crossJoin(clean.select("location").distinct())
    return grid.join(means, ["date", "location"], "left").select("date", "location", "mean_c")


TEMPERATURE_TREND_PIVOT_SQL = f"""
WITH c AS ({CLEAN_THERMAL_READINGS_SQL}), m AS (SELECT date, location, avg(lst_c) AS mean_c FROM c GROUP BY ALL),
d AS (SELECT DISTINCT date FROM c), l AS (SELECT DISTINCT location FROM c)
SELECT d.date, l.location, m.mean_c FROM d CROSS JOIN l LEFT JOIN m ON m.date = d.date AND m.location = l.location
"""
