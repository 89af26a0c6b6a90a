"""Street-light telemetry jobs over ``light_readings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import anomaly
from tessera.operators import series as S
from tessera.operators import telemetry as TL
from tessera.operators.quality import Issue, issue_rows, severity_of
from tessera.session import output_dir
from tessera.sources.tables import read_table

AS_OF = "2026-04-01"
CLEAN_COLUMNS = ["node_id", "timestamp", "latitude", "longitude", "voltage_v", "current_a", "power_w",
                 "brightness_pct", "road_type"]


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "light_readings")


def clean_power_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Usable readings: no null measure, exact repeats kept once. How many rows
    were dropped for either reason is written to the table ``dropped_readings``."""
    raw = readings(spark, folder).select(*CLEAN_COLUMNS)
    clean = TL.clean_readings(raw)
    rows, complete = raw.agg(F.count(F.lit(1)), F.count_if(TL.is_complete(raw))).first()
    spark.createDataFrame([("null measure", rows - complete), ("repeated", complete - clean.count())], "reason string, rows long").write.mode(
        "overwrite").parquet(output_dir(spark, folder, "dropped_readings"))
    return clean


CLEAN_POWER_READINGS_SQL = """
SELECT DISTINCT node_id, timestamp, latitude, longitude, voltage_v, current_a, power_w, brightness_pct, road_type
FROM (SELECT DISTINCT * FROM light_readings WHERE node_id IS NOT NULL AND timestamp IS NOT NULL
      AND latitude IS NOT NULL AND longitude IS NOT NULL AND voltage_v IS NOT NULL AND current_a IS NOT NULL
      AND power_w IS NOT NULL AND brightness_pct IS NOT NULL)
"""


def device_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per-device features over all readings, exact repeats counted once.

    Rows that agree on device and time are copies, so repeats are dropped on
    that key after pruning to the columns the features use; the key spreads a
    busy device over many tasks before the per-device aggregate combines it.
    """
    return TL.device_features(readings(spark, folder).select(*CLEAN_COLUMNS).dropDuplicates(["node_id", "timestamp"]))


def _first_sql(col: str) -> str:
    return f"arg_min({col}, timestamp) FILTER (WHERE {col} IS NOT NULL)"


DEVICE_FEATURES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM light_readings),
g AS (SELECT node_id, {_first_sql('latitude')} AS latitude, {_first_sql('longitude')} AS longitude,
  {_first_sql('road_type')} AS road_type, count(*) AS n_readings,
  avg(voltage_v) AS avg_v, stddev_samp(voltage_v) AS std_v, avg(current_a) AS avg_i, stddev_samp(current_a) AS std_i,
  avg(power_w) AS avg_p, stddev_samp(power_w) AS std_p, avg(brightness_pct) AS avg_b,
  count(*) FILTER (WHERE power_w > 5) AS n_on FROM d GROUP BY node_id)
SELECT node_id, coalesce(latitude, 0) AS latitude, coalesce(longitude, 0) AS longitude, road_type, n_readings,
  coalesce(avg_v, 0) AS avg_v, coalesce(std_v, 0) AS std_v, coalesce(avg_i, 0) AS avg_i, coalesce(std_i, 0) AS std_i,
  coalesce(avg_p, 0) AS avg_p, coalesce(std_p, 0) AS std_p, coalesce(avg_b, 0) AS avg_b,
  n_on / n_readings AS on_ratio, coalesce(std_p, 0) / (coalesce(avg_p, 0) + 1e-6) AS cv_p
FROM g
"""


def classify_device_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Fault type and repair priority for every device."""
    return TL.classify_faults(device_features(spark, folder))


CLASSIFY_DEVICE_FAULTS_SQL = f"""
WITH f AS ({DEVICE_FEATURES_SQL})
SELECT node_id,
  CASE WHEN on_ratio < 0.05 THEN 'offline' WHEN on_ratio < 0.6 THEN 'burnt'
       WHEN std_v > 15 OR avg_v > 245 THEN 'voltage_surge' WHEN cv_p > 0.5 THEN 'flickering' ELSE 'unknown' END
    AS fault_type,
  CASE lower(regexp_replace(road_type, '^\\s+|\\s+$', '', 'g')) WHEN 'highway' THEN 'P1' WHEN 'residential' THEN 'P3'
       ELSE 'P2' END AS priority,
  0.92 AS confidence
FROM f
"""


def device_work_orders(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Work orders for every faulty device, written to the work-order table and read back."""
    orders = TL.work_orders(classify_device_faults(spark, folder), as_of)
    path = output_dir(spark, folder, "work_orders")
    orders.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("work_order_id", "node_id", "fault_type", "priority", "hours",
                                           "complexity")


DEVICE_WORK_ORDERS_SQL = f"""
WITH c AS ({CLASSIFY_DEVICE_FAULTS_SQL})
SELECT 'WO-' || node_id || '-20260401' AS work_order_id, node_id, fault_type, priority,
  CASE priority WHEN 'P1' THEN 4 WHEN 'P2' THEN 2 ELSE 1 END::INTEGER AS hours,
  CASE priority WHEN 'P1' THEN 'High' WHEN 'P2' THEN 'Medium' ELSE 'Low' END AS complexity
FROM c WHERE fault_type <> 'unknown'
"""


def standard_scale_features(spark: SparkSession, folder: str) -> DataFrame:
    """Device features standardized with the population standard deviation."""
    return TL.standard_scale(device_features(spark, folder), TL.SCALED_FEATURES, "node_id")


STANDARD_SCALE_FEATURES_SQL = f"""
WITH f AS ({DEVICE_FEATURES_SQL}),
s AS (SELECT {', '.join(f'avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}' for c in TL.SCALED_FEATURES)} FROM f)
SELECT node_id, {', '.join(f'CASE WHEN s_{c} = 0 OR s_{c} IS NULL THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}_z'
                           for c in TL.SCALED_FEATURES)}
FROM f, s
"""


def device_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Isolation-forest anomaly score and flag per device over its scaled features."""
    feats = device_features(spark, folder).cache()
    scaled = TL.standard_scale(feats, TL.FEATURES, "node_id", suffix="")
    return anomaly.isolation_forest(scaled, TL.FEATURES, "node_id", trees=200, sample_size=256)


def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    pred = classify_device_faults(spark, folder)
    truth = TL.first_labels(readings(spark, folder))
    return TL.attach_labels(pred, truth)


def fault_label_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted fault against the first field label per device, over the full label grid."""
    return TL.confusion_matrix(_labelled(spark, folder))


FAULT_LABEL_CONFUSION_SQL = f"""
WITH c AS ({CLASSIFY_DEVICE_FAULTS_SQL}),
t AS (SELECT node_id, arg_min(fault_label, timestamp) FILTER (WHERE fault_label IS NOT NULL) AS truth
      FROM light_readings GROUP BY node_id),
p AS (SELECT coalesce(t.truth, 'unknown') AS truth, c.fault_type AS predicted FROM c LEFT JOIN t USING (node_id)),
l AS (SELECT truth AS l FROM p UNION SELECT predicted FROM p),
n AS (SELECT truth, predicted, count(*) AS n FROM p GROUP BY ALL)
SELECT a.l AS truth, b.l AS predicted, coalesce(n.n, 0)::BIGINT AS count
FROM l a CROSS JOIN l b LEFT JOIN n ON n.truth = a.l AND n.predicted = b.l
"""


def fault_classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and per-class precision, recall, F1 and support of predicted faults."""
    return TL.classification_metrics(fault_label_confusion(spark, folder))


def readings_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures of the telemetry table."""
    return TL.overview(readings(spark, folder), classify_device_faults(spark, folder))


def latest_reading_per_node(spark: SparkSession, folder: str) -> DataFrame:
    """Latest reading of each device by event time."""
    return S.latest_per_key(readings(spark, folder), ["node_id"], "timestamp",
                            ["voltage_v", "power_w", "brightness_pct"])


LATEST_READING_PER_NODE_SQL = """
SELECT DISTINCT node_id, timestamp, voltage_v, power_w, brightness_pct FROM (
  SELECT *, max(timestamp) OVER (PARTITION BY node_id) AS mt FROM light_readings) WHERE timestamp = mt
"""


def recent_readings_window(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Readings within 7 days of the table's latest timestamp."""
    df = readings(spark, folder).select("node_id", "timestamp", "voltage_v", "power_w")
    return S.trailing_window(df, "timestamp", days)


RECENT_READINGS_WINDOW_SQL = """
SELECT node_id, timestamp, voltage_v, power_w FROM light_readings
WHERE timestamp >= (SELECT max(timestamp) FROM light_readings) - INTERVAL 7 DAY
  AND timestamp <= (SELECT max(timestamp) FROM light_readings)
"""


def streetlight_fault_job(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Whole telemetry job.

    Clean readings, build device features, score them with an isolation
    forest, classify faults of the anomalous devices, issue their work orders
    and compare the classification with the field labels. One row per device.
    """
    clean = TL.clean_readings(readings(spark, folder).select(*CLEAN_COLUMNS))
    feats = TL.device_features(clean).cache()
    scaled = TL.standard_scale(feats, TL.FEATURES, "node_id", suffix="")
    scores = anomaly.isolation_forest(scaled, TL.FEATURES, "node_id")
    faults = TL.classify_faults(feats.join(scores.where("is_anomaly").select("node_id"), "node_id", "left_semi"))
    orders = TL.work_orders(faults, as_of).select("node_id", "work_order_id", "hours")
    truth = TL.first_labels(readings(spark, folder))
    out = (feats.select("node_id", "n_readings", "on_ratio", "cv_p").join(scores, "node_id", "left")
           .join(faults.select("node_id", "fault_type", "priority"), "node_id", "left")
           .join(orders, "node_id", "left").join(truth, "node_id", "left"))
    return out.withColumn("fault_type", F.coalesce("fault_type", F.lit("unknown"))).withColumn(
        "truth", F.coalesce("truth", F.lit("unknown"))).withColumn("match", F.col("truth") == F.col("fault_type"))


MEASURES = ["voltage_v", "current_a", "power_w", "brightness_pct"]


def multivariate_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that are odd as a combination of values: the 3% that an isolation
    forest parts most easily from the rest. Their number is written to the table
    ``reading_issues`` as an accuracy issue, in the form of the quality issues."""
    found = anomaly.multivariate_outliers(readings(spark, folder), MEASURES, ["node_id", "timestamp"])
    marked, rows = found.agg(F.count_if("is_outlier"), F.count(F.lit(1))).first()
    issues = [Issue("accuracy", "__all__", severity_of(100.0 * marked / max(rows, 1), 8, 2), marked)] if marked else []
    issue_rows(spark, issues).write.mode("overwrite").parquet(output_dir(spark, folder, "reading_issues"))
    return found.select("node_id", "timestamp", "score", "is_outlier")


def device_outage_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """When each street light stayed dark at night, and for how long."""
    return TL.outage_episodes(readings(spark, folder).select("node_id", "timestamp", "power_w"))


DEVICE_OUTAGE_EPISODES_SQL = """
WITH night AS (SELECT DISTINCT node_id, timestamp, power_w > 5 AS lit FROM light_readings
               WHERE power_w IS NOT NULL AND (hour(timestamp) >= 18 OR hour(timestamp) < 6)),
runs AS (SELECT *, CASE WHEN lead(lit) OVER w THEN lead(timestamp) OVER w END AS next_lit, count(*) FILTER (WHERE lit) OVER (w ROWS UNBOUNDED PRECEDING) AS run
         FROM night WINDOW w AS (PARTITION BY node_id ORDER BY timestamp))
SELECT node_id, min(timestamp) AS start_ts, max(timestamp) AS last_dark_ts, max(next_lit) AS restored_ts, count(*) AS n_readings
FROM runs WHERE NOT lit GROUP BY node_id, run
"""


def device_fault_evaluation_all(spark: SparkSession, folder: str) -> DataFrame:
    """How well faults are told on all labelled devices, and the recall that is lost
    because the fault job classifies only anomalous ones."""
    truth = TL.first_labels(readings(spark, folder)).where("truth IS NOT NULL")
    judged = (truth.join(classify_device_faults(spark, folder).select("node_id", "fault_type"), "node_id")
              .join(device_anomaly_scores(spark, folder).select("node_id", "is_anomaly"), "node_id", "left"))
    return TL.gated_recall(judged.select("truth", "fault_type", F.coalesce("is_anomaly", F.lit(False)).alias("flagged")))
