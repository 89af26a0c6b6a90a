"""Street-light telemetry: cleaning, per-device features, fault rules, work
orders and evaluation against field labels.

The only large shuffle is the per-device aggregate; it is decomposable (sums,
counts, struct minima), so Spark combines map-side and a gateway device that
holds a tenth of all rows never gathers its raw readings in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.scalars import trim_ws

MEASURES = ["latitude", "longitude", "voltage_v", "current_a", "power_w", "brightness_pct"]
REQUIRED = ["node_id", "timestamp", *MEASURES]
FEATURES = ["avg_v", "std_v", "avg_i", "std_i", "avg_p", "std_p", "avg_b", "on_ratio", "cv_p"]
SCALED_FEATURES = ["avg_v", "std_v", "avg_i", "avg_p", "std_p", "avg_b", "on_ratio", "cv_p"]

# Crew hours, complexity and response target per repair priority.
PRIORITY_HOURS = {"P1": 4, "P2": 2, "P3": 1}
PRIORITY_COMPLEXITY = {"P1": "High", "P2": "Medium", "P3": "Low"}
PRIORITY_RESPONSE = {"P1": "Within 4 hours", "P2": "Within 24 hours", "P3": "Within 72 hours"}
# Materials per fault type.
FAULT_MATERIALS = {
    "offline": "Replacement controller, fuse kit, wiring harness",
    "burnt": "LED module, driver unit, gasket",
    "voltage_surge": "Surge protector, voltage regulator, fuse kit",
    "flickering": "LED driver, connector kit, photocell",
    "unknown": "Inspection kit",
}


def is_complete(df: DataFrame, required: Sequence[str] = REQUIRED) -> Column:
    """Whether no required field of a row is null."""
    return reduce(Column.__and__, [F.col(c).isNotNull() for c in required])


def clean_readings(df: DataFrame, required: Sequence[str] = REQUIRED, kw_columns: Sequence[str] = ()
                   ) -> DataFrame:
    """Drop rows with any null required field, convert kilowatt columns to watts,
    and keep exact repeated rows once."""
    out = df.where(is_complete(df, required))
    for c in kw_columns:
        out = out.withColumn(c, F.col(c) * 1000.0)
    return out.dropDuplicates()


def first_non_null(col: str, order: str = "timestamp") -> F.Column:
    """First non-null value of ``col`` by ``order``, as a decomposable aggregate."""
    return F.min(F.when(F.col(col).isNotNull(), F.struct(F.col(order).alias("o"), F.col(col).alias("v"))))["v"]


def device_features(readings: DataFrame, key: str = "node_id", on_watts: float = 5.0) -> DataFrame:
    """Per-device electrical features from all of its readings.

    Position and road type are the first non-null values by time; voltage,
    current and power get mean and sample std; ``on_ratio`` is the share of all
    rows drawing more than 5 W; ``cv_p`` is std / (mean + 1e-6). Undefined
    features become 0.
    """
    g = readings.groupBy(key).agg(
        first_non_null("latitude").alias("latitude"),
        first_non_null("longitude").alias("longitude"),
        first_non_null("road_type").alias("road_type"),
        F.count(F.lit(1)).alias("n_readings"),
        F.avg("voltage_v").alias("avg_v"), F.stddev_samp("voltage_v").alias("std_v"),
        F.avg("current_a").alias("avg_i"), F.stddev_samp("current_a").alias("std_i"),
        F.avg("power_w").alias("avg_p"), F.stddev_samp("power_w").alias("std_p"),
        F.avg("brightness_pct").alias("avg_b"),
        F.count_if(F.col("power_w") > on_watts).alias("_on"),
    )

    def z(c: str) -> F.Column:
        return F.coalesce(F.when(~F.isnan(F.col(c)), F.col(c)), F.lit(0.0))

    return g.select(
        key, z("latitude").alias("latitude"), z("longitude").alias("longitude"), "road_type", "n_readings",
        *[z(c).alias(c) for c in ["avg_v", "std_v", "avg_i", "std_i", "avg_p", "std_p", "avg_b"]],
        (F.col("_on") / F.col("n_readings")).alias("on_ratio"),
        (z("std_p") / (z("avg_p") + F.lit(1e-6))).alias("cv_p"),
    )


def classify_faults(features: DataFrame, confidence: float = 0.92) -> DataFrame:
    """Rule-based fault type and repair priority per device (first rule wins)."""
    fault = (
        F.when(F.col("on_ratio") < 0.05, "offline")
        .when(F.col("on_ratio") < 0.6, "burnt")
        .when((F.col("std_v") > 15) | (F.col("avg_v") > 245), "voltage_surge")
        .when(F.col("cv_p") > 0.5, "flickering")
        .otherwise("unknown")
    )
    road = F.lower(trim_ws("road_type"))
    priority = F.when(road == "highway", "P1").when(road == "residential", "P3").otherwise("P2")
    return features.select("node_id", fault.alias("fault_type"), priority.alias("priority"),
                           F.lit(confidence).alias("confidence"))


def _lookup(mapping: dict, c: F.Column) -> F.Column:
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, c)


def work_orders(faults: DataFrame, as_of: str) -> DataFrame:
    """A work order per faulty device: id ``WO-<node>-<yyyyMMdd>``, crew hours,
    complexity, response target and materials by fault type."""
    day = F.date_format(F.to_date(F.lit(as_of)), "yyyyMMdd")
    return faults.where(F.col("fault_type") != "unknown").select(
        F.concat(F.lit("WO-"), F.col("node_id"), F.lit("-"), day).alias("work_order_id"),
        "node_id", "fault_type", "priority",
        _lookup(PRIORITY_HOURS, F.col("priority")).cast("int").alias("hours"),
        _lookup(PRIORITY_COMPLEXITY, F.col("priority")).alias("complexity"),
        _lookup(PRIORITY_RESPONSE, F.col("priority")).alias("response_target"),
        _lookup(FAULT_MATERIALS, F.col("fault_type")).alias("materials"),
    )


def standard_scale(df: DataFrame, columns: Sequence[str], key: str, suffix: str = "_z") -> DataFrame:
    """(x - mean) / population std per column; a constant column gives 0."""
    r = df.agg(*[F.avg(c).alias(f"m_{c}") for c in columns], *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]
               ).first()
    out = []
    for c in columns:
        m, s = r[f"m_{c}"], r[f"s_{c}"]
        if m is None or s is None or s == 0 or s != s:
            out.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(c + suffix))
        else:
            out.append(((F.col(c) - F.lit(m)) / F.lit(s)).alias(c + suffix))
    return df.select(key, *out)


def first_labels(readings: DataFrame, key: str = "node_id", label: str = "fault_label") -> DataFrame:
    """First non-null label per key by time."""
    return readings.groupBy(key).agg(first_non_null(label).alias("truth"))


def attach_labels(pred: DataFrame, truth: DataFrame, key: str = "node_id", missing: str = "unknown"
                  ) -> DataFrame:
    """Predictions with their known label (``unknown`` if none) and a match flag."""
    j = pred.join(truth, key, "left").withColumn("truth", F.coalesce("truth", F.lit(missing)))
    return j.withColumn("match", F.col("truth") == F.col("fault_type"))


def confusion_matrix(pairs: DataFrame, truth: str = "truth", pred: str = "fault_type") -> DataFrame:
    """Counts for every (truth, predicted) pair over the sorted union of labels, zeros included.

    The label grid is built by exploding the (small, bounded) label set twice
    inside one row, then the observed counts are joined onto it.
    """
    counts = pairs.groupBy(F.col(truth).alias("truth"), F.col(pred).alias("predicted")).agg(
        F.count(F.lit(1)).alias("count"))
    labels = pairs.select(F.col(truth).alias("l")).union(pairs.select(F.col(pred).alias("l"))).agg(
        F.array_sort(F.collect_set("l")).alias("ls"))
    grid = labels.select(F.explode("ls").alias("truth"), "ls").select("truth", F.explode("ls").alias("predicted"))
    return grid.join(counts, ["truth", "predicted"], "left").select(
        "truth", "predicted", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def classification_metrics(confusion: DataFrame) -> DataFrame:
    """Per-label precision, recall, F1 and support, plus a support-weighted
    ``__overall__`` row with accuracy; zero divisions give 0."""
    tp = confusion.where(F.col("truth") == F.col("predicted")).select(F.col("truth").alias("label"),
                                                                      F.col("count").alias("tp"))
    sup = confusion.groupBy(F.col("truth").alias("label")).agg(F.sum("count").alias("support"))
    predn = confusion.groupBy(F.col("predicted").alias("label")).agg(F.sum("count").alias("npred"))
    per = sup.join(predn, "label", "full").join(tp, "label", "left").fillna(0, ["tp", "support", "npred"])
    p = F.coalesce(F.try_divide(F.col("tp"), F.col("npred")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    per = per.select("label", p.alias("precision"), r.alias("recall"), "support", "tp")
    per = per.withColumn("f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                                       F.col("precision") + F.col("recall")), F.lit(0.0)))
    total = F.sum("support")
    overall = per.agg(
        F.lit("__overall__").alias("label"),
        F.coalesce(F.try_divide(F.sum(F.col("precision") * F.col("support")), total), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide(F.sum(F.col("recall") * F.col("support")), total), F.lit(0.0)).alias("recall"),
        F.coalesce(F.try_divide(F.sum(F.col("f1") * F.col("support")), total), F.lit(0.0)).alias("f1"),
        total.cast("long").alias("support"),
        F.coalesce(F.try_divide(F.sum("tp"), total), F.lit(0.0)).alias("accuracy"),
    )
    rows = per.select("label", "precision", "recall", "f1", F.col("support").cast("long").alias("support"),
                      F.lit(None).cast("double").alias("accuracy"))
    return rows.unionByName(overall)


def overview(readings: DataFrame, faults: DataFrame) -> DataFrame:
    """Headline figures: readings, devices, time range, flagged and healthy devices."""
    r = readings.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("node_id").alias("devices"),
                     F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    f = faults.agg(F.count_if(F.col("fault_type") != "unknown").alias("flagged"))
    row_r, row_f = r.first(), f.first()
    devices, flagged = row_r["devices"], row_f["flagged"] or 0
    spark = readings.sparkSession
    return spark.createDataFrame(
        [(row_r["rows"], devices, row_r["first_ts"], row_r["last_ts"], flagged, devices - flagged,
          (flagged / devices) if devices else 0.0)],
        "rows long, devices long, first_ts timestamp_ntz, last_ts timestamp_ntz, flagged long, healthy long, "
        "flagged_rate double")


def outage_episodes(readings: DataFrame, on_watts: float = 5.0) -> DataFrame:
    """Longest runs of night readings (18:00 to 06:00) at which a device is dark.

    ``readings`` has ``node_id, timestamp, power_w``; repeated readings and those
    without power count once or not at all. ``restored_ts`` is the next night
    reading, null if there is none. Runs are found within each day of a device,
    so that a busy one is spread over tasks; only each day's first and last run
    can go on in another day, and those are joined afterwards.
    """
    hour = F.hour("timestamp")
    night = (readings.where(F.col("power_w").isNotNull() & ((hour >= 18) | (hour < 6))).dropDuplicates(["node_id", "timestamp"])
             .select("node_id", "timestamp", (F.col("power_w") > on_watts).alias("lit"), F.to_date("timestamp").alias("day")))

    def runs(df: DataFrame, order: Sequence[str], keys: Sequence[str], ends: Column) -> DataFrame:
        """``run``: how many rows before this one end a run."""
        before = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn("run", F.coalesce(F.sum(ends.cast("long")).over(before), F.lit(0)))

    dark = F.when(~F.col("lit"), F.col("timestamp"))
    of_day = runs(night, ["timestamp"], ["node_id", "day"], F.col("lit")).groupBy("node_id", "day", "run").agg(
        F.min(dark).alias("start_ts"), F.max(dark).alias("last_dark_ts"),
        F.max(F.when(F.col("lit"), F.col("timestamp"))).alias("restored_ts"), F.count(dark).alias("n_readings"))
    open_ended = (F.col("run") == 0) | F.col("restored_ts").isNull()
    edges = of_day.where(open_ended).withColumnRenamed("run", "of_day")
    joined = runs(edges, ["day", "of_day"], ["node_id"], F.col("restored_ts").isNotNull()).groupBy("node_id", "run").agg(
        F.min("start_ts").alias("start_ts"), F.max("last_dark_ts").alias("last_dark_ts"),
        F.max("restored_ts").alias("restored_ts"), F.sum("n_readings").alias("n_readings"))
    columns = ["node_id", "start_ts", "last_dark_ts", "restored_ts", "n_readings"]
    return of_day.where(~open_ended).select(columns).union(joined.select(columns)).where(F.col("n_readings") > 0)


def gated_recall(judged: DataFrame) -> DataFrame:
    """Recall, precision and F1 per true label of ``judged (truth, fault_type,
    flagged)``, and the recall if only flagged devices are judged. Division by zero gives 0."""
    ratio = lambda a, b: F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b)), F.lit(0.0))
    hit = F.col("truth") == F.col("fault_type")
    labels = judged.groupBy(F.col("truth").alias("label")).agg(
        F.count(F.lit(1)).alias("support"), F.count_if(hit).alias("hits"), F.count_if(hit & F.col("flagged")).alias("gated_hits"))
    predicted = judged.groupBy(F.col("fault_type").alias("label")).agg(F.count(F.lit(1)).alias("predicted"))
    both = labels.join(predicted, "label", "left").withColumns(
        {"recall": ratio("hits", "support"), "precision": ratio("hits", "predicted"), "gated_recall": ratio("gated_hits", "support")})
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0))
    return both.select("label", "support", "hits", "recall", "precision", f1.alias("f1"), "gated_hits", "gated_recall",
                       (F.col("recall") - F.col("gated_recall")).alias("recall_lost"))
