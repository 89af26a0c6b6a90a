import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators import anomaly
from tessera.operators import telemetry as TL
from tessera.plans import telemetry as TP
from tessera.plans import thermal as TH
from tessera.session import output_dir
from tests.oracle import assert_same, duck

CASES = [
    (TP.clean_power_readings, TP.CLEAN_POWER_READINGS_SQL),
    (TP.device_features, TP.DEVICE_FEATURES_SQL),
    (TP.classify_device_faults, TP.CLASSIFY_DEVICE_FAULTS_SQL),
    (TP.device_work_orders, TP.DEVICE_WORK_ORDERS_SQL),
    (TP.standard_scale_features, TP.STANDARD_SCALE_FEATURES_SQL),
    (TP.fault_label_confusion, TP.FAULT_LABEL_CONFUSION_SQL),
    (TP.device_outage_episodes, TP.DEVICE_OUTAGE_EPISODES_SQL),
    (TP.latest_reading_per_node, TP.LATEST_READING_PER_NODE_SQL),
    (TP.recent_readings_window, TP.RECENT_READINGS_WINDOW_SQL),
    (TH.clean_thermal_readings, TH.CLEAN_THERMAL_READINGS_SQL),
    (TH.sigma_zones, TH.SIGMA_ZONES_SQL),
    (TH.zone_summary, TH.ZONE_SUMMARY_SQL),
    (TH.location_summary, TH.LOCATION_SUMMARY_SQL),
    (TH.temperature_trend_pivot, TH.TEMPERATURE_TREND_PIVOT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sql, sf01)


def test_metrics_consistent(spark, sf01):
    m = {r["label"]: r for r in TP.fault_classification_metrics(spark, sf01).collect()}
    conf = TP.fault_label_confusion(spark, sf01).toPandas()
    total = conf["count"].sum()
    correct = conf[conf.truth == conf.predicted]["count"].sum()
    assert m["__overall__"]["support"] == total
    assert abs(m["__overall__"]["accuracy"] - correct / total) < 1e-12
    for lab, r in m.items():
        assert 0 <= r["precision"] <= 1 and 0 <= r["recall"] <= 1


def test_overview(spark, sf01):
    r = TP.readings_overview(spark, sf01).first()
    w = duck("SELECT count(*) AS n, count(DISTINCT node_id) AS d FROM light_readings", sf01).iloc[0]
    assert r["rows"] == w["n"] and r["devices"] == w["d"]
    assert r["healthy"] + r["flagged"] == r["devices"]


def test_isolation_forest_ranks_planted_outliers_first(spark):
    import random

    rnd = random.Random(7)
    rows = [(f"n{i}", rnd.gauss(0, 1), rnd.gauss(0, 1)) for i in range(400)]
    rows += [("out1", 9.0, 9.0), ("out2", -8.0, 10.0)]
    df = spark.createDataFrame(rows, "k string, a double, b double")
    scored = anomaly.isolation_forest(df, ["a", "b"], "k", trees=100, sample_size=128).orderBy("anomaly_score")
    top = [r["k"] for r in scored.limit(2).collect()]
    assert set(top) == {"out1", "out2"}
    flagged = {r["k"] for r in scored.where("is_anomaly").collect()}
    assert {"out1", "out2"} <= flagged


def test_anomaly_scores_cover_every_device(spark, sf001):
    s = TP.device_anomaly_scores(spark, sf001)
    assert s.count() == TP.device_features(spark, sf001).count()


def test_outages_join_across_days(spark):
    """Runs that go on over days, begin or end the data, or last a single reading."""
    rng = random.Random(5)
    start = dt.datetime(2026, 3, 1)
    rows = [(f"n{k}", start + dt.timedelta(hours=h), rng.choice([0.0, 0.0, 0.0, 40.0, None]) if k else 0.0) for k in range(6) for h in range(120)]
    got = TL.outage_episodes(spark.createDataFrame(rows + rows[:9], "node_id string, timestamp timestamp_ntz, power_w double"))
    want = []
    for node in sorted({r[0] for r in rows}):
        run = []
        for _, at, power in [r for r in rows if r[0] == node and r[2] is not None and not 6 <= r[1].hour < 18]:
            if power > 5 and run:
                want.append((node, run[0], run[-1], at, len(run)))
            run = [] if power > 5 else [*run, at]
        if run:
            want.append((node, run[0], run[-1], None, len(run)))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_outliers_by_combination(spark, sf001):
    """Three percent marked, none scored above an unmarked one, whatever the order of the rows."""
    table = TP.readings(spark, sf001)
    found = anomaly.multivariate_outliers(table, TP.MEASURES, ["node_id", "timestamp"]).toPandas()
    assert len(found) == table.select("node_id", "timestamp").distinct().count()
    assert abs(found.is_outlier.mean() - 0.03) <= max(0.001, 1 / len(found))
    assert found[found.is_outlier].score.max() <= found[~found.is_outlier].score.min()
    far = (found.voltage_v - found.voltage_v.median()).abs()
    assert far[found.is_outlier].mean() > far[~found.is_outlier].mean()
    assert (found.groupby(TP.MEASURES).score.nunique() == 1).all()
    again = anomaly.multivariate_outliers(table.orderBy("power_w").repartition(5), TP.MEASURES, ["node_id", "timestamp"]).toPandas()
    both = found.merge(again, on=["node_id", "timestamp"])
    assert (both.score_x == both.score_y).all() and (both.is_outlier_x == both.is_outlier_y).all()
    few = anomaly.multivariate_outliers(table.limit(9), TP.MEASURES, ["node_id", "timestamp"])
    assert few.where("is_outlier").count() == 0 and anomaly.multivariate_outliers(table.limit(0), TP.MEASURES, ["node_id", "timestamp"]).count() == 0


def test_dropped_readings_are_counted(spark, sf001):
    kept = TP.clean_power_readings(spark, sf001).count()
    dropped = spark.read.parquet(output_dir(spark, sf001, "dropped_readings")).agg({"rows": "sum"}).first()[0]
    assert kept + dropped == TP.readings(spark, sf001).count()


def test_fault_evaluation_of_all_devices(spark, sf01):
    got = {r.label: r for r in TP.device_fault_evaluation_all(spark, sf01).collect()}
    counts = TP.fault_label_confusion(spark, sf01).toPandas()
    labelled = duck("SELECT count(DISTINCT node_id) AS n FROM light_readings WHERE fault_label IS NOT NULL", sf01).n[0]
    assert sum(r.support for r in got.values()) == labelled
    for label, r in got.items():
        hits = counts[(counts.truth == label) & (counts.predicted == label)]["count"].sum()
        assert r.gated_hits <= r.hits and (label == "unknown" or r.hits == hits) and abs(r.recall - r.hits / r.support) < 1e-12
        assert abs(r.recall_lost - (r.hits - r.gated_hits) / r.support) < 1e-12
