"""Strict JSON recovery from noisy replies, and streaming device features that
survive a restart without losing or double-counting rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tessera.functions.json_text import extract_json, recover_object
from tessera.operators import telemetry as TL
from tessera.plans.trials import decision_payloads
from tessera.streaming import device_features as SD


def test_recover_object_rules():
    assert recover_object('{"a": 1}') == ('{"a": 1}', "whole")
    assert recover_object('Sure! {"a": 1} hope that helps') == ('{"a": 1}', "braces")
    # Two objects side by side do not form one object, whole or braces.
    assert recover_object('{"a": 1}{"b": 2}') == (None, None)
    assert recover_object("[1, 2]") == (None, None)
    assert recover_object('{"a": ') == (None, None)
    assert recover_object(None) == (None, None)


def test_extract_json_strips_fences_and_types_fields(spark):
    # Made-up model replies.
    replies = spark.createDataFrame([
        (1, '```json\n{"decision": "Match", "confidence": 0.9}\n```'),
        (2, 'Answer: {"decision": "No Match", "confidence": "high"} done'),
        (3, "no json here"),
        (4, None),
        (5, '```\n{"confidence": 0.2}\n```'),
    ], "id int, reply string")
    out = {r["id"]: r for r in extract_json(replies, "reply", "decision string, confidence double",
                                            out="a", required=("decision",)).collect()}
    assert out[1]["a_method"] == "whole" and out[1]["a"]["decision"] == "Match" and out[1]["a_ok"]
    assert out[2]["a_method"] == "braces" and out[2]["a"]["confidence"] is None and out[2]["a_ok"]
    assert out[3]["a_json"] is None and not out[3]["a_ok"]
    assert out[4]["a_method"] is None and not out[4]["a_ok"]
    assert out[5]["a_method"] == "whole" and not out[5]["a_ok"]


def test_decision_payloads_fall_back_to_uncertain(spark):
    # Made-up screening replies.
    replies = spark.createDataFrame([(1, '{"decision": "Match", "confidence": 0.7}'), (2, "garbled {")],
                                    "patient_id long, reply string")
    out = {r["patient_id"]: r for r in decision_payloads(replies).collect()}
    assert out[1]["decision"] == "Match" and out[1]["recovered"]
    assert out[2]["decision"] == "Uncertain" and out[2]["confidence"] is None and not out[2]["recovered"]


def _readings(spark, rows):
    return spark.createDataFrame(rows, SD.READING_SCHEMA)


def test_stream_restart_matches_batch_features(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 3, 1)

    def row(node, minute, v, p, late=0):
        ts = t0 + dt.timedelta(minutes=minute)
        return (node, ts, ts + dt.timedelta(hours=late), 1.0, 2.0, v, 0.1, p, 50.0, "Highway", None)

    first = [row("a", 0, 230.0, 40.0), row("a", 1, 231.0, 0.0), row("b", 0, 229.0, 6.0),
             row("a", 1, 231.0, 0.0)]                       # an exact repeat
    second = [row("a", 2, None, None), row("b", 1, 250.0, 60.0, late=48),
              row("b", 0, 229.0, 6.0), row("c", 5, 230.0, 3.0)]   # a repeat across batches, a late row
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    src, ckpt, out = (os.path.join(base, x) for x in ("source", "checkpoint", "features"))
    _readings(spark, first).write.parquet(os.path.join(src, "drop_0"))
    SD.start_feature_stream(spark, os.path.join(src, "*"), ckpt, out).awaitTermination()
    _readings(spark, second).write.parquet(os.path.join(src, "drop_1"))
    SD.start_feature_stream(spark, os.path.join(src, "*"), ckpt, out).awaitTermination()
    # A third start with no new files changes nothing.
    SD.start_feature_stream(spark, os.path.join(src, "*"), ckpt, out).awaitTermination()
    got = {r["node_id"]: r for r in SD.current_features(spark, out).collect()}
    batch = TL.device_features(_readings(spark, first + second).dropDuplicates(["node_id", "timestamp"]))
    want = {r["node_id"]: r for r in batch.collect()}
    assert set(got) == set(want) == {"a", "b", "c"}
    for k in want:
        for c in SD.FEATURE_COLUMNS[1:]:
            assert abs(got[k][c] - want[k][c]) < 1e-9, (k, c, got[k][c], want[k][c])
    assert got["a"]["n_readings"] == 3 and got["b"]["n_readings"] == 2
    assert got["c"]["std_v"] == 0.0 and got["c"]["on_ratio"] == 0.0
    assert SD.current_features(spark, out).where(F.col("node_id") == "a").count() == 1


def test_small_files_share_a_batch(spark):
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    readings = spark.range(60).selectExpr("concat('n', id % 7) AS node_id", "timestamp_ntz '2026-03-01 00:00:00' + make_interval(0, 0, 0, 0, 0, int(id)) AS timestamp", "40D AS power_w")
    readings.repartition(12).write.parquet(f"{base}/source/drop_0")
    SD.start_feature_stream(spark, f"{base}/source/*", f"{base}/checkpoint", f"{base}/out", bytes_per_batch=1 << 20).awaitTermination()
    assert len([d for d in os.listdir(f"{base}/out/changes") if d.startswith("batch_id=")]) == 1
    assert SD.current_features(spark, f"{base}/out").agg(F.sum("n_readings")).first()[0] == 60
