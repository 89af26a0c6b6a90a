"""Composite top-k, previews, lookups with defaults, JSON records and text corpora."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import Row

from tessera.operators.relational import lookup_with_default, ordered_preview, rank_by_composite
from tessera.sources.files import explode_keyed_map, load_json_records, read_json_records, read_text_corpus


def test_rank_by_composite_top_k_per_owner(spark):
    df = spark.createDataFrame([
        ("u1", 1, 9.0, 8.0, 7.0), ("u1", 2, 5.0, 5.0, 5.0), ("u1", 3, 9.0, None, 7.0),
        ("u2", 4, 1.0, 1.0, 1.0), ("u2", 5, None, None, None), (None, 6, 1.0, 1.0, 1.0), ("u1", 7, 8.0, 8.0, 8.0), ("u1", 8, 9.0, 9.0, 5.0),
    ], "owner string, idea long, a double, b double, c double")
    got = [(r["owner"], r["idea"], r["rank"], r["overall"]) for r in
           rank_by_composite(df, ["owner"], ["a", "b", "c"], "idea", k=2).orderBy("owner", "rank").collect()]
    assert got == [("u1", 1, 1, 8.0), ("u1", 7, 2, 8.0), ("u2", 4, 1, 1.0)]


def test_ordered_preview(spark):
    df = spark.range(100).selectExpr("id", "(id * 7) % 100 AS v")
    assert [r["v"] for r in ordered_preview(df, ["v"], 3).collect()] == [0, 1, 2]


def test_lookup_with_default(spark):
    cases = spark.createDataFrame([(1, "Sale"), (2, "Gift"), (3, None)], "id int, kind string")
    dim = spark.createDataFrame([("Sale", 15, "Tahsildar")], "kind string, days int, authority string")
    got = {r["id"]: (r["days"], r["authority"]) for r in
           lookup_with_default(cases, dim, "kind", {"days": 30, "authority": "Revenue office"}).collect()}
    assert got == {1: (15, "Tahsildar"), 2: (30, "Revenue office"), 3: (30, "Revenue office")}


def test_json_records_and_keyed_maps(spark):
    folder = tempfile.mkdtemp(prefix="json-", dir="/tmp")
    with open(os.path.join(folder, "a.json"), "w") as fh:
        fh.write(json.dumps({"tier": "tier1", "shares": {"food": 40.0, "rent": 12.5}}) + "\n")
        fh.write(json.dumps({"tier": "tier2", "shares": {"food": 38.0}}) + "\n")
    df, _ = read_json_records(spark, folder, "tier string, shares map<string, double>")
    rows = sorted(tuple(r) for r in explode_keyed_map(df, "shares", "category", "share").collect())
    assert rows == [("tier1", "food", 40.0), ("tier1", "rent", 12.5), ("tier2", "food", 38.0)]


def test_text_corpus_one_row_per_file(spark):
    folder = tempfile.mkdtemp(prefix="corpus-", dir="/tmp")
    texts = {"a.txt": "line one\nline two\n", "b.txt": "only line"}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
    got = {os.path.basename(r["path"]): r["text"] for r in read_text_corpus(spark, folder).collect()}
    assert got == texts


def test_damaged_json_lines_stay_whole(spark, tmp_path):
    """Made-up lines: whole records in any field order, and lines damaged in different ways."""
    whole = ['{"id": 1, "name": "a", "debts": []}', '{"name": "b", "id": 2}', ' {"id": null, "debts": [{"x": 1.5}], "more": [1]} ', "{}"]
    damaged = ['{"id": 3, "name": "c', '{"id": 4}{"id": 5}', '{"id": 6} rest', '[{"id": 7}]', '{"id": "eight"}', "", "null", "7", '{"id": 9},{"id": 10}', "{'id' 3}"]
    (tmp_path / "lines.json").write_text("\n".join(whole + damaged) + "\n")
    kept = load_json_records(spark, str(tmp_path / "lines.json"), "id int, name string, debts array<struct<x: double>>", str(tmp_path / "aside"))
    assert sorted(map(str, (tuple(r) for r in kept.collect()))) == sorted(map(str, [
        (1, "a", []), (2, "b", None), (None, None, [Row(x=1.5)]), (None, None, None)]))
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "aside")).collect()) == sorted(damaged)
