"""Toxicity: restored disguises, held-out accuracy, odd rows. Insults are made up for the test."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tessera.llm.toxicity import DISGUISED, add_toxicity, document_toxicity, drop_toxic, plain_letters, train
from tests.conftest import data_root

WORDS = "the quick river stone garden walks under morning light with seven quiet people reading old letters about winter trees".split()


@pytest.fixture(scope="module")
def tables(spark):
    rows, labels = [], []
    for k in range(600):
        words = [WORDS[(k * 7 + j * (k % 5 + 1)) % len(WORDS)] for j in range(30)]
        toxic = k % 5 == 0
        if toxic:
            words[k % 20] = ("stupid", "idiot", "worthless")[k // 5 % 3]
        rows.append((k, " ".join(words) + f" {k}"))
        labels.append((k, int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_disguised_words_are_restored_and_scored(spark, tables):
    model = train(*tables)
    clean = "the old garden walks under quiet trees"
    assert model.score(clean) < 0.2 and model.score(None) < 0.5 and model.score("") < 0.5
    for word in ("idiot", "1d10t", "i d i o t", "i.d.i.o.t", "IDIOOOOOT", "$tup1d", "stuuuupid", "w0rthle5s", "id!ot",
                 "idi\u043et", "id\u200biot", "ｉｄｉｏｔ", "i\nd\ni\no\nt", "(i)(d)(i)(o)(t)", "[i] [d] [i] [o] [t]", "i*d*i*o*t", "i   d   i   o   t", "st*pid"):
        text = f"the old {word}, garden walks"
        assert model.score(text) > 0.7, (word, [model.restorer.restore(m[0]) for m in DISGUISED.finditer(plain_letters(text))])


def test_filter_keeps_clean_rows_and_columns(spark, tables):
    docs, labels = tables
    docs = docs.withColumn("score", F.lit("x")).unionByName(spark.createDataFrame([(None, None, "y"), (7, "", "y"), (8, "stone " * 50_000, "y")], "doc_id long, text string, score string"))
    out = drop_toxic(docs, labels)
    assert out.columns == docs.columns and out.count() == 480 + 3
    assert drop_toxic(docs.limit(0), labels).count() == 0
    assert add_toxicity(docs, train(docs, labels.limit(0))).where("score >= 0.7").count() == 0


@pytest.mark.parametrize("others", [1, 4])
def test_many_toxic_labels(spark, tables, others):
    """Half or four fifths of the labelled texts are toxic."""
    docs, labels = tables
    some = labels.where(f"toxic = 1 or (doc_id % 5 = 1 and doc_id % {others} = 0)")
    model = train(docs, some)
    assert model.score("the old idiot, garden walks") > 0.7 and model.score("the old garden walks under quiet trees") < 0.3


def test_short_words_and_scripts_without_spaces(spark):
    """The short insult is made up, as are the texts."""
    chinese = "今天天气很好我们一起去公园散步看书喝茶然后回家吃饭"
    rows = []
    for k in range(400):
        words = [WORDS[(k * 7 + j * (k % 5 + 1)) % len(WORDS)] for j in range(20)]
        start = k % 11
        run = chinese[start:] + chinese[:start]
        if k % 4 == 0:
            words[k % 20], run = "zub", run[:12] + "笨蛋" + run[12:]
        rows.append((k, f"{' '.join(words)} {k}" if k % 8 < 4 else f"{run}{k}。", int(k % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train(table, table)
    for text in ("the old zub, garden walks", "you zub!", "the old z u b walks", "我们一起去公园散步看书喝茶你是笨蛋然后回家"):
        assert model.score(text) > 0.7, text
    for text in ("the old garden walks under trees", "zubin walks under trees", "我们一起去公园散步看书喝茶然后回家"):
        assert model.score(text) < 0.3, text


def test_held_out_accuracy(spark):
    folder = os.path.join(data_root(), "sf0.01")
    got = document_toxicity(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    right = sum(r.predicted == r.toxic for r in got)
    assert len(got) > 50 and right / len(got) > 0.95
