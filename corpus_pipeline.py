"""From raw documents to a training corpus: toxic texts go, one of each group of
near-copies stays, texts with benchmark passages go, live-looking secrets are
masked, and the sources are mixed to their weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import benchmark_overlap, near_copies, secret_scan, source_mix, toxicity
from tessera.llm.frames import stage
from tessera.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return toxicity.drop_toxic(docs, read_table(spark, folder, "labels"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_copies.keep_one_per_group(docs, shingle_words=near_copies.SHINGLE_WORDS, max_distance=near_copies.MAX_DISTANCE)


def remove_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return benchmark_overlap.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    masked = secret_scan.mask_live_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return source_mix.take_mix(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near-copies", remove_near_copies),
    ("benchmark decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each is written to the shared folder before the next one reads it."""
    docs = read_table(spark, folder, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, folder), name.replace(" ", "-"))
    return docs
