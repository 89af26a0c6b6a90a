"""JSON records and plain-text corpora read by Spark's own sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Where the reader puts a line that it can't read in full.
DAMAGED = "_damaged"


def read_json_records(spark: SparkSession, path: str, schema: T.StructType | str) -> tuple[DataFrame, DataFrame]:
    """The whole records among the lines under ``path``, and all other lines as ``line``.

    A line is whole if it holds one JSON object and nothing else, and every
    field that ``schema`` names is missing, null or of its type. Nothing is half
    read: a line is in exactly one of the two results. Lines are read in
    parallel, however large a file is.
    """
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    marked = T.StructType([*schema, T.StructField(DAMAGED, T.StringType())])
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    record = F.from_json("line", marked, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": DAMAGED})
    # A JSON reader stops after the first object; as a list, the line must have exactly one entry.
    single = F.col("line").rlike(r"^\s*\{") & (F.json_array_length(F.concat(F.lit("["), "line", F.lit("]"))) == 1)
    read = lines.select("line", record.alias("record")).withColumn(
        "whole", F.coalesce(single & F.col("record").isNotNull() & F.col(f"record.{DAMAGED}").isNull(), F.lit(False)))
    whole = read.where("whole").select(*[F.col("record").getField(f.name).alias(f.name) for f in schema])
    return whole, read.where("NOT whole").select("line")


def load_json_records(spark: SparkSession, path: str, schema: T.StructType | str, quarantine: str) -> DataFrame:
    """The whole records under ``path``; damaged lines are written unchanged to the text files ``quarantine``."""
    whole, damaged = read_json_records(spark, path, schema)
    damaged.write.mode("overwrite").text(quarantine)
    return whole


def explode_keyed_map(df: DataFrame, column: str, key: str = "key", value: str = "value") -> DataFrame:
    """One row per entry of a map column (lookup data stored as keyed objects)."""
    others = [c for c in df.columns if c != column]
    return df.select(*others, F.explode(F.col(column)).alias(key, value))


def read_text_corpus(spark: SparkSession, path: str) -> DataFrame:
    """``(path, text)``: one row per file under ``path``, the whole file as text.

    Each file is one record, so a corpus of many files is read in parallel;
    a single huge file is one task.
    """
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("text"))
