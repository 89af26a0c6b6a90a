"""Reading the Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_COL = "_src_file"
ROW_COL = "_src_row"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``folder/name.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_in_file_order(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table plus two columns that give its file order.

    ``_src_file`` and ``_src_row`` come from Parquet's hidden ``_metadata``
    fields, so ordering by them reproduces the order rows were written in
    regardless of how the scan is split across tasks. Operators that keep the
    first report of a set order by this pair.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(
        "*",
        F.col("_metadata.file_path").alias(FILE_COL),
        F.col("_metadata.row_index").alias(ROW_COL),
    )


def file_order(df: DataFrame):
    """A sortable struct of the file-order columns."""
    return F.struct(F.col(FILE_COL), F.col(ROW_COL))
