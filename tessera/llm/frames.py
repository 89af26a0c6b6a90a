"""Two helpers that the text operators share: appending columns computed from
Arrow batches, and writing an intermediate table to the shared folder."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessera.session import fresh_dir


def annotate(df: DataFrame, fields: str, compute: Callable[[pa.RecordBatch], list]) -> DataFrame:
    """``df`` plus the columns that ``compute`` returns for each Arrow batch.

    ``fields`` is a DDL string. A column of ``df`` that has the name of a new
    one is replaced. Rows keep their partition, so nothing is shuffled.
    """
    new = T.StructType.fromDDL(fields)
    taken = {f.name.lower() for f in new}
    kept = [c for c in df.columns if c.lower() not in taken]

    def run(batches):
        for batch in batches:
            base = [batch.column(batch.schema.get_field_index(c)) for c in kept]
            yield pa.RecordBatch.from_arrays([*base, *compute(batch)], names=[*kept, *new.names])

    return df.mapInArrow(run, T.StructType([*(df.schema[c] for c in kept), *new]))


def utf8(batch: pa.RecordBatch, column: str) -> list[bytes | None]:
    """A text column as UTF-8 bytes."""
    values = batch.column(batch.schema.get_field_index(column))
    return values.cast(pa.large_binary() if pa.types.is_large_string(values.type) else pa.binary()).to_pylist()


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    Later steps then start from files that survive lost executors, and the
    optimizer knows the table's true size.
    """
    path = fresh_dir(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
