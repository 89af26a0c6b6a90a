"""Recovering a JSON object from noisy generated text.

Model-style answers wrap their JSON in code fences, prose or both. The rule:
strip code fences, parse the whole text; if that fails, parse the span from the
first ``{`` to the last ``}``; keep the result only when it is an object.

Spark's own JSON reader accepts trailing text after a complete value, so it
cannot decide whether the *whole* text parses. The strict check is a small
Arrow-batched helper (Python's ``json`` module per value); the typed result is
then produced on the JVM by ``from_json`` against the caller's schema.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FENCE = r"```[A-Za-z0-9_-]*"

RECOVERY_SCHEMA = T.StructType([
    T.StructField("payload", T.StringType()),
    T.StructField("method", T.StringType()),
])


def _object_or_none(text: str):
    try:
        value = json.loads(text)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def recover_object(text: str | None) -> tuple[str | None, str | None]:
    """``(canonical JSON, method)`` for one fence-stripped text; method is
    ``whole``, ``braces`` or ``None`` when nothing parses."""
    if text is None:
        return None, None
    value = _object_or_none(text)
    if value is not None:
        return json.dumps(value, sort_keys=True, ensure_ascii=False), "whole"
    start, end = text.find("{"), text.rfind("}")
    if start != -1 and end > start:
        value = _object_or_none(text[start:end + 1])
        if value is not None:
            return json.dumps(value, sort_keys=True, ensure_ascii=False), "braces"
    return None, None


@F.pandas_udf(RECOVERY_SCHEMA)
def _recover(texts: pd.Series) -> pd.DataFrame:
    out = [recover_object(None if t is None or t is pd.NA else t) for t in texts]
    return pd.DataFrame(out, columns=["payload", "method"])


def strip_fences(c: Column) -> Column:
    """Remove Markdown code-fence markers and surrounding white space."""
    return F.regexp_replace(F.regexp_replace(c, FENCE, ""), r"^\s+|\s+$", "")


def extract_json(df: DataFrame, column: str, schema: T.StructType | str, out: str = "payload",
                 required: tuple[str, ...] = ()) -> DataFrame:
    """Add ``{out}_json`` (recovered object as canonical JSON text), ``{out}_method``
    (``whole`` / ``braces`` / null), ``{out}`` (typed by ``schema``) and
    ``{out}_ok`` (an object was recovered and every ``required`` field is
    non-null)."""
    rec = _recover(strip_fences(F.col(column)))
    with_rec = df.withColumn("_rec", rec)
    parsed = F.from_json(F.col("_rec.payload"), schema)
    ok = F.col("_rec.payload").isNotNull()
    for name in required:
        ok = ok & parsed[name].isNotNull()
    return with_rec.select(
        *df.columns,
        F.col("_rec.payload").alias(f"{out}_json"),
        F.col("_rec.method").alias(f"{out}_method"),
        parsed.alias(out),
        ok.alias(f"{out}_ok"),
    )
