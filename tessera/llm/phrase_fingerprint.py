"""Document fingerprints from Lempel-Ziv phrases: texts that compress alike share
phrases, and minimum hashes of the phrase set estimate how many."""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

SIGNATURE = 64


def parse(data: bytes, known: set[bytes]) -> tuple[list[bytes], bytes]:
    """Split ``data`` into phrases not in ``known``, each a known one and a byte more.

    Adds them to ``known`` and returns them with the known rest at the end. As
    every beginning of a known phrase is known, the search starts at the
    length of the last phrase and goes up or down from there.
    """
    new, start, size, end = [], 0, 1, len(data)
    while start < end:
        phrase = data[start:start + size]
        if phrase in known:
            while phrase in known:
                if start + size >= end:
                    return new, phrase
                size += 1
                phrase = data[start:start + size]
        else:
            while size > 1 and (shorter := data[start:start + size - 1]) not in known:
                size -= 1
                phrase = shorter
        known.add(phrase)
        new.append(phrase)
        start += len(phrase)
    return new, b""


def hashes(phrases: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh32_intdigest, phrases), np.uint32, len(phrases))


def signature(*parts: np.ndarray) -> np.ndarray:
    """The smallest distinct hashes, in order."""
    return np.unique(np.concatenate(parts))[:SIGNATURE]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of common phrases, estimated from the smallest hashes of both; 1 for two empty texts."""
    both = np.union1d(a, b)[:SIGNATURE]
    return float(np.isin(np.intersect1d(a, b), both).sum() / len(both)) if len(both) else 1.0


def as_text(sig: np.ndarray) -> str:
    return sig.astype(">u4").tobytes().hex()


class Parsed:
    """A text parsed up to where its last third begins, and from there in two ways:
    as it stands and with another text's beginning in place of the last third."""

    def __init__(self, text: str | None):
        self.text = text or ""
        self.tail = len(self.text) // 3
        self.head = self.text[:len(self.text) - self.tail]
        self.known: set[bytes] = set()
        phrases, self.rest = parse(self.head.encode(), self.known)
        self.hashes = hashes(phrases)
        self.signature = self.ending(self.text[len(self.head):], set(self.known))

    def ending(self, text: str, known: set[bytes]) -> np.ndarray:
        phrases, rest = parse(self.rest + text.encode(), known)
        return signature(self.hashes, hashes([*phrases, rest] if rest else phrases))

    def edited(self, following: str) -> tuple[str, np.ndarray]:
        beginning = following[:self.tail]
        return self.head + beginning, self.ending(beginning, self.known)


def range_bounds(docs: DataFrame, doc_id: str, parts: int) -> list[int]:
    """Ids that end ``parts`` ranges of about as many documents; the last is the largest id."""
    shares = [k / parts for k in range(1, parts)] or [1.0]
    row = docs.agg(F.percentile_approx(doc_id, shares, 100 * parts), F.max(doc_id)).first()
    return sorted({*(row[0] or []), row[1]} - {None})


def compare_with_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint of each document, of an edited copy, and how like they are.

    The edited copy has the last third of the code points replaced by as many
    from the beginning of the document with the next smaller id (after the
    smallest: the largest). Documents are dealt into ranges of ids and sorted
    there, so each meets its neighbour in one shuffle; the first of a range also
    goes to the range that ends with its neighbour. Ties are ordered by text.
    A null text is empty. Rows without an id follow the smallest id; if no row has
    an id, the last one is followed by an empty text.
    """
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    bounds = range_bounds(rows, "doc_id", 4 * tasks)

    def deal(batches):
        last = max(1, len(bounds))
        for batch in batches:
            ids = batch.column(0).to_pylist()
            parts = [0 if i is None else bisect_left(bounds, i) for i in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(parts, pa.int32()), pa.array([False] * len(ids))], names=["doc_id", "text", "part", "extra"])
            ends = [k for k, (i, p) in enumerate(zip(ids, parts)) if i is not None and bounds[p] == i]
            if ends:
                again = batch.take(pa.array(ends))
                yield pa.RecordBatch.from_arrays([*again.columns, pa.array([(parts[k] + 1) % last for k in ends], pa.int32()), pa.array([True] * len(ends))],
                                                 names=["doc_id", "text", "part", "extra"])

    dealt = (rows.mapInArrow(deal, "doc_id long, text string, part int, extra boolean").repartition(tasks, "part")
             .sortWithinPartitions("part", "extra", F.desc_nulls_last("doc_id"), "text"))

    def compare(batches):
        before = None

        def result(row, following: Parsed):
            _, i, parsed = row
            edited, sig = parsed.edited(following.text)
            return (i, len(parsed.text), hashlib.sha256(edited.encode()).hexdigest(), as_text(parsed.signature), as_text(sig),
                    likeness(parsed.signature, sig), likeness(parsed.signature, following.signature))

        for batch in batches:
            out = []
            for i, value, part, extra in zip(*(c.to_pylist() for c in batch.columns)):
                if before and before[0] != part:
                    out.append(result(before, Parsed("")))
                    before = None
                if extra and not before:
                    continue
                parsed = Parsed(value)
                if before:
                    out.append(result(before, parsed))
                before = None if extra else (part, i, parsed)
            yield to_batch(out)
        if before:
            yield to_batch([result(before, Parsed(""))])

    return dealt.mapInArrow(compare, ", ".join(f"{n} {t}" for n, t in RESULT))


RESULT = [("doc_id", "long"), ("n_chars", "long"), ("edited_sha256", "string"), ("fingerprint", "string"),
          ("edited_fingerprint", "string"), ("near_edited", "double"), ("near_next", "double")]


def to_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kinds[t]) for k, (_, t) in enumerate(RESULT)], names=[n for n, _ in RESULT])


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Phrase fingerprint of every document, tried on an edited copy and on its neighbour."""
    return compare_with_edits(read_table(spark, folder, "documents"))
