"""Pack documents into training sequences along a space-filling curve, so that a
sequence holds documents that resemble each other."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.frames import annotate, stage
from tessera.llm.tokens import encoder, slices
from tessera.sources.tables import read_table

LENGTH = 2048
END_ID = 1
BUCKETS = 256
DIMENSIONS = 3
BITS = 16
#: Text of one task; it is sorted in memory.
PART_BYTES = 32 << 20
SAMPLED = 50


def resemblance(texts: pa.Array) -> np.ndarray:
    """Each text's place in few dimensions: a hashed vector of all its strings of four bytes, projected."""
    directions = np.random.default_rng(7).standard_normal((BUCKETS, DIMENSIONS))
    places = []
    for start, end in slices(texts):
        part = texts[start:end].to_pylist()
        data = b"\0".join(part) + bytes(4)
        grams = np.ndarray((len(data) - 3,), "<u4", data, strides=(1,))
        bucket = ((grams * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.int64)
        at = np.repeat(np.arange(len(part)) * BUCKETS, [len(t) + 1 for t in part])
        counts = np.log1p(np.bincount(bucket[:len(at)] + at, minlength=len(part) * BUCKETS).reshape(-1, BUCKETS))
        places.append(counts / np.linalg.norm(counts, axis=1, keepdims=True) @ directions)
    return np.concatenate(places) if places else np.zeros((0, DIMENSIONS))


def hilbert_key(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place along the Hilbert curve of each row's cell, a whole number below ``2**bits`` in every dimension.

    From the highest bit on, each step turns the remaining cube as the curve
    does; the bits of all dimensions are then Gray-decoded and interleaved.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        lower = (1 << bit) - 1
        for axis in x:
            flip = (axis >> bit) & 1 == 1
            swap = np.where(flip, 0, (x[0] ^ axis) & lower)
            x[0] ^= np.where(flip, lower, swap)
            axis ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | ((axis >> bit) & 1)
    return key


def along_curve(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` in ranges of the curve that hold about as many bytes each, sorted by the curve.

    Ranges are cut by a sample of about ``SAMPLED`` rows for each, by size. A
    place that fills several ranges is dealt among them.
    """
    names = [f"place{k}" for k in range(DIMENSIONS)]

    def places(batch):
        texts = pc.fill_null(batch.column("text").cast(pa.large_binary()), b"")
        return [*(pa.array(p) for p in resemblance(texts).T), pc.binary_length(texts)]

    docs = stage(annotate(docs, ", ".join(f"{n} double" for n in names) + ", size long", places), "packing")
    stats = docs.agg(F.sum("size").alias("size"), *(f(n).alias(f"{f.__name__}_{n}") for n in names for f in (F.avg, F.stddev_pop))).first()

    @F.pandas_udf("long")
    def key(places: pd.DataFrame) -> pd.Series:
        spread = [(places[n] - stats[f"avg_{n}"]) / (stats[f"stddev_pop_{n}"] or 1) for n in names]
        cells = np.stack([1 / (1 + np.exp(-1.7 * s)) for s in spread], axis=1) * (1 << BITS)
        return pd.Series(hilbert_key(np.minimum(cells, (1 << BITS) - 1)))

    ranges, share = int((stats["size"] or 0) // PART_BYTES + 1), F.col("size") * SAMPLED / PART_BYTES
    sample = docs.where(F.rand(7) < share).select(key(F.struct(*names)), F.greatest(share, F.lit(1.0))).collect() if ranges > 1 else []
    keys, weights = np.array(sorted(map(tuple, sample))).reshape(-1, 2).T
    ends = keys[np.searchsorted(np.cumsum(weights), np.arange(1, ranges) * weights.sum() / ranges)]

    @F.pandas_udf("long")
    def range_of(key: pd.Series, deal: pd.Series) -> pd.Series:
        first, last = np.searchsorted(ends, key, "left"), np.searchsorted(ends, key, "right")
        return pd.Series(first + deal % (last - first + 1))

    docs = docs.select("doc_id", "text", key(F.struct(*names)).alias("key"))
    return docs.repartitionById(ranges, range_of("key", F.xxhash64("doc_id", "text")).cast("int")).sortWithinPartitions("key", "doc_id", "text")


class Stream:
    """The ids of one range of the curve, end to end, given out in sequences."""

    def __init__(self, length: int):
        self.length, self.count = length, TaskContext.get().partitionId() << 40
        self.docs, self.ids = None, np.zeros(0, "<u4")
        self.start = self.tokens = self.size = np.zeros(0, np.int64)

    def add(self, docs: pa.Array, ids: np.ndarray, sides: np.ndarray, end_id: int) -> None:
        size = np.diff(sides) + 1
        joined = np.full(len(ids) + len(docs), end_id, "<u4")
        inside = np.ones(len(joined), bool)
        inside[np.cumsum(size) - 1] = False
        joined[inside] = ids
        self.docs = docs if self.docs is None else pa.concat_arrays([self.docs, docs])
        self.ids = np.r_[self.ids, joined]
        self.start, self.tokens, self.size = np.r_[self.start, size * 0], np.r_[self.tokens, size], np.r_[self.size, size]

    def sequences(self, last: bool) -> pa.RecordBatch:
        """The pieces of all full sequences. With ``last``, also those of the rest, cut at powers of two."""
        full, rest = divmod(len(self.ids), self.length)
        lengths = [self.length] * full + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if last and rest >> b & 1]
        after, ends = np.cumsum(lengths, dtype=np.int64), np.cumsum(self.size)
        total = int(after[-1]) if lengths else 0
        edges = np.unique(np.r_[0, after, ends[ends < total]])
        at, size = edges[:-1], np.diff(edges)
        of, sequence = np.searchsorted(ends, at, "right"), np.searchsorted(after, at, "right")
        begin = ends - self.size
        ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(edges * 4), pa.py_buffer(self.ids[:total].tobytes())])
        columns = [self.docs.take(pa.array(of)), self.start[of] + at - begin[of], size, ids.cast(pa.binary()), self.tokens[of],
                   self.count + sequence, at - np.r_[0, after][sequence]]
        left = np.flatnonzero(ends > total)
        cut = np.maximum(total - begin[left], 0)
        self.docs, self.ids, self.count = self.docs.take(pa.array(left)), self.ids[total:], self.count + len(lengths)
        self.start, self.tokens, self.size = self.start[left] + cut, self.tokens[left], self.size[left] - cut
        return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                                          names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def pack_documents(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Pieces of documents that fill sequences of ``length`` ids.

    A document is its ids by ``tokenizer_file`` and then ``end_id``; it is cut
    where a sequence ends. Returns ``doc_id, start`` (its document's ids before
    the piece), ``length, ids`` (unsigned 32-bit, little-endian), ``doc_tokens,
    sequence_id, offset`` (in the sequence). Each task's last ids make shorter
    sequences, each a power of two, so nothing needs padding. A null text is
    empty. Rows with the same id or none are documents of their own.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = along_curve(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))

    def pack(batches):
        stream, encode = Stream(length), encoder(spec.value).encode
        for batch in batches:
            for start, end in slices(batch.column("text")):
                part = batch.slice(start, end - start)
                stream.add(part.column("doc_id"), *encode(part.column("text")), end_id)
                yield stream.sequences(False)
        if stream.docs is not None:
            yield stream.sequences(True)

    kind = docs.schema[doc_id].dataType.simpleString()
    return rows.select("doc_id", "text").mapInArrow(pack, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its ids."""
    docs = read_table(spark, folder, "documents")
    packed = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
