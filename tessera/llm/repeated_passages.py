"""Remove passages that an earlier document already has, byte for byte.

The text is parsed into phrases at content-defined triggers, so equal passages
give equal phrases wherever they stand. Only phrases whose trigger several
documents share go on; their dictionary is put into suffix order, where equal
strings are neighbours."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

#: Bytes that a repeated string has at least.
LENGTH = 50
#: Bytes of a trigger. The strings of a phrase all have the same lowest trigger hash.
TRIGGER = 24
#: Strings that one phrase holds at most: one bit each.
STRINGS = 32
PART_BYTES = 12 << 20
SLICE_BYTES = 1 << 20
NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def trigger_hashes(data: bytes) -> np.ndarray:
    """A hash of the ``TRIGGER`` bytes from each position on."""
    padded = data + bytes(TRIGGER + 8)
    eight = np.ndarray((len(data) + TRIGGER,), "<u8", padded, strides=(1,))
    n, x = len(data), np.uint64(0)
    for k in range(0, TRIGGER, 8):
        x = mixed(eight[k:k + n] + x)
    return x


def phrases(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Parse texts: ``text number, start, strings, trigger`` of each phrase.

    A phrase holds consecutive strings of ``LENGTH`` bytes with one lowest
    trigger. That hash depends only on the string, so equal strings lie in
    phrases of equal trigger. A text shorter than ``LENGTH`` has none.
    """
    data, sizes = b"".join(texts), np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    low, width, wanted = trigger_hashes(data), 1, LENGTH - TRIGGER + 1
    while width < wanted:  # lowest of 1, 2, 4 ... and then of all triggers in a string
        step = min(width, wanted - width)
        low[:-step] = np.minimum(low[:-step], low[step:])
        width += step
    valid = np.arange(len(data)) + LENGTH <= np.repeat(ends, sizes)
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = (low[1:] != low[:-1]) | (valid[1:] != valid[:-1])
    edges = np.flatnonzero(edge)
    starts, strings = edges[:-1], np.diff(edges)
    starts, strings = starts[valid[starts]], strings[valid[starts]]
    pieces = -(-strings // STRINGS)  # long phrases are cut
    first = np.repeat(np.cumsum(pieces) - pieces, pieces)
    offset = (np.arange(len(first)) - first) * STRINGS
    starts, strings = np.repeat(starts, pieces) + offset, np.minimum(np.repeat(strings, pieces) - offset, STRINGS)
    text = np.searchsorted(ends, starts, "right")
    return text, starts - (ends - sizes)[text], strings, low[starts]


def pack(values: np.ndarray) -> bytes:
    """Numbers byte by byte of equal weight, which compresses well; strings as they stand."""
    return values.tobytes() if values.dtype.kind in "VS" else np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def rows_by(key: np.ndarray, **columns: np.ndarray | list) -> pa.Table:
    """A table with a row for each value of ``key``: its entries of every column, as bytes."""
    order = np.argsort(key, kind="stable")
    values, at = np.unique(key[order], return_index=True)
    sides = [*at.tolist(), len(order)]
    packed = {name: [pack(v[a:b]) for a, b in zip(sides, sides[1:])] for name, column in columns.items() for v in [column[order]]}
    return pa.table({"part": pa.array(values, pa.int64())} | {n: pa.array(v, pa.binary()) for n, v in packed.items()})


def unpacked(table: pa.Table, column: str, kind: str) -> np.ndarray:
    values, width = table.column(column).to_pylist(), np.dtype(kind).itemsize
    if not kind.startswith("S"):
        values = [np.frombuffer(v, np.uint8).reshape(width, -1).T.tobytes() for v in values]
    return np.frombuffer(b"".join(values), kind)


class Part:
    """The documents of one part. Rows with the same id are laid end to end, in the order of their texts."""

    def __init__(self, table: pa.Table):
        rows = zip(table.column("doc_id").to_pylist(), (t or b"" for t in table.column("data").to_pylist()))
        self.rows = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
        self.base, before, at = [], None, 0
        for doc, data in self.rows:
            at = at if doc == before else 0
            self.base.append(at)
            before, at = doc, at + len(data)

    def parsed(self, wanted: set[int] | None = None):
        """Slices of documents with an id (those in ``wanted``): ids, texts, bases and phrases."""
        chosen, size = [], 0
        for k, (doc, data) in enumerate(self.rows):
            if doc is not None and len(data) >= LENGTH and (wanted is None or doc in wanted):
                chosen.append(k)
                size += len(data)
            if chosen and (size >= SLICE_BYTES or k == len(self.rows) - 1):
                yield self._slice(chosen)
                chosen, size = [], 0
        if chosen:
            yield self._slice(chosen)

    def _slice(self, chosen: list[int]):
        texts = [self.rows[k][1] for k in chosen]
        return np.array([self.rows[k][0] for k in chosen], np.int64), texts, np.array([self.base[k] for k in chosen], np.int64), phrases(texts)


def pairs(doc: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.rec.fromarrays([doc, at], names="doc,at")


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """What stays of each document without the passages of earlier ones.

    A byte goes if a string of ``LENGTH`` bytes covers it that also starts in a
    document with a smaller id; strings never cross documents and are judged on
    the input. Returns ``doc_id, n_bytes, removed`` (byte ranges ``[start, end)``)
    and ``kept_sha256``. A null text is empty. Rows with the same id don't
    remove from each other; rows without an id keep everything and remove
    nothing.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("data"))
    total = rows.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    parts = total // PART_BYTES + 1
    parts += 1 - parts % 2
    while parts % 5 == 0:  # ids often come in steps of 2 or 10
        parts += 2
    buckets = 2 * parts
    rows = rows.withColumn("part", F.coalesce(F.pmod("doc_id", F.lit(parts)), F.pmod(F.octet_length("data"), F.lit(parts)), F.lit(0)).cast("long")).groupBy("part")

    def triggers(table: pa.Table) -> pa.Table:
        found = []
        for ids, _, base, (k, start, _, trigger) in Part(table).parsed():
            found.append((ids[k], base[k] + start, trigger))
        doc, at, trigger = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
        short = trigger.view(np.uint8).reshape(-1, 8)[:, 4:]  # 32 bits beside the bucket: a chance match only costs work
        return rows_by((trigger % np.uint64(buckets)).astype(np.int64), doc=doc, at=at.astype(np.int32), trigger=np.ascontiguousarray(short).view(np.uint32).ravel())

    def shared(table: pa.Table) -> pa.Table:
        doc, at = unpacked(table, "doc", "i8"), unpacked(table, "at", "i4")
        trigger = unpacked(table, "trigger", "u4")
        order = np.argsort(trigger)
        trigger, doc, at = trigger[order], doc[order], at[order]
        first = np.flatnonzero(np.r_[True, trigger[1:] != trigger[:-1]])
        several = np.repeat(np.minimum.reduceat(doc, first) != np.maximum.reduceat(doc, first), np.diff(np.r_[first, len(doc)]))
        return rows_by(doc[several] % parts, doc=doc[several], at=at[several])

    def dictionary(table: pa.Table, marks: pa.Table) -> pa.Table:
        doc, at = unpacked(marks, "doc", "i8"), unpacked(marks, "at", "i4").astype(np.int64)
        marked, found = np.sort(pairs(doc, at)), []
        for ids, texts, base, (k, start, strings, trigger) in Part(table).parsed(set(doc.tolist())):
            here = pairs(ids[k], base[k] + start)
            place = np.minimum(np.searchsorted(marked, here), len(marked) - 1)
            pick = marked[place] == here
            # The number of strings goes last, so that phrases that differ only in NULs at the end stay apart.
            content = np.array([texts[t][s:s + n + LENGTH - 1].ljust(STRINGS + LENGTH - 1, b"\0") + bytes([n]) for t, s, n in zip(k[pick].tolist(), start[pick].tolist(), strings[pick].tolist())], f"V{STRINGS + LENGTH}")
            found.append((ids[k][pick], (base[k] + start)[pick], (trigger[pick] % np.uint64(buckets)).astype(np.int64), content))
        if not found:
            return rows_by(np.zeros(0, np.int64), doc=np.zeros(0, np.int64), at=np.zeros(0, np.int64), content=np.zeros(0, "V1"))
        doc, at, bucket, content = (np.concatenate(x) for x in zip(*found))
        return rows_by(bucket, doc=doc, at=at.astype(np.int32), content=content)

    def suffix_order(table: pa.Table) -> pa.Table:
        doc, at = unpacked(table, "doc", "i8"), unpacked(table, "at", "i4")
        width = STRINGS + LENGTH
        content = unpacked(table, "content", f"S{width}")
        strings = content.view(np.uint8).reshape(-1, width)[:, -1]
        # Equal phrases are one entry of the dictionary, owned by the first document that has it.
        entries, entry = np.unique(content, return_inverse=True)
        owner, size = np.full(len(entries), np.iinfo(np.int64).max), np.zeros(len(entries), np.int64)
        np.minimum.at(owner, entry, doc)
        size[entry] = strings
        of = np.repeat(np.arange(len(entries)), size)
        offset = np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size)
        flat = np.frombuffer(entries.tobytes() + bytes(LENGTH), np.uint8)
        suffixes = np.ndarray((len(flat) - LENGTH,), f"S{LENGTH}", flat, strides=(1,))[of * width + offset]
        order = np.argsort(suffixes)
        suffixes = suffixes[order]
        first = np.flatnonzero(np.r_[True, suffixes[1:] != suffixes[:-1]])
        least = np.empty(len(of), np.int64)
        least[order] = np.repeat(np.minimum.reduceat(owner[of[order]], first), np.diff(np.r_[first, len(of)]))
        bits = np.zeros(len(entries), np.uint32)
        np.bitwise_or.at(bits, of, np.where(least < owner[of], np.uint32(1) << offset.astype(np.uint32), np.uint32(0)))
        every = ((np.uint64(1) << strings.astype(np.uint64)) - np.uint64(1)).astype(np.uint32)
        bits = np.where(doc > owner[entry], every, bits[entry])
        hit = bits > 0
        return rows_by(doc[hit] % parts, doc=doc[hit], at=at[hit], bits=bits[hit])

    def cut(table: pa.Table, marks: pa.Table) -> pa.Table:
        doc, at, bits = unpacked(marks, "doc", "i8"), unpacked(marks, "at", "i4").astype(np.int64), unpacked(marks, "bits", "u4")
        order = np.lexsort((at, doc))
        doc, at, bits, out, part = doc[order], at[order], bits[order], [], Part(table)
        for (i, data), base in zip(part.rows, part.base):
            a, b = (np.searchsorted(doc, i, side) for side in ("left", "right")) if i is not None else (0, 0)
            inside = slice(a + np.searchsorted(at[a:b], base), a + np.searchsorted(at[a:b], base + len(data)))
            spans = []
            if inside.start < inside.stop:
                set_bits = np.unpackbits(bits[inside].view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
                which, bit = np.nonzero(set_bits)
                starts = at[inside][which] - base + bit
                breaks = np.flatnonzero(np.diff(starts) > LENGTH)
                spans = list(zip(starts[np.r_[0, breaks + 1]].tolist(), (starts[np.r_[breaks, len(starts) - 1]] + LENGTH).tolist()))
            digest, before = hashlib.sha256(), 0
            for start, end in spans:
                digest.update(data[before:start])
                before = end
            digest.update(data[before:])
            out.append((i, len(data), [{"start": s, "end": e} for s, e in spans], digest.hexdigest()))
        kinds = {"doc_id": pa.int64(), "n_bytes": pa.int64(), "removed": pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), "kept_sha256": pa.string()}
        return pa.table({n: pa.array([r[k] for r in out], t) for k, (n, t) in enumerate(kinds.items())})

    entries = "part long, doc binary, at binary"
    found = rows.applyInArrow(triggers, f"{entries}, trigger binary").groupBy("part").applyInArrow(shared, entries)
    found = rows.cogroup(found.groupBy("part")).applyInArrow(dictionary, f"{entries}, content binary")
    found = found.groupBy("part").applyInArrow(suffix_order, f"{entries}, bits binary")
    return rows.cogroup(found.groupBy("part")).applyInArrow(cut, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept_sha256 string")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, and a digest of the rest."""
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "kept_sha256")
