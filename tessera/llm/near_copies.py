"""Near-copies by SimHash: fingerprints of word shingles, linked when few bits
differ, found through an index of small Hamming balls."""

from __future__ import annotations

from functools import reduce
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.frames import annotate, stage, unused_name, utf8
from tessera.sources.tables import read_table

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEGMENTS = 4
CHUNK = 1 << 16


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text, as a signed number.

    A-Z are lower-cased and words split at white space. A bit is set when over
    half of the shingle hashes have it; a text without words gives 0, one with
    fewer words than a shingle has its whole sequence as the only shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    total, ones = max(1, len(words) - shingle_words + 1), np.zeros(64, np.int64)
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(shingle_words)))) if total > 1 else iter([b" ".join(words)])
    for start in range(0, total, CHUNK):  # long texts a piece at a time
        n = min(CHUNK, total - start)
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in islice(shingles, n)), np.uint64, n)
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(n, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def add_fingerprint(docs: DataFrame, name: str, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` plus its SimHash as a long column ``name``."""
    return annotate(docs, f"`{name}` long", lambda batch: [pa.array([simhash(t, shingle_words) for t in utf8(batch, text)], pa.int64())])


def segment_balls(radius: int, segments: int = SEGMENTS) -> list[int]:
    """Bit masks that change at most ``radius`` bits, listed segment by segment."""
    width = 64 // segments
    bits = [1 << (s * width + k) for s in range(segments) for k in range(width)]
    masks = [reduce(int.__or__, c, 0) for r in range(radius + 1) for c in combinations(bits, r)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def group_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(fingerprint, component_id)`` for each distinct fingerprint of
    ``prints (doc_id, fingerprint)``; the id is the smallest ``doc_id`` reachable
    over links of at most ``max_distance`` bits.

    Every distinct fingerprint is entered in the index under each word that
    lies up to half the distance away, changing bits of its segments. Two
    fingerprints within the distance meet under a word between them, where
    their complete distance is verified. A word holds no more fingerprints than
    its Hamming ball has words (65 for two bits), however many near-copies
    there are, so linking all to the smallest stays linear. Fingerprints that
    only have null ids get a null component.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even: fingerprints meet half-way")
    firsts = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "fingerprints")
    masks = F.array(*map(F.lit, segment_balls(max_distance // 2))).cast("array<bigint>")
    index = (firsts.where("doc_id is not null").select("doc_id", "fingerprint", F.explode(masks).alias("mask"))
             .select(F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("word"), F.struct("doc_id", "fingerprint").alias("entry")))
    met = index.groupBy("word").agg(F.collect_list("entry").alias("met")).where(F.size("met") > 1)
    links = (met.select(F.array_min("met").alias("first"), F.explode("met").alias("other"))
             .where(F.bit_count(F.col("first.fingerprint").bitwiseXOR(F.col("other.fingerprint"))) <= max_distance)
             .select("first.doc_id", F.col("other.doc_id").alias("other_id")))
    parts = connected_components(links)
    return (firsts.join(parts, firsts.doc_id == parts.node, "left")
            .select("fingerprint", F.coalesce("component", "doc_id").alias("component_id")))


def near_copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Fingerprint and near-copy group of every row of ``docs``.

    Returns ``doc_id, fingerprint`` (16 hex digits) and ``component_id``. Null and
    empty texts share fingerprint 0 and so one group; repeated rows stay
    repeated; a null id never names a group that has another.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    prints = stage(add_fingerprint(rows, "fingerprint", shingle_words=shingle_words).select("doc_id", "fingerprint"), "simhash")
    return (prints.join(group_fingerprints(prints, max_distance), "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of each near-copy group: the one of the smallest id.

    Rows that repeat an id and its text count as one document; other texts of
    the id stay with it. Rows without an id can't be
    told apart, so they go only if their group has a row with an id.
    """
    key = unused_name(docs, "group_id")
    groups = near_copy_groups(docs, doc_id, text, shingle_words, max_distance)
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(key)).distinct()
    named = docs.where(F.col(doc_id).isNotNull()).join(copies, F.col(doc_id) == F.col(key), "left_anti").dropDuplicates([doc_id, text])
    unnamed = add_fingerprint(docs.where(F.col(doc_id).isNull()), key, text, shingle_words)
    taken = groups.where("component_id is not null").select(F.col("fingerprint").alias("taken")).distinct()
    unnamed = unnamed.join(taken, F.lower(F.lpad(F.hex(key), 16, "0")) == F.col("taken"), "left_anti")
    return named.unionByName(unnamed.select(docs.columns))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-copy group of every document."""
    return near_copy_groups(read_table(spark, folder, "documents"))
