"""Benchmark decontamination: find where documents repeat runs of words of
benchmark items, by Wu-Manber multi-pattern search over words."""

from __future__ import annotations

import math
from collections import defaultdict

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.frames import annotate, stage, unused_name, utf8
from tessera.sources.tables import read_table

WINDOW = 10
SEGMENT_WORDS = 10_000
#: Item words that one search table holds; about 150 MB in a worker at most.
TABLE_WORDS = 300_000
#: Search tables that the workers of one task hold at once. Then the documents are written before the next ones.
SEARCHES = 3

#: Digits, letters and all bytes of non-ASCII characters stay, A-Z in lower case; anything else parts words.
WORD_BYTES = bytes(b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class WindowSearch:
    """Wu-Manber tables for windows of one length.

    ``shift`` says for a block of words how far the search may jump on, since no
    window can end before; windows are kept in buckets by their last block.
    """

    def __init__(self, length: int):
        self.length, self.block = length, min(2, length)
        self.free = length - self.block + 1
        self.shift: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))

    def add(self, window: tuple, item: str | None) -> None:
        for end in range(self.block, self.length + 1):
            block = window[end - self.block:end]
            self.shift[block] = min(self.length - end, self.shift.get(block, self.free))
        self.buckets[window[-self.block:]][window].add(item)

    def find(self, words: list[bytes]):
        """Each occurrence as ``(start, items)``."""
        at, n, shift, free, size = self.length, len(words), self.shift, self.free, self.block
        while at <= n:
            block = tuple(words[at - size:at])
            if jump := shift.get(block, free):
                at += jump
                continue
            if items := self.buckets[block].get(tuple(words[at - self.length:at])):
                yield at - self.length, items
            at += 1


def build_searches(segments: list[tuple[str | None, bytes]], window: int) -> list[WindowSearch]:
    """One table for each window length: short items don't slow the search for long ones."""
    searches: dict[int, WindowSearch] = {}
    for item, text in segments:
        words = text.split()
        length = min(window, len(words))
        search = searches.setdefault(length, WindowSearch(length))
        for start in range(len(words) - length + 1):
            search.add(tuple(words[start:start + length]), item)
    return list(searches.values())


def item_segments(items: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """Item texts as words, cut into overlapping segments that hold every window once."""
    def cut(batches):
        for batch in batches:
            rows = [(i, n, b" ".join(words[n:n + SEGMENT_WORDS + window - 1]))
                    for i, t in zip(batch.column(0).to_pylist(), utf8(batch, "text")) if (words := words_of(t))
                    for n in range(0, max(1, len(words) - window + 1), SEGMENT_WORDS)]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.string(), pa.int64(), pa.binary()))],
                                             names=["item_id", "start", "words"])

    return items.select(F.col(item_id).cast("string").alias("item_id"), F.col(text).alias("text")).mapInArrow(cut, "item_id string, start long, words binary")


def mark_overlap(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                 item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` plus ``n_words``, ``hit_spans`` and ``hit_items``.

    Words are runs of digits, letters and non-ASCII characters, A-Z in lower
    case. ``hit_spans`` lists the word ranges ``[start, end)`` that lie inside any
    occurrence of ``window`` consecutive words of an item (of the whole item, if
    it is shorter), merged and in order; ``hit_items`` the ids of those items,
    sorted as strings. Null and empty texts have no words; items without an id
    mark words but are not listed. Items are searched for in blocks of bounded
    size, each a pass over the documents; memory doesn't grow with the items.
    """
    segments = stage(item_segments(items, item_id, item_text, window), "items")
    total = segments.agg(F.sum(F.length("words"))).first()[0] or 0
    blocks = max(1, math.ceil(total / 6 / TABLE_WORDS))
    of_block = F.pmod(F.xxhash64("item_id", "start"), F.lit(blocks))
    for block in range(blocks):
        rows = [(r.item_id, bytes(r.words)) for r in segments.where(of_block == block).select("item_id", "words").distinct().collect()]
        docs = _search(docs, docs.sparkSession.sparkContext.broadcast(rows), text, window, block > 0)
        if block % SEARCHES == SEARCHES - 1 and block < blocks - 1:
            docs = stage(docs, "overlap")
    return docs


def _search(docs: DataFrame, segments: Broadcast, text: str, window: int, more: bool) -> DataFrame:
    """One pass for one block of item segments; with ``more``, added to what earlier passes found."""
    tables: list = []

    def compute(batch):
        if not tables:
            tables.extend(build_searches(segments.value, window))
        before = zip(*(batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("hit_spans", "hit_items"))) if more else iter(lambda: ((), ()), None)
        counts, spans, found = [], [], []
        for value, (old_spans, old_items) in zip(utf8(batch, text), before):
            words, items = words_of(value), set(old_items)
            hits = [(s["start"], s["end"]) for s in old_spans]
            for search in tables:
                for start, of in search.find(words):
                    hits.append((start, start + search.length))
                    items |= of
            counts.append(len(words))
            spans.append(merge(hits))
            found.append(sorted(items - {None}))
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return [pa.array(counts, pa.int64()), pa.array(spans, span), pa.array(found, pa.list_(pa.string()))]

    return annotate(docs, "n_words long, hit_spans array<struct<start: long, end: long>>, hit_items array<string>", compute)


def merge(hits: list[tuple[int, int]]) -> list[dict]:
    """Overlapping and touching ranges as one."""
    merged: list[dict] = []
    for start, end in sorted(hits):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(end, merged[-1]["end"])
        else:
            merged.append({"start": start, "end": end})
    return merged


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no window of any item, columns unchanged."""
    row = unused_name(docs, "row")
    marked = mark_overlap(docs.select(F.struct("*").alias(row), F.col(text).alias("text")), items)
    return marked.where(F.size("hit_spans") == 0).select(f"`{row}`.*")


def document_benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return mark_overlap(docs, read_table(spark, folder, "benchmark")).select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
