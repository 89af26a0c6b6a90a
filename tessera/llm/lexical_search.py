"""Ranked search: the documents that match each item's words best, found by one
automaton of all item words that reads the documents' texts directly."""

from __future__ import annotations

import math
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tessera.llm.benchmark_overlap import WORD_BYTES, words_of
from tessera.llm.frames import stage, utf8
from tessera.llm.tokens import slices
from tessera.sources.tables import read_table

KEPT = 10
#: Bytes of item words that one automaton holds; about 150 MB in a worker at most.
BLOCK_BYTES = 2 << 20
#: Scores that are added up at once.
CELLS = 2 << 20
#: Rows of the statistics that stand for no word.
DOCUMENTS, WORDS = -1, -2


class WordCounter:
    """Counts given words in texts. A space on both sides of each word lets only whole words match."""

    def __init__(self, terms: list[bytes]):
        self.automaton, self.size = ahocorasick.Automaton(), len(terms)
        for k, term in enumerate(terms):
            self.automaton.add_word(f" {term.decode('latin-1')} ", k)
        self.automaton.make_automaton()

    def count(self, texts: list[bytes | None]) -> tuple[np.ndarray, ...]:
        """``text, term, times`` of the given words, in order of texts, and the number of all words of each text."""
        sizes = np.array([len(t or b"") + 1 for t in texts], np.int64)
        data = b" ".join([b"", *(t or b"" for t in texts), b""]).translate(WORD_BYTES)
        ends = np.cumsum(sizes)
        hits = np.fromiter(chain.from_iterable(self.automaton.iter(data.decode("latin-1"))), np.int64).reshape(-1, 2)
        key, times = np.unique(np.searchsorted(ends, hits[:, 0]) * self.size + hits[:, 1], return_counts=True)
        letters = np.frombuffer(data, np.uint8) != 0x20
        begins = np.flatnonzero(letters[1:] & ~letters[:-1])
        return key // self.size, key % self.size, times, np.diff(np.searchsorted(begins, np.r_[0, ends]))


class BestRows:
    """The ``kept`` highest scores of every item so far; of equal ones those with the lowest document id, no id last."""

    def __init__(self, items: int, kept: int):
        self.kept, self.least = kept, np.zeros(items, np.int64)
        self.item = self.score = self.doc = np.zeros(0, np.int64)
        self.missing = np.zeros(0, bool)

    def add(self, scores: np.ndarray, docs: np.ndarray, missing: np.ndarray) -> None:
        """``scores`` has a row for each document."""
        row, item = np.nonzero((scores >= self.least) & (scores > 0))
        item, score = np.r_[self.item, item], np.r_[self.score, scores[row, item]]
        doc, missing = np.r_[self.doc, docs[row]], np.r_[self.missing, missing[row]]
        order = np.lexsort((doc, missing, -score, item))
        item = item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        order, last = order[rank < self.kept], order[rank == self.kept - 1]
        self.least[item[rank == self.kept - 1]] = score[last]
        self.item, self.score, self.doc, self.missing = item[rank < self.kept], score[order], doc[order], missing[order]


def search(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
           item_id: str = "item_id", item_text: str = "text", kept: int = KEPT) -> DataFrame:
    """``item_id, rank, doc_id, score``: for each item the ``kept`` documents with the highest scores above 0.

    Words are runs of digits, letters and non-ASCII characters, A-Z in lower
    case. An item's word counts more the fewer documents hold it, and the more
    often it stands in a document that is short. Equal scores rank by id, rows
    without an id last. Rows of ``items`` with the same id, or none, are one
    item. Null and empty texts have no words, match nothing and don't count as
    documents. Items are searched for in blocks of bounded size, each reading
    the documents twice; the words of a single item must fit a worker.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    kind = items.schema[item_id].dataType

    def split(batches):
        for batch in batches:
            words = [sorted(set(words_of(t))) for t in utf8(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(np.repeat(np.arange(len(words)), [len(w) for w in words]))),
                                              pa.array(list(chain.from_iterable(words)), pa.binary())], names=["item_id", "term"])

    terms = stage(items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
                  .mapInArrow(split, f"item_id {kind.simpleString()}, term binary").distinct(), "item-words")
    size = terms.agg(F.sum(F.length("term") + 2)).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    found = [_search_block(docs, terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b), kind, kept) for b in range(blocks)]
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= kept).select("item_id", "rank", "doc_id", "score")


def _search_block(docs: DataFrame, pairs: DataFrame, kind, kept: int) -> DataFrame:
    rows = pairs.collect()
    names, words = list(dict.fromkeys(r.item_id for r in rows)), sorted({bytes(r.term) for r in rows})
    place, of_word = {name: k for k, name in enumerate(names)}, {w: k for k, w in enumerate(words)}
    held = np.array(sorted((of_word[bytes(r.term)], place[r.item_id]) for r in rows), np.int64).reshape(-1, 2)
    holders, first = held[:, 1], np.searchsorted(held[:, 0], np.arange(len(words) + 1))
    found = f"item_id {kind.simpleString()}, doc_id long, score long"
    if not words:
        return docs.sparkSession.createDataFrame([], found)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(words)

    def statistics(batches):
        counter, totals = WordCounter(shared.value), np.zeros(len(words) + 2, np.int64)
        for batch in batches:
            for start, end in slices(batch.column(0)):
                _, term, _, n_words = counter.count(utf8(batch.slice(start, end - start), "text"))
                totals[:-2] += np.bincount(term, minlength=len(words))
                totals[DOCUMENTS] += np.count_nonzero(n_words)
                totals[WORDS] += n_words.sum()
        term = np.r_[np.arange(len(words)), WORDS, DOCUMENTS]
        some = totals > 0
        yield pa.RecordBatch.from_arrays([pa.array(term[some]), pa.array(totals[some])], names=["term", "n"])

    totals = {r.term: r.n for r in docs.select("text").mapInArrow(statistics, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    n_docs, n_all = totals.get(DOCUMENTS, 0), totals.get(WORDS, 0)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * totals.get(k, 0) + 1))) for k in range(len(words))], np.int64)
    tables = context.broadcast((names, holders, first, weight))

    def rank(batches):
        names, holders, first, weight = tables.value
        counter, best = WordCounter(shared.value), BestRows(len(names), kept)
        for batch in batches:
            for start, end in slices(batch.column("text")):
                part = batch.slice(start, end - start)
                row, term, times, n_words = counter.count(utf8(part, "text"))
                ids = part.column("doc_id")
                docs, missing = pc.fill_null(ids, 0).to_numpy(), pc.is_null(ids).to_numpy(zero_copy_only=False)
                share = 1_000_000_000 * times // (1000 * times + 8 * (10 + 90 * n_words[row] * n_docs // max(n_all, 1)))
                value, fans = weight[term] * share, first[term + 1] - first[term]
                # Documents are taken together as long as their scores and the items to add to stay few.
                work = np.cumsum(np.bincount(row, fans, len(docs)).astype(np.int64) + len(names))
                low = 0
                while low < len(docs):
                    high = max(low + 1, int(np.searchsorted(work, (work[low - 1] if low else 0) + CELLS, "right")))
                    a, b = np.searchsorted(row, (low, high))
                    n = fans[a:b]
                    to = holders[np.repeat(first[term[a:b]] - np.cumsum(n) + n, n) + np.arange(n.sum())]
                    scores = np.zeros((high - low) * len(names), np.int64)
                    np.add.at(scores, np.repeat(row[a:b] - low, n) * len(names) + to, np.repeat(value[a:b], n))
                    best.add(scores.reshape(high - low, -1), docs[low:high], missing[low:high])
                    low = high
        yield pa.RecordBatch.from_arrays([pa.array([names[k] for k in best.item], to_arrow_type(kind)), pa.array(best.doc, mask=best.missing), pa.array(best.score)],
                                         names=["item_id", "doc_id", "score"])

    return docs.mapInArrow(rank, found)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


BENCHMARK_MATCHES_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents),
counts AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
sizes AS (SELECT doc_id, count(*) AS n FROM words GROUP BY ALL),
corpus AS (SELECT count(*) AS docs, sum(n)::BIGINT AS total FROM sizes),
weights AS (SELECT term, floor(1000 * ln((2 * docs + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w FROM counts, corpus GROUP BY term, docs),
terms AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                       '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark),
scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // total))))::BIGINT AS score
    FROM terms JOIN counts USING (term) JOIN weights USING (term) JOIN sizes USING (doc_id), corpus
    GROUP BY ALL),
ranked AS (SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score FROM scores WHERE score > 0)
SELECT * FROM ranked WHERE rank <= 10
"""
