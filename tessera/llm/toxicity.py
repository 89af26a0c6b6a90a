"""Toxicity scores that see through disguises: a character model of the corpus
restores words written with digits, symbols, gaps or stretched letters, and a
small linear model scores the restored text."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.frames import annotate, stage, unused_name
from tessera.sources.tables import read_table

THRESHOLD = 0.7
#: Labelled documents that the linear model is fitted on, at most.
TRAINING_DOCS = 20_000
FEATURES = 600
#: Distinct words, and restored pieces, that a worker keeps in memory; longer ones than LONGEST_HELD are read anew each time.
WORDS_HELD = 150_000
LONGEST_HELD = 60
#: Texts whose marks a worker holds at once; a long text has thousands.
TEXTS_MARKED = 32
#: Letters of a word's beginning that count as its stem. A shorter word of at least two letters is its own stem.
STEMS = (4, 5, 6, 7)
#: Lengths of the character runs that serve as stems where no spaces part words.
UNSPACED_STEMS = (1, 2, 3)
#: A mark says that a text has a stem so many times, or once in so many words.
TIMES, ONE_IN = (1, 2, 3), (50, 100, 200)

#: Letters that a character may stand for.
DISGUISES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
             "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "*": "aeiou"}
GAPS = " ._-~\t\n\r()[]{}/"
#: Signs that don't show, and letters of other alphabets that look like Latin ones.
HIDDEN = re.compile("[\u00ad\u200b\u200c\u200d\u2060\ufeff]+")
LOOKALIKES = str.maketrans("авеикмнорстухіјѕԁԛԝαεικνορτυχ", "abeukmhopctyxijsdqwaeikvoptux")
ALIEN = re.compile("[а-яіјѕԁԛԝα-ω]")

LETTERS = re.compile(r"[^\W\d_]+")
LATIN = re.compile(r"[a-zß-öø-ÿœ]+")
#: Scripts without spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]+")
#: Whole words shorter than a stem, not the rest of a disguised one.
SHORT = re.compile(r"(?<![\w@$!|+*€])[^\W\d_]{2,3}(?![\w@$|+*€]|!+\w)")
#: Marks around a word that never disguise it.
PUNCTUATION = ".,;:?()\"'"
STRETCHED = re.compile(r"(.)\1\1")
#: Single characters with gaps between them.
SPACED = re.compile(r"(?<!\w)\w(?:[\s._~()\[\]{}/*-]{1,3}[\w@$!|+*](?!\w)){2,}")
#: The same; a word with a disguise inside or in front; a word with a letter three times in a row.
DISGUISED = re.compile(SPACED.pattern +
                       r"|(?<![\w@$!|+*])[@$!|+\d]{0,3}[^\W\d_]+(?:[\d@$!|+*€]{1,3}[^\W\d_]+)+[\d$]{0,2}|(?<![\w@$!|+*])[@$!|+\d]{1,3}[^\W\d_]+"
                       r"|(?<!\w)\w*([^\W\d_])\1\1\w*")


def plain_letters(text: str) -> str:
    """Lower-case text with full-width and other letter forms as usual ones, without
    hidden signs; in words that also have Latin letters, look-alikes become Latin."""
    text = text.lower()
    if text.isascii():
        return text
    text = HIDDEN.sub("", text)
    if not unicodedata.is_normalized("NFKC", text):
        text = unicodedata.normalize("NFKC", text).lower()
    if not ALIEN.search(text):
        return text
    return LETTERS.sub(lambda word: word[0].translate(LOOKALIKES) if LATIN.search(word[0]) else word[0], text)


def count_trigrams(docs: DataFrame, text: str = "text") -> DataFrame:
    """``gram, n``: character trigrams of all Latin words, with spaces around each word."""
    def count(batches):
        grams, words = Counter(), Counter()

        def flush():
            for piece, n in words.items():
                for word in LATIN.findall(piece):
                    padded = f"  {word} "
                    for k in range(len(word) + 1):
                        grams[padded[k:k + 3]] += n
            words.clear()

        for batch in batches:
            for value in batch.column(0):
                words.update((value.as_py() or "").lower().split())
                if len(words) > WORDS_HELD:
                    flush()
        flush()
        yield pa.RecordBatch.from_arrays([pa.array(list(grams), pa.string()), pa.array(list(grams.values()), pa.int64())], names=["gram", "n"])

    return docs.select(text).mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))


#: What is known of a word without a wanted stem: one word, no stems.
PLAIN = (1, ())


class Restorer:
    """Viterbi decoder: the likeliest letters behind a disguised piece of text."""

    def __init__(self, grams: dict[str, int], stems: set[str] | None = None):
        """``stems``: those to report; all if None."""
        self.stems, self.read_before = stems, {}
        self.heads = None if stems is None else {stem[:STEMS[0]] for stem in stems}
        pairs: Counter = Counter()
        for gram, n in grams.items():
            pairs[gram[:2]] += n
        self.costs = {g: -math.log((n + 0.05) / (pairs[g[:2]] + 3)) for g, n in grams.items()}
        self.unseen = {p: -math.log(0.05 / (n + 3)) for p, n in pairs.items()}
        self.known: dict[str, tuple[str, ...]] = {}

    def cost(self, gram: str) -> float:
        return self.costs.get(gram) or self.unseen.get(gram[:2], 5.0)

    def options(self, char: str, run: int) -> list[tuple[str, float]]:
        """What a character may mean, with the cost of writing it so. ``run``: how often it stood before in a row."""
        if char in GAPS:
            return [("", 0.0), (" ", 2.0)]
        letters = [(c, 0.3) for c in DISGUISES[char]] if char in DISGUISES else [(char, 0.0)]
        if char == "*":  # also a mere gap
            letters.append(("", 1.0))
        if run:
            return [("", 1.5)] + (letters if run == 1 else [])
        return letters + [(" ", 6.0)] * (char in DISGUISES)

    def restore(self, piece: str) -> tuple[str, ...]:
        """Words behind ``piece``. Each state of the lattice is the last two letters written."""
        if piece in self.known:
            return self.known[piece]
        states, before, run = {"  ": (0.0, None)}, "", 0
        for char in piece:
            run, before = (run + 1 if char == before else 0), char
            following: dict[str, tuple] = {}
            for state, (cost, path) in states.items():
                for letter, extra in self.options(char, run):
                    if letter:
                        total = cost + extra + self.cost(state + letter) if letter != " " or state != "  " else cost + extra
                        to, new = ("  " if letter == " " else state[1] + letter), (path, letter)
                    else:
                        total, to, new = cost + extra, state, path
                    if to not in following or total < following[to][0]:
                        following[to] = total, new
            states = following
        _, path = min(((cost + self.cost(state + " ") * (state != "  "), path) for state, (cost, path) in states.items()), key=lambda s: s[0])
        letters = []
        while path:
            path, letter = path
            letters.append(letter)
        if len(self.known) > WORDS_HELD:
            self.known.clear()
        self.known[piece] = words = tuple("".join(reversed(letters)).split())
        return words

    def stems_of(self, words: tuple[str, ...]) -> tuple[str, ...]:
        found = []
        for word in words:
            if not word.isascii() and UNSPACED.match(word):
                found += [word[at:at + k] for k in UNSPACED_STEMS for at in range(len(word) - k + 1)]
            elif self.heads is None or word[:STEMS[0]] in self.heads:
                found += [word[:k] for k in STEMS if len(word) >= k] if len(word) >= STEMS[0] else [word] * (len(word) > 1)
        return tuple(found if self.stems is None else [stem for stem in found if stem in self.stems])

    def read(self, piece: str) -> tuple[int, tuple[str, ...]]:
        """Number of words in a piece of text without white space, disguised ones restored, and their stems."""
        bare = piece.strip(PUNCTUATION)
        if not piece.isascii() and (runs := UNSPACED.findall(piece)):
            rest = [self.read(part) for part in UNSPACED.sub(" ", piece).split()]
            # Words of such scripts have about two characters.
            result = sum((len(run) + 1) // 2 for run in runs) + sum(size for size, _ in rest), self.stems_of(tuple(runs)) + tuple(stem for _, stems in rest for stem in stems)
        elif bare.isalpha() and not STRETCHED.search(bare):  # most pieces are plain words
            result = PLAIN if self.heads is not None and bare[:STEMS[0]] not in self.heads else (1, self.stems_of((bare,)))
        else:
            letters = LETTERS.findall(piece)
            restored = [w for found in DISGUISED.finditer(piece) for w in self.restore(found[0])]
            whole = [w for w in letters if len(w) >= STEMS[0]] + SHORT.findall(piece)
            result = len(letters) + len(restored), self.stems_of((*whole, *restored))
        if len(piece) <= LONGEST_HELD:
            if len(self.read_before) > WORDS_HELD:
                self.read_before.clear()
            self.read_before[piece] = result
        return result

    def marks(self, text: str | None) -> set[str]:
        """How often a text has each stem, disguised words restored, as marks like ``stem 2`` and ``stem /100``."""
        text = plain_letters(text or "")
        total, found = 0, Counter()
        for piece, times in Counter(text.split()).items():
            size, stems = self.read_before.get(piece) or self.read(piece)
            total += size * times
            for stem in stems:
                found[stem] += times
        for spaced in SPACED.finditer(text):
            if len(spaced[0].split()) > 1:  # others lie within one piece
                words = self.restore(spaced[0])
                total += len(words)
                found.update(self.stems_of(words))
        return {f"{stem} {k}" for stem, n in found.items() for k in TIMES if n >= k} | {f"{stem} /{k}" for stem, n in found.items() for k in ONE_IN if n * k >= total}


def training_rows(docs: DataFrame, labels: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Texts and labels of at most about ``TRAINING_DOCS`` labelled documents, chosen by
    hash; held-out ids are left out and equal texts count once."""
    named = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).groupBy(F.col("doc_id").alias("label_id")).agg(F.max("toxic").alias("toxic"))
    share = TRAINING_DOCS / max(TRAINING_DOCS, named.count())
    chosen = named.where(F.pmod(F.xxhash64("label_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # The side that is sent to all tasks has no more rows than TRAINING_DOCS allows.
    return (docs.select(F.col(doc_id).alias("label_id"), F.col(text).alias("text")).join(F.broadcast(chosen), "label_id")
            .groupBy(F.xxhash64("text").alias("same")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic")))


def held_out(doc_id: Column) -> Column:
    """A third of all ids, kept from training to measure the model."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def fit(marks: np.ndarray, toxic: np.ndarray, steps: int = 400, penalty: float = 1e-4) -> np.ndarray:
    """Logistic regression in which both labels weigh the same in all. The last weight is the constant."""
    x = np.hstack([marks, np.ones((len(marks), 1), np.float32)])
    share = np.where(toxic > 0, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (1 - toxic).sum())).astype(np.float32)
    largest = np.ones(x.shape[1], np.float32)
    for _ in range(15):  # the steepest direction limits the step
        largest = x.T @ (share * (x @ largest))
        bound = float(np.linalg.norm(largest)) or 1.0
        largest /= bound
    decay = np.full(x.shape[1], penalty, np.float32)
    decay[-1] = 0
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        slope = x.T @ (share * (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - toxic)) + decay * ahead
        new = ahead - 4 / (bound + 4 * penalty) * slope
        ahead, weights = new + k / (k + 3) * (new - weights), new
    return weights


class ToxicityModel:
    """Character trigrams of the corpus and the weights of telling marks; both small."""

    def __init__(self, grams: dict[str, int], weights: dict[str, float], constant: float):
        self.grams, self.weights, self.constant, self.restorer = grams, weights, constant, None
        self.stems = {mark.split()[0] for mark in weights}

    def score(self, text: str | None) -> float:
        self.restorer = self.restorer or Restorer(self.grams, self.stems)
        total = self.constant + sum(self.weights[m] for m in self.restorer.marks(text) & self.weights.keys())
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Fit a model on ``docs`` and ``labels (doc_id, toxic)``.

    The trigrams come from all documents. The linear model knows the
    ``FEATURES`` marks that best part toxic from other documents in a bounded
    sample of labelled ones. Without labelled toxic documents, every
    text scores near 0.
    """
    grams = {r.gram: r.n for r in count_trigrams(docs, text).toLocalIterator()}
    restorer = Restorer(grams)

    def mark(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_MARKED):
                part = batch.slice(start, TEXTS_MARKED)
                marks = pa.array([sorted(restorer.marks(t.as_py())) for t in part.column(1)], pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays([part.column(0), marks], names=["toxic", "marks"])

    rows = stage(training_rows(docs, labels, doc_id, text).select(F.col("toxic").cast("int").alias("toxic"), "text").mapInArrow(mark, "toxic int, marks array<string>"), "marks")
    n_toxic, n_all = rows.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    if not n_toxic:
        return ToxicityModel(grams, {}, -5.0)
    counts = rows.select("toxic", F.explode("marks").alias("mark")).groupBy("mark").agg(F.sum("toxic").alias("t"), F.count("*").alias("n"))
    above = F.col("t") * float(n_all) - F.col("n") * float(n_toxic)
    # At least twice as frequent among toxic texts as among others, however many are toxic.
    frequent = F.col("t") * float(n_all - n_toxic) > 2 * (F.col("n") - F.col("t")) * float(n_toxic)
    telling = counts.where((F.col("t") > 2) & frequent).orderBy(F.desc(above * above / (F.col("n") * (n_all + 1 - F.col("n")))), "mark").limit(FEATURES)
    names = sorted(r.mark for r in telling.collect())
    place = {name: k for k, name in enumerate(names)}
    known = F.array(*map(F.lit, names)).cast("array<string>")
    sample = rows.select("toxic", F.array_intersect("marks", known).alias("marks")).collect()
    marks, toxic = np.zeros((len(sample), len(names)), np.float32), np.array([r.toxic for r in sample], np.float32)
    for k, r in enumerate(sample):
        marks[k, [place[m] for m in r.marks]] = 1
    *weights, constant = fit(marks, toxic).tolist()
    return ToxicityModel(grams, {n: w for n, w in zip(names, weights) if w}, constant)


def add_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "score", text: str = "text") -> DataFrame:
    """``docs`` plus a toxicity score between 0 and 1. Null and empty texts get the score of a text without any telling word."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    index = docs.columns.index(text)
    return annotate(docs, f"`{name}` double", lambda batch: [pa.array([shared.value.score(t.as_py()) for t in batch.column(index)], pa.float64())])


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``; columns unchanged."""
    name = unused_name(docs, "score")
    return add_toxicity(docs, train(docs, labels), name).where(F.col(name) < threshold).select(docs.columns)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, by a model of the labelled ones that aren't held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = add_toxicity(docs, train(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
