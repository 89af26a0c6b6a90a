"""Text jobs: word shingles and copy detection, citation lookup, lexical
vectors and nearest neighbours, chunking, revision diffs and phrase spans.

Word splitting, shingling and matching are array expressions and equi-joins
on shingle text, so the heavy work is Spark shuffles; Python workers are used
only where the semantics need a sequence algorithm (gaps of diffs, greedy
phrase claiming).
"""

from __future__ import annotations

import difflib
from collections.abc import Sequence

import pandas as pd
from pyspark.ml.feature import HashingTF, NGram, Normalizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

EDGE_NON_ALNUM = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"
WORD_SPLIT = r"[^\p{L}\p{N}]+"


def words(text: Column) -> Column:
    """Whitespace-split, lower-cased words without leading or trailing
    non-alphanumeric characters; empty words dropped."""
    parts = F.split(F.coalesce(text, F.lit("")), r"\s+")
    cleaned = F.transform(parts, lambda w: F.regexp_replace(F.lower(w), EDGE_NON_ALNUM, ""))
    return F.filter(cleaned, lambda w: F.length(w) > 0)


def with_shingles(df: DataFrame, text: str, n: int, out: str = "grams") -> DataFrame:
    """Adds ``out``: the distinct word n-grams (joined with single spaces) of ``text``.

    The words are built once per row and handed to MLlib's ``NGram``, which
    slides over them in the JVM in linear time.
    """
    staged = df.withColumn("_ws", words(F.col(text)))
    grams = NGram(n=n, inputCol="_ws", outputCol="_ng").transform(staged)
    return grams.withColumn(out, F.array_distinct("_ng")).drop("_ws", "_ng")


def exploded_shingles(df: DataFrame, keys: Sequence[str], text: str, n: int) -> DataFrame:
    return with_shingles(df.select(*keys, text), text, n).select(*keys, F.explode("grams").alias("gram"))


#: Different short hashes of n-grams. All of them take 42 MB in a broadcast.
SHORT_HASHES = 1 << 20


def source_overlap(docs: DataFrame, doc_keys: Sequence[str], doc_text: str, sources: DataFrame, source_key: str,
                   source_text: str, n: int = 5) -> DataFrame:
    """Percent of each document's distinct word n-grams found in any source,
    a low / moderate / high band, and the number of sources sharing one.

    The source side is reduced to one row per n-gram holding its source ids,
    so the join emits one row per document n-gram, never one per source. It is
    a merge join, as in :func:`cross_copies`.

    Most n-grams of documents stand in no source. Those whose short hash no
    source has are left out before the shuffle. There are ``SHORT_HASHES`` such
    hashes at most, however large the sources are, so they can be broadcast.
    """
    keys = list(doc_keys)
    base = with_shingles(docs.select(*keys, doc_text), doc_text, n).select(*keys, "grams")
    totals = base.select(*keys, F.size("grams").alias("n_grams"))
    doc_grams = base.select(*keys, F.explode("grams").alias("gram"))
    src_grams = exploded_shingles(sources, [source_key], source_text, n)
    src = src_grams.groupBy("gram").agg(F.collect_set(source_key).alias("srcs"))
    short = F.pmod(F.xxhash64("gram"), F.lit(SHORT_HASHES)).alias("short")
    known = src_grams.select(short).distinct()
    likely = doc_grams.select("*", short).join(F.broadcast(known), "short", "left_semi").drop("short")
    hits = likely.join(src.hint("merge"), "gram")
    per = hits.groupBy(*keys).agg(F.count(F.lit(1)).alias("found"),
                                  F.size(F.array_distinct(F.flatten(F.collect_list("srcs")))).alias("n_sources"))
    out = totals.join(per, keys, "left")
    pct = F.when(F.col("n_grams") == 0, F.lit(0.0)).otherwise(
        F.lit(100.0) * F.coalesce("found", F.lit(0)) / F.col("n_grams"))
    band = F.when(F.col("overlap_pct") < 30, "low").when(F.col("overlap_pct") <= 65, "moderate").otherwise("high")
    return out.select(*keys, pct.alias("overlap_pct"), F.coalesce("n_sources", F.lit(0)).cast("long").alias(
        "n_sources")).withColumn("band", band).select(*keys, "overlap_pct", "band", "n_sources")


def cross_copies(docs: DataFrame, key: str, text: str, n: int = 8) -> DataFrame:
    """Pairs (a < b) of documents sharing at least one distinct word n-gram,
    with the number shared and the share of a's n-grams.

    N-grams that the same documents hold are one class, known by hashes over
    those documents. Pairs are made once per class and weighted by its n-grams,
    so a long passage costs no more than a short one.

    Most n-grams stand in one document only, so counting them before they are
    shuffled would hold nearly all of them in memory and save nothing: they are
    shuffled once and compared where they meet, in sorted order. Two 64-bit
    hashes stand for the text of an n-gram, which is far longer.

    Every join is a merge join: Spark takes a table of n-grams to be about as
    large as the texts and would broadcast one that is many times larger. Both
    sides of a pair have the same columns, so Spark builds their table once.
    """
    grams = exploded_shingles(docs, [key], text, n)
    totals = grams.groupBy(key).agg(F.count(F.lit(1)).alias("n_a"))
    hashed = grams.select(key, F.xxhash64("gram").alias("g1"), F.xxhash64(F.lit(1), F.col("gram")).alias("g2"))
    equal = Window.partitionBy("g1", "g2")
    held = hashed.select(key, F.bit_xor(F.xxhash64(key)).over(equal).alias("h1"), F.bit_xor(F.xxhash64(F.lit(1), F.col(key))).over(equal).alias("h2"),
                         F.count(F.lit(1)).over(equal).alias("k"))
    classes = held.where(F.col("k") > 1).groupBy("h1", "h2", "k", key).agg(F.count(F.lit(1)).alias("m"))
    a, b = (classes.withColumnsRenamed({key: f"essay_{side}", "m": f"m_{side}"}) for side in "ab")
    pairs = (a.join(b.hint("merge"), ["h1", "h2", "k"]).where(F.col("essay_a") < F.col("essay_b"))
             .groupBy("essay_a", "essay_b").agg(F.sum(F.least("m_a", "m_b")).alias("shared")))
    return pairs.join(totals.withColumnRenamed(key, "essay_a").hint("merge"), "essay_a").select(
        "essay_a", "essay_b", "shared", (F.lit(100.0) * F.col("shared") / F.col("n_a")).alias("pct_a"))


def _placed_shingles(df: DataFrame, keys: Sequence[str], text: str, n: int, place: str) -> DataFrame:
    """Every word n-gram with its place (from 1) and the words before and after it, null at the ends."""
    staged = df.select(*keys, words(F.col(text)).alias("_ws"))
    grams = NGram(n=n, inputCol="_ws", outputCol="_ng").transform(staged)
    before = F.concat(F.array(F.lit(None).cast("string")), "_ws")
    after = F.slice("_ws", n + 1, F.greatest(F.size("_ws"), F.lit(1)))
    zipped = F.arrays_zip(F.col("_ng").alias("gram"), before.alias("before"), after.alias("after"))
    return grams.select(*keys, F.posexplode(F.slice(zipped, 1, F.size("_ng"))).alias(place, "_g")).select(
        *keys, (F.col(place) + 1).alias(place), "_g.*")


def copied_passages(docs: DataFrame, doc_keys: Sequence[str], doc_text: str, sources: DataFrame, source_key: str,
                    source_text: str, n: int = 5) -> DataFrame:
    """The longest runs of at least ``n`` words that a document shares with a source.

    One row per pair of places: ``doc_word`` and ``source_word`` are the
    positions of the first word, from 1, ``n_words`` the length, ``passage`` the
    words. Equal n-grams of both sides lie on a diagonal (document place minus
    source place). Only those where the run can't be made longer to the left or
    right leave the join, two at most for each passage; in order, the k-th left
    end of a diagonal belongs to the k-th right end. N-grams meet in a merge
    join, as in :func:`cross_copies`.
    """
    keys = list(doc_keys)
    d = _placed_shingles(docs, keys, doc_text, n, "doc_word")
    s = _placed_shingles(sources, [source_key], source_text, n, "source_word").withColumnsRenamed(
        {"before": "s_before", "after": "s_after"})
    differ = lambda x, y: F.col(x).isNull() | F.col(y).isNull() | (F.col(x) != F.col(y))
    ends = (d.join(s.hint("merge"), "gram").withColumns({"first": differ("before", "s_before"), "last": differ("after", "s_after")})
            .where(F.col("first") | F.col("last")))
    runs = ends.groupBy(*keys, source_key, (F.col("doc_word") - F.col("source_word")).alias("_diagonal")).agg(
        F.array_sort(F.collect_list(F.when(F.col("first"), F.col("doc_word")))).alias("from"),
        F.array_sort(F.collect_list(F.when(F.col("last"), F.col("doc_word")))).alias("to"))
    runs = runs.select(*keys, source_key, "_diagonal", F.explode(F.arrays_zip("from", "to")).alias("_r")).select(
        *keys, source_key, F.col("_r.from").alias("doc_word"), (F.col("_r.from") - F.col("_diagonal")).alias("source_word"),
        (F.col("_r.to") - F.col("_r.from") + n).alias("n_words"))
    texts = sources.select(source_key, words(F.col(source_text)).alias("_ws"))
    return runs.join(texts, source_key).select(
        *keys, source_key, "doc_word", "source_word", "n_words",
        F.array_join(F.slice("_ws", F.col("source_word"), F.col("n_words")), " ").alias("passage"))


def resolve_citations(refs: DataFrame, ref_col: str, sections: DataFrame, order_col: str,
                      section_col: str = "section", other_cols: Sequence[str] = ("chapter", "chapter_name",
                                                                               "section_name", "description"),
                      name_col: str = "section_name") -> DataFrame:
    """Resolve free-text references to sections.

    The token is the first ``digits + optional capital`` in the reference, else
    the whole text. A section whose own number equals the token (ignoring case)
    wins; otherwise the first section (in ``order_col`` order) holding the
    token as a whole word in any other column. Both lookups are equi-joins on
    the lower-cased token against small per-token tables.
    """
    tok = F.regexp_extract(F.col(ref_col), r"(\d+[A-Z]?)", 1)
    r = refs.select(F.col(ref_col).alias("ref"), F.when(tok != "", tok).otherwise(F.col(ref_col)).alias("token"))
    r = r.withColumn("_k", F.lower("token"))
    entry = F.struct(F.col(order_col).alias("o"), F.col(section_col).alias("s"), F.col(name_col).alias("n"))
    exact = sections.groupBy(F.lower(F.col(section_col)).alias("_k")).agg(F.min(entry).alias("_e"))
    texts = [F.lower(F.coalesce(F.col(c), F.lit(""))) for c in other_cols]
    wordy = sections.select(entry.alias("_w"), F.concat_ws("\n", *texts).alias("_text"),
                            F.explode(F.array_distinct(F.flatten(F.array(*[
                                F.split(t, WORD_SPLIT) for t in texts])))).alias("_word")).where(F.col("_word") != "")
    # A one-word token is an equi-join against the exploded words.
    word_first = wordy.groupBy(F.col("_word").alias("_k")).agg(F.min("_w").alias("_w1"))
    # A token of several words joins on its first word; the candidates are
    # then checked with a whole-phrase, word-bounded match.
    multi = r.where(~F.col("_k").rlike(r"^[\p{L}\p{N}]+$")).select(
        "_k", F.regexp_extract("_k", r"^([\p{L}\p{N}]+)", 1).alias("_word")).distinct()
    bounded = F.concat(F.lit(r"(^|[^\p{L}\p{N}])\Q"), F.col("_k"), F.lit(r"\E($|[^\p{L}\p{N}])"))
    phrase_first = multi.join(wordy, "_word").where(F.regexp(F.col("_text"), bounded)).groupBy("_k").agg(
        F.min("_w").alias("_w2"))
    j = r.join(exact, "_k", "left").join(word_first, "_k", "left").join(phrase_first, "_k", "left")
    pick = F.coalesce(F.col("_e"), F.col("_w1"), F.col("_w2"))
    return j.select("ref", "token", pick.isNotNull().alias("found"), pick["s"].alias("section"),
                    pick["n"].alias("section_name"))


def lexical_vectors(df: DataFrame, text: str, num_features: int = 4096, out: str = "vector") -> DataFrame:
    """Unit-length hashed term-frequency vectors (a lexical stand-in for a
    neural encoder), as ``array<double>`` for storage and joins."""
    tok = RegexTokenizer(inputCol=text, outputCol="_tok", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    tf = HashingTF(inputCol="_tok", outputCol="_tf", numFeatures=num_features)
    norm = Normalizer(inputCol="_tf", outputCol="_unit", p=2.0)
    staged = df.withColumn(text, F.coalesce(F.col(text), F.lit("")))
    v = norm.transform(tf.transform(tok.transform(staged)))
    return v.withColumn(out, vector_to_array("_unit")).drop("_tok", "_tf", "_unit")


#: Pairs of a query and a corpus row whose products one task adds up.
PAIRS_PER_TASK = 200_000


def nearest_by_terms(queries: DataFrame, query_key: str, corpus: DataFrame, corpus_key: str, corpus_label: str,
                     k: int = 3, vector: str = "vector") -> DataFrame:
    """The ``k`` nearest corpus rows (L2, ties to the smaller key) per query row,
    with a ``- `` bulleted context. Vectors are of length 1 or 0, without negative parts.

    Only rows that share a term can be nearer than others of their length, so
    the non-zero parts of both sides are joined by term and their products
    added up; no side has to fit one task. The more pairs there are, the more
    tasks share the queries, and only the best ``k`` rows of a query leave one.
    """
    length = F.aggregate(vector, F.lit(0.0), lambda n, x: n + x * x)
    parts = lambda df, *keys: df.select(*keys, F.posexplode(vector).alias("term", "weight")).where("weight > 0")
    tasks = min(queries.count() * corpus.count() // PAIRS_PER_TASK + 1, 10_000)
    products = parts(queries, query_key).withColumnRenamed("weight", "w").repartition(tasks, query_key).join(
        parts(corpus.withColumn("size", length), corpus_key, "size"), "term")
    nearness = Window.partitionBy(query_key).orderBy(F.round(F.col("size") - 2 * F.col("dot"), 12), corpus_key)
    nearest = lambda df: df.withColumn("rank", F.row_number().over(nearness)).where(F.col("rank") <= k)
    shared = nearest(products.groupBy(query_key, corpus_key).agg(F.sum(F.col("w") * F.col("weight")).alias("dot"), F.max("size").alias("size"))).drop("rank")
    # A query that shares terms with fewer than k rows gets the shortest of the others: the first 3k hold enough of them.
    others = [(r[0], r[1]) for r in corpus.select(corpus_key, length.alias("size")).orderBy("size", corpus_key).limit(3 * k).collect()]
    filler = F.array(*[F.struct(F.lit(key).alias(corpus_key), F.lit(0.0).alias("dot"), F.lit(size).alias("size")) for key, size in others])
    if others:
        shared = shared.union(queries.select(query_key, F.explode(filler).alias("o")).select(query_key, "o.*")).groupBy(
            query_key, corpus_key).agg(F.max("dot").alias("dot"), F.max("size").alias("size"))
    best = nearest(shared).join(
        corpus.select(corpus_key, corpus_label), corpus_key)
    found = best.groupBy(query_key).agg(F.array_sort(F.collect_list(F.struct(
        "rank", F.col(corpus_key).cast("string").alias("key"), (F.col("size") - 2 * F.col("dot")).alias("rest"), F.col(corpus_label).alias("label")))).alias("n"))
    out = queries.select(query_key, length.alias("size")).join(found, query_key, "left")
    near = F.coalesce("n", F.array().cast(found.schema["n"].dataType))
    return out.select(query_key, F.transform(near, lambda x: x["key"]).alias("neighbours"),
                      F.transform(near, lambda x: F.sqrt(F.greatest(F.col("size") + x["rest"], F.lit(0.0)))).alias("distances"),
                      F.array_join(F.transform(near, lambda x: F.concat(F.lit("- "), F.coalesce(x["label"], F.lit("")))), "\n").alias("context"))


def chunk_text(df: DataFrame, keys: Sequence[str], text: str, size: int = 1000) -> DataFrame:
    """Consecutive ``size``-character chunks (code points), numbered from 1;
    an empty text gives none. Concatenating the chunks rebuilds the text."""
    n = F.ceil(F.length(F.col(text)) / F.lit(size)).cast("int")
    idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    ex = df.select(*keys, text, F.explode(idx).alias("i"))
    return ex.select(*keys, (F.col("i") + 1).cast("int").alias("chunk_no"),
                     F.substring(F.col(text), F.col("i") * size + 1, size).alias("chunk"))


DIFF_SCHEMA = T.StructType([
    T.StructField("essay_id", T.LongType()), T.StructField("from_revision", T.IntegerType()),
    T.StructField("to_revision", T.IntegerType()), T.StructField("run", T.IntegerType()),
    T.StructField("op", T.StringType()), T.StructField("old_start", T.IntegerType()),
    T.StructField("old_end", T.IntegerType()), T.StructField("new_start", T.IntegerType()),
    T.StructField("new_end", T.IntegerType()), T.StructField("old_words", T.StringType()),
    T.StructField("new_words", T.StringType()),
])


#: Words of a run that marks the same place in two revisions.
ANCHOR_WORDS = 6


def anchors(pairs: DataFrame, keys: Sequence[str], n: int = ANCHOR_WORDS) -> DataFrame:
    """Places (from 0) where ``old`` and ``new`` have the same ``n`` words, a run
    that each text holds once: ``keys`` and ``anchors``, in order of both texts.

    Runs that changed places with others are left out, so that the rest never cross.
    """
    def single(side: str, place: str) -> DataFrame:
        grams = NGram(n=n, inputCol="_w", outputCol="_g").transform(pairs.select(*keys, F.split(F.trim(F.regexp_replace(F.coalesce(side, F.lit("")), r"(?U)\s+", " ")), " ").alias("_w")))
        return (grams.select(*keys, F.posexplode("_g").alias(place, "gram")).groupBy(*keys, "gram")
                .agg(F.min(place).alias(place), F.count(F.lit(1)).alias("times")).where("times = 1").drop("times"))

    order = Window.partitionBy(*keys).orderBy("i")
    before = F.max("j").over(order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min("j").over(order.rowsBetween(1, Window.unboundedFollowing))
    both = single("old", "i").join(single("new", "j"), [*keys, "gram"]).withColumns({"before": before, "after": after})
    kept = both.where((F.coalesce("before", F.lit(-1)) < F.col("j")) & (F.col("after").isNull() | (F.col("after") > F.col("j"))))
    return kept.groupBy(*keys).agg(F.array_sort(F.collect_list(F.array("i", "j"))).alias("anchors"))


def diff_between(a: list[str], b: list[str], places: Sequence[Sequence[int]], n: int = ANCHOR_WORDS) -> list[tuple[str, int, int, int, int]]:
    """Runs ``(op, old start, old end, new start, new end)``: equal at the anchors, compared word by word in the gaps."""
    runs: list[list] = []

    def add(op: str, i1: int, i2: int, j1: int, j2: int) -> None:
        if runs and runs[-1][0] == op == "equal":
            runs[-1][2], runs[-1][4] = i2, j2
        elif i1 < i2 or j1 < j2:
            runs.append([op, i1, i2, j1, j2])

    i = j = 0
    for x, y in [*places, (len(a), len(b))]:
        if x < i and x - i == y - j:  # goes on from the anchor before
            x, y = i, j
        elif x < i or y < j:
            continue
        for op, i1, i2, j1, j2 in difflib.SequenceMatcher(None, a[i:x], b[j:y], autojunk=False).get_opcodes():
            add(op, i + i1, i + i2, j + j1, j + j2)
        i, j = x, y
        while i < len(a) and j < len(b) and a[i] == b[j]:
            add("equal", i, i + 1, j, j + 1)
            i, j = i + 1, j + 1
    return [tuple(r) for r in runs]


def word_diff(pairs: DataFrame) -> DataFrame:
    """Runs of equal / replace / delete / insert words between ``old`` and
    ``new`` texts (split on white space).

    Identical texts are one equal run. In changed ones, word runs that stand
    once in both texts are joined as anchors; Python compares only the gaps
    between them, by the same rules for texts of any length. It is a plain
    function of one row: an Arrow batch would hold thousands of texts at a time.
    """
    keys = ["essay_id", "from_revision", "to_revision"]
    same = pairs.where(F.col("old").eqNullSafe(F.col("new")))
    nwords = F.size(F.filter(F.split(F.trim(F.col("old")), r"\s+"), lambda w: F.length(w) > 0))
    equal = same.select(*keys, F.lit(1).alias("run"), F.lit("equal").alias("op"),
                        F.lit(0).alias("old_start"), nwords.alias("old_end"), F.lit(0).alias("new_start"),
                        nwords.alias("new_end"), F.col("old").alias("old_words"), F.col("new").alias("new_words"))
    changed = pairs.where(~F.col("old").eqNullSafe(F.col("new"))).select(*keys, "old", "new")

    @F.udf(T.ArrayType(T.StructType(DIFF_SCHEMA.fields[len(keys):])), useArrow=False)
    def compare(old, new, places):
        a, b = (old or "").split(), (new or "").split()
        return [(k, op, i1, i2, j1, j2, " ".join(a[i1:i2]), " ".join(b[j1:j2]))
                for k, (op, i1, i2, j1, j2) in enumerate(diff_between(a, b, places or []), start=1)]

    diffs = changed.join(anchors(changed, keys), keys, "left").select(
        *keys, F.explode(compare("old", "new", "anchors")).alias("_r")).select(*keys, "_r.*")
    return diffs.unionByName(equal.select(*[F.col(f.name).cast(f.dataType) for f in DIFF_SCHEMA.fields]))


SPAN_SCHEMA = T.StructType([
    T.StructField("essay_id", T.LongType()), T.StructField("revision", T.IntegerType()),
    T.StructField("phrase", T.StringType()), T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()),
])


def claim_spans(text: str, phrases: Sequence[str]) -> list[tuple[str, int, int]]:
    """Longest phrase first; each claims its first case-insensitive occurrence
    that overlaps no span claimed before it. Offsets are [start, end)."""
    low = text.lower()
    taken: list[tuple[int, int]] = []
    out = []
    for p in sorted(set(phrases), key=lambda s: (-len(s), s)):
        lp = p.lower()
        if not lp:
            continue
        pos = low.find(lp)
        while pos >= 0:
            end = pos + len(lp)
            if all(end <= s or pos >= e for s, e in taken):
                taken.append((pos, end))
                out.append((p, pos, end))
                break
            pos = low.find(lp, pos + 1)
    return out


def phrase_spans(docs: DataFrame, phrases: Sequence[str], text: str = "essay") -> DataFrame:
    """Claimed phrase offsets per document (see :func:`claim_spans`)."""
    plist = sorted(set(p for p in phrases if p))
    bc = docs.sparkSession.sparkContext.broadcast(plist)

    def run(batches):
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                for p, s, e in claim_spans(getattr(r, text) or "", bc.value):
                    out.append((r.essay_id, r.revision, p, s, e))
            yield pd.DataFrame(out, columns=["essay_id", "revision", "phrase", "start", "end"])

    return docs.select("essay_id", "revision", text).mapInPandas(run, SPAN_SCHEMA)
