"""Essay and statute text jobs over ``essays`` and ``statute_sections``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import text as TX
from tessera.sources.tables import file_order, read_in_file_order, read_table

# Maximum grader score per essay set; unknown sets use the default.
MAX_SCORE_BY_SET = {1: 12, 2: 6, 3: 3, 4: 3, 5: 4, 6: 4, 7: 30, 8: 60}
DEFAULT_MAX_SCORE = 10


def essays(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "essays")


def sections(spark: SparkSession, folder: str) -> DataFrame:
    return read_in_file_order(spark, folder, "statute_sections")


def latest_revisions(df: DataFrame) -> DataFrame:
    """The highest revision of each essay (a map-side max of a struct)."""
    best = df.groupBy("essay_id").agg(F.max(F.struct("revision", "essay")).alias("_b"))
    return best.select("essay_id", F.col("_b.revision").alias("revision"), F.col("_b.essay").alias("essay"))


def essay_source_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each essay revision's word 5-grams found in statute texts."""
    return TX.source_overlap(essays(spark, folder), ["essay_id", "revision"], "essay",
                             read_table(spark, folder, "statute_sections"), "section", "description", n=5)


def _words_sql(col: str) -> str:
    return (f"list_filter(list_transform(regexp_split_to_array(coalesce({col}, ''), '\\s+'), "
            f"lambda w: regexp_replace(lower(w), '^[^\\p{{L}}\\p{{N}}]+|[^\\p{{L}}\\p{{N}}]+$', '', 'g')), "
            f"lambda w: length(w) > 0)")


def _grams_sql(table: str, keys: str, col: str, n: int) -> str:
    return (f"SELECT DISTINCT {keys}, array_to_string(ws[i:i + {n - 1}], ' ') AS gram FROM "
            f"(SELECT {keys}, {_words_sql(col)} AS ws FROM {table}) t, "
            f"LATERAL (SELECT unnest(range(1, len(ws) - {n - 2})) AS i) r WHERE len(ws) >= {n}")


ESSAY_SOURCE_OVERLAP_SQL = f"""
WITH e AS ({_grams_sql('essays', 'essay_id, revision', 'essay', 5)}),
s AS ({_grams_sql('statute_sections', 'section', 'description', 5)}),
tot AS (SELECT essay_id, revision, count(gram) AS n FROM e GROUP BY ALL),
hit AS (SELECT essay_id, revision, count(DISTINCT e.gram) AS found, count(DISTINCT s.section) AS n_sources
        FROM e JOIN s USING (gram) GROUP BY ALL),
a AS (SELECT DISTINCT essay_id, revision FROM essays),
o AS (SELECT a.essay_id, a.revision, CASE WHEN coalesce(tot.n, 0) = 0 THEN 0.0
      ELSE 100.0 * coalesce(hit.found, 0) / tot.n END AS overlap_pct, coalesce(hit.n_sources, 0) AS n_sources
      FROM a LEFT JOIN tot USING (essay_id, revision) LEFT JOIN hit USING (essay_id, revision))
SELECT essay_id, revision, overlap_pct,
  CASE WHEN overlap_pct < 30 THEN 'low' WHEN overlap_pct <= 65 THEN 'moderate' ELSE 'high' END AS band,
  n_sources::BIGINT AS n_sources FROM o
"""


def essay_cross_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of different essays (latest revisions) sharing word 8-grams."""
    return TX.cross_copies(latest_revisions(essays(spark, folder)), "essay_id", "essay", n=8)


ESSAY_CROSS_COPIES_SQL = f"""
WITH l AS (SELECT essay_id, essay FROM (SELECT *, row_number() OVER (PARTITION BY essay_id ORDER BY revision DESC) AS r
           FROM essays) WHERE r = 1),
g AS ({_grams_sql('l', 'essay_id', 'essay', 8)}),
t AS (SELECT essay_id, count(*) AS n FROM g GROUP BY essay_id),
p AS (SELECT a.essay_id AS essay_a, b.essay_id AS essay_b, count(*) AS shared FROM g a JOIN g b
      ON a.gram = b.gram AND a.essay_id < b.essay_id GROUP BY ALL)
SELECT essay_a, essay_b, shared, 100.0 * shared / t.n AS pct_a FROM p JOIN t ON t.essay_id = p.essay_a
"""


def copied_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The passages of at least five words that each essay revision shares with
    a statute section, and where they stand in both."""
    found = TX.copied_passages(essays(spark, folder), ["essay_id", "revision"], "essay",
                               read_table(spark, folder, "statute_sections"), "section", "description", n=5)
    return found.withColumnsRenamed({"doc_word": "essay_word", "source_word": "section_word"})


COPIED_PASSAGES_SQL = f"""
WITH e AS (SELECT essay_id, revision, {_words_sql('essay')} AS ws FROM essays),
s AS (SELECT section, {_words_sql('description')} AS ws FROM statute_sections),
eg AS (SELECT essay_id, revision, i, array_to_string(ws[i:i + 4], ' ') AS gram
       FROM e, LATERAL (SELECT unnest(range(1, len(ws) - 3)) AS i) r),
sg AS (SELECT section, j, array_to_string(ws[j:j + 4], ' ') AS gram
       FROM s, LATERAL (SELECT unnest(range(1, len(ws) - 3)) AS j) r),
hits AS (SELECT essay_id, revision, section, i, j,
         i - row_number() OVER (PARTITION BY essay_id, revision, section, i - j ORDER BY i) AS run FROM eg JOIN sg USING (gram)),
runs AS (SELECT essay_id, revision, section, min(i) AS i, min(j) AS j, count(*) + 4 AS n
         FROM hits GROUP BY essay_id, revision, section, i - j, run)
SELECT essay_id, revision, section, i::INTEGER AS essay_word, j::INTEGER AS section_word, n::INTEGER AS n_words,
       array_to_string(ws[i:i + n - 1], ' ') AS passage FROM runs JOIN e USING (essay_id, revision)
"""


def essay_review_job(spark: SparkSession, folder: str) -> DataFrame:
    """What a grader sees of every essay: its latest revision with score, text
    copied from statutes, and the other essay that shares most word 8-grams."""
    e = essays(spark, folder)
    counts = e.groupBy("essay_id").agg(F.count(F.lit(1)).cast("int").alias("n_revisions"))
    latest = latest_revisions(e)
    shown = latest.select("essay_id", "revision", F.size(TX.words(F.col("essay"))).alias("n_words"))
    overlap = TX.source_overlap(latest, ["essay_id", "revision"], "essay",
                                read_table(spark, folder, "statute_sections"), "section", "description", n=5)
    grams = TX.with_shingles(latest, "essay", 8).select("essay_id", F.size("grams").alias("n_grams"))
    copies = TX.cross_copies(latest, "essay_id", "essay", n=8)
    both = copies.select(F.col("essay_a").alias("essay_id"), F.col("essay_b").alias("other"), "shared").union(
        copies.select("essay_b", "essay_a", "shared"))
    closest = both.groupBy("essay_id").agg(F.max(F.struct("shared", (-F.col("other")).alias("least"))).alias("_c"))
    score = essay_score_lookup(spark, folder).select("essay_id", "revision", F.col("ratio").alias("score_ratio"))
    job = (shown.join(counts, "essay_id").join(score, ["essay_id", "revision"])
           .join(overlap, ["essay_id", "revision"]).join(grams, "essay_id").join(closest, "essay_id", "left"))
    return job.select(
        "essay_id", "revision", "n_revisions", "n_words", "score_ratio", "overlap_pct", "band",
        (-F.col("_c.least")).alias("closest_essay"),
        F.coalesce(F.lit(100.0) * F.col("_c.shared") / F.nullif(F.col("n_grams"), F.lit(0)), F.lit(0.0)).alias("closest_pct"))


def resolve_citations_of(spark: SparkSession, folder: str, refs: DataFrame, ref_col: str = "ref") -> DataFrame:
    """Resolve a table of free-text references against the statute sections."""
    s = sections(spark, folder)
    return TX.resolve_citations(refs, ref_col, s.withColumn("_order", file_order(s)), "_order")


def embed_sections(spark: SparkSession, folder: str) -> DataFrame:
    """A unit-length lexical vector per statute section (name and description)."""
    s = read_table(spark, folder, "statute_sections").withColumn(
        "_text", F.concat_ws(" ", "section_name", "description"))
    return TX.lexical_vectors(s, "_text").select("section", "section_name", "vector")


def retrieve_sections(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The three statute sections nearest to each essay's latest revision, with a bulleted context."""
    corpus = embed_sections(spark, folder)
    q = TX.lexical_vectors(latest_revisions(essays(spark, folder)), "essay")
    return TX.nearest_by_terms(q, "essay_id", corpus, "section", "section_name", k=k)


def chunk_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every essay revision cut into 1,000-character chunks."""
    return TX.chunk_text(essays(spark, folder), ["essay_id", "revision"], "essay", 1000)


CHUNK_TEXTS_SQL = """
SELECT essay_id, revision, CAST(i + 1 AS INTEGER) AS chunk_no, substring(essay, i * 1000 + 1, 1000) AS chunk
FROM essays, LATERAL (SELECT unnest(range(0, CAST(ceil(length(essay) / 1000) AS BIGINT))) AS i) r
"""


def revision_word_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Word-level runs between each essay revision and the next one."""
    e = essays(spark, folder).select("essay_id", "revision", "essay")
    old = e.select("essay_id", F.col("revision").alias("from_revision"), F.col("essay").alias("old"))
    new = e.select("essay_id", (F.col("revision") - 1).alias("from_revision"), F.col("revision").alias("to_revision"),
                   F.col("essay").alias("new"))
    return TX.word_diff(old.join(new, ["essay_id", "from_revision"]))


def phrase_highlight_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Offsets of statute section names inside each essay revision.

    The phrases are the distinct section names of the statute table (a fixed
    reference table); each essay claims them longest first.
    """
    names = [r[0] for r in read_table(spark, folder, "statute_sections").select(
        F.trim("section_name")).distinct().collect() if r[0]]
    return TX.phrase_spans(essays(spark, folder), names)


def sample_rows_per_group(spark: SparkSession, folder: str, n: int = 5, seed: int = 42) -> DataFrame:
    """A seeded sample of five essay revisions per essay set.

    Rows are ranked by a seeded hash, so the sample is repeatable; Spark
    applies the ``row_number() <= n`` limit per partition before the shuffle.
    """
    e = essays(spark, folder)
    w = Window.partitionBy("essay_set").orderBy(F.xxhash64(F.lit(seed), "essay_id", "revision"), "essay_id",
                                                "revision")
    return e.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).select("essay_set", "essay_id",
                                                                                     "revision")


def essay_score_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each essay revision's maximum score for its set (default 10) and score ratio."""
    m = F.create_map(*[x for k, v in MAX_SCORE_BY_SET.items() for x in (F.lit(k), F.lit(v))])
    mx = F.coalesce(F.element_at(m, F.col("essay_set")), F.lit(DEFAULT_MAX_SCORE)).cast("int")
    return essays(spark, folder).select("essay_id", "revision", mx.alias("max_score"),
                                        (F.col("domain1_score") / mx).alias("ratio"))


ESSAY_SCORE_LOOKUP_SQL = """
SELECT essay_id, revision, CAST(coalesce(CASE essay_set WHEN 1 THEN 12 WHEN 2 THEN 6 WHEN 3 THEN 3 WHEN 4 THEN 3
  WHEN 5 THEN 4 WHEN 6 THEN 4 WHEN 7 THEN 30 WHEN 8 THEN 60 END, 10) AS INTEGER) AS max_score,
  domain1_score / coalesce(CASE essay_set WHEN 1 THEN 12 WHEN 2 THEN 6 WHEN 3 THEN 3 WHEN 4 THEN 3
  WHEN 5 THEN 4 WHEN 6 THEN 4 WHEN 7 THEN 30 WHEN 8 THEN 60 END, 10) AS ratio
FROM essays
"""


ESSAY_REVIEW_JOB_SQL = f"""
WITH latest AS (SELECT essay_id, max(revision) AS revision, count(*)::INTEGER AS n_revisions FROM essays GROUP BY essay_id),
texts AS (SELECT essay_id, revision, n_revisions, essay FROM essays JOIN latest USING (essay_id, revision)),
overlap AS ({ESSAY_SOURCE_OVERLAP_SQL}),
pairs AS ({ESSAY_CROSS_COPIES_SQL}),
g AS ({_grams_sql('texts', 'essay_id', 'essay', 8)}),
size AS (SELECT essay_id, count(*) AS n FROM g GROUP BY essay_id),
both_ways AS (SELECT essay_a AS essay_id, essay_b AS other, shared FROM pairs UNION ALL SELECT essay_b, essay_a, shared FROM pairs),
closest AS (SELECT *, row_number() OVER (PARTITION BY essay_id ORDER BY shared DESC, other) AS r FROM both_ways)
SELECT essay_id, revision, n_revisions, len({_words_sql('essay')})::INTEGER AS n_words, ratio AS score_ratio, overlap_pct, band,
       other AS closest_essay, coalesce(100.0 * shared / size.n, 0.0) AS closest_pct
FROM texts JOIN ({ESSAY_SCORE_LOOKUP_SQL}) score USING (essay_id, revision) JOIN overlap USING (essay_id, revision)
LEFT JOIN size USING (essay_id) LEFT JOIN (SELECT * FROM closest WHERE r = 1) best USING (essay_id)
"""
