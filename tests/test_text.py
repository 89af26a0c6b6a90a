import random
import re

import numpy as np
from pyspark.sql import functions as F

from tessera.operators import text as TX
from tessera.plans import text as TP
from tests.oracle import assert_same, duck

import pytest

CASES = [
    (TP.essay_source_overlap, TP.ESSAY_SOURCE_OVERLAP_SQL),
    (TP.essay_cross_copies, TP.ESSAY_CROSS_COPIES_SQL),
    (TP.copied_passages, TP.COPIED_PASSAGES_SQL),
    (TP.essay_review_job, TP.ESSAY_REVIEW_JOB_SQL),
    (TP.chunk_texts, TP.CHUNK_TEXTS_SQL),
    (TP.essay_score_lookup, TP.ESSAY_SCORE_LOOKUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sql, sf01)


def test_shared_runs_are_not_broadcast(spark, sf001):
    """Files of texts are small enough for a broadcast, but not the n-grams made of them."""
    plan = TP.essay_cross_copies(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    review = TP.essay_review_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [h1#" in review and "BroadcastHashJoin [h1#" not in review


@pytest.mark.parametrize("job", [TP.essay_source_overlap, TP.copied_passages, TP.essay_review_job])
def test_runs_of_sources_are_not_broadcast(spark, sf001, job):
    """A small file of sources can hold more n-grams than the driver has room for."""
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [gram#" in plan and "BroadcastHashJoin [gram#" not in plan


@pytest.mark.parametrize("job", [TP.essay_cross_copies, TP.essay_review_job])
def test_runs_are_compared_after_the_shuffle(spark, sf001, job):
    """Most n-grams stand in one essay: a task that counts them before the shuffle holds nearly all it reads."""
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "bit_xor" in plan and "partial_bit_xor" not in plan


def test_shared_runs_are_found_once(spark, sf01):
    """Both essays of a pair come from one table, and no text of an n-gram is shuffled for it."""
    found = TP.essay_cross_copies(spark, sf01)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert len(re.findall(r"\bWindow \[", plan)) == 1 and "hashpartitioning(gram#" not in plan


def test_runs_of_no_source_are_not_shuffled(spark, sf001):
    """The broadcast short hashes are as many as they can be at any size of the sources, or fewer."""
    plan = TP.essay_source_overlap(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"BroadcastHashJoin \[short#\w+\], \[short#\w+\], LeftSemi", plan)


@pytest.mark.parametrize("hashes", [1, 3, TX.SHORT_HASHES])
def test_overlap_matches_brute_force(spark, monkeypatch, hashes):
    """Also if n-grams share their short hashes; one text has no key, others are null, empty, short or come twice."""
    monkeypatch.setattr(TX, "SHORT_HASHES", hashes)
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice("abc") for _ in range(rng.randrange(n)))
    docs = [(i, text(30)) for i in range(20)] + [(30, None), (31, ""), (32, "a b"), (33, "A  b, a b"), (None, "a b a b")]
    sources = [(f"s{i}", text(12)) for i in range(6)] + [("s8", None), ("s9", "a b a b"), ("s9", "a b a b")]

    def grams(t):
        w = re.findall("[abc]", (t or "").lower())
        return {tuple(w[k:k + 4]) for k in range(len(w) - 3)}

    want = {}
    for i, t in docs:
        own, near = grams(t), {s for s, d in sources if grams(d) & grams(t)}
        found = own & set().union(*(grams(d) for _, d in sources))
        # A row without a key finds no partner in the last join.
        want[i] = (0.0, 0) if i is None or not own else (100.0 * len(found) / len(own), len(near))
    got = TX.source_overlap(spark.createDataFrame(docs, "id long, t string"), ["id"], "t",
                            spark.createDataFrame(sources, "source string, d string"), "source", "d", n=4)
    assert {r["id"]: (r["overlap_pct"], r["n_sources"]) for r in got.collect()} == want


def test_copies_match_brute_force(spark):
    """Texts of few different words, one without a key, others null, empty, short or equal."""
    rng = random.Random(2)
    docs = [(i, " ".join(rng.choice("ab") for _ in range(rng.randrange(30)))) for i in range(20)]
    docs += [(30, None), (31, ""), (32, "a b"), (33, "A  b, a b a"), (34, "a b a b a"), (None, "a b a b a")]
    grams = {}
    for i, text in docs:
        w = re.findall("[ab]", (text or "").lower())
        grams[i] = {tuple(w[k:k + 4]) for k in range(len(w) - 3)}
    del grams[None]
    want = [(a, b, len(x & y), 100.0 * len(x & y) / len(x)) for a, x in grams.items() for b, y in grams.items() if a < b and x & y]
    got = TX.cross_copies(spark.createDataFrame(docs, "id long, t string"), "id", "t", n=4)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_passages_match_brute_force(spark):
    """Runs of few different words, so that passages repeat, touch and overlap."""
    rng = random.Random(1)
    text = lambda n: " ".join(rng.choice(["A", "b,", "(c)"]) for _ in range(rng.randrange(n)))
    docs = [(i, text(40)) for i in range(12)] + [(20, "a " * 30), (21, ""), (22, None)]
    sources = [(f"s{i}", text(30)) for i in range(5)] + [("s9", "a a a a a a a"), ("s10", None)]
    want = []
    for i, a in docs:
        a = re.findall("[abc]", (a or "").lower())
        for k, b in sources:
            b = re.findall("[abc]", (b or "").lower())
            for x in range(len(a)):
                for y in range(len(b)):
                    if x and y and a[x - 1] == b[y - 1]:
                        continue
                    n = 0
                    while x + n < len(a) and y + n < len(b) and a[x + n] == b[y + n]:
                        n += 1
                    if n >= 5:
                        want.append((i, k, x + 1, y + 1, n, " ".join(a[x:x + n])))
    got = TX.copied_passages(spark.createDataFrame(docs, "id long, t string"), ["id"], "t",
                             spark.createDataFrame(sources, "source string, d string"), "source", "d", n=5)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_chunks_rejoin(spark, sf01):
    ch = TP.chunk_texts(spark, sf01).groupBy("essay_id", "revision").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("chunk_no", "chunk"))), lambda s: s["chunk"]),
                     "").alias("t"))
    e = TP.essays(spark, sf01).where(F.length("essay") > 0)
    bad = e.join(ch, ["essay_id", "revision"], "left").where(~F.col("t").eqNullSafe(F.col("essay")))
    assert bad.count() == 0


def test_diff_runs_rebuild_both_texts(spark, sf01):
    d = TP.revision_word_diff(spark, sf01).toPandas()
    e = {(r["essay_id"], r["revision"]): r["essay"] for r in TP.essays(spark, sf01).collect()}
    for (eid, fr, to), g in d.groupby(["essay_id", "from_revision", "to_revision"]):
        g = g.sort_values("run")
        if len(g) == 1 and g.iloc[0]["op"] == "equal":
            continue
        old = " ".join(w for w in g["old_words"] if w)
        new = " ".join(w for w in g["new_words"] if w)
        assert old.split() == e[(eid, fr)].split()
        assert new.split() == e[(eid, to)].split()


def test_embeddings_unit_length(spark, sf001):
    v = [np.array(r["vector"]) for r in TP.embed_sections(spark, sf001).collect()]
    assert v and all(abs(np.linalg.norm(x) - 1) < 1e-9 or np.linalg.norm(x) == 0 for x in v)


def test_retrieval_matches_brute_force(spark, sf001):
    got = {r["essay_id"]: r for r in TP.retrieve_sections(spark, sf001).collect()}
    corpus = [(r["section"], np.array(r["vector"])) for r in TP.embed_sections(spark, sf001).collect()]
    q = TX.lexical_vectors(TP.latest_revisions(TP.essays(spark, sf001)), "essay").collect()
    for r in q[:20]:
        qv = np.array(r["vector"])
        d = sorted((float(np.linalg.norm(qv - c)), i, s) for i, (s, c) in enumerate(corpus))
        assert np.allclose(got[r["essay_id"]]["distances"], [x[0] for x in d[:3]], atol=1e-4)
        assert got[r["essay_id"]]["context"].startswith("- ")


def test_claim_spans_longest_first():
    spans = TX.claim_spans("The Cat sat on the cat mat", ["cat", "the cat", "mat"])
    assert ("the cat", 0, 7) in spans
    assert ("cat", 19, 22) in spans
    assert ("mat", 23, 26) in spans


def test_sample_is_seeded_and_bounded(spark, sf01):
    a = sorted(TP.sample_rows_per_group(spark, sf01).collect())
    b = sorted(TP.sample_rows_per_group(spark, sf01).collect())
    assert a == b
    sizes = duck("SELECT essay_set, least(count(*), 5) AS n FROM essays GROUP BY 1", sf01)
    got = {}
    for r in a:
        got[r["essay_set"]] = got.get(r["essay_set"], 0) + 1
    assert got == dict(zip(sizes.essay_set, sizes.n))


def test_citations_exact_then_whole_word_then_phrase(spark):
    from tessera.operators.text import resolve_citations
    # A made-up code of three sections.
    sections = spark.createDataFrame([
        (1, "I", "General", "12", "Theft", "Whoever takes property, see section 40A."),
        (2, "I", "General", "40A", "Robbery", "Theft with force; what is theft is defined in 12."),
        (3, "II", "Other", "7", "Cheating", "Deceiving a person; section 120 applies."),
    ], "o int, chapter string, chapter_name string, section string, section_name string, description string")
    refs = spark.createDataFrame([("Section 12",), ("sec 40a",), ("s. 120",), ("what is theft",),
                                  ("see 1",), ("sec. 9999",)], "ref string")
    got = {r["ref"]: r for r in resolve_citations(refs, "ref", sections, "o").collect()}
    assert (got["Section 12"]["token"], got["Section 12"]["section"]) == ("12", "12")
    # The token keeps only an upper-case suffix, so "40a" falls back to whole-word search for "40".
    assert got["sec 40a"]["token"] == "40" and not got["sec 40a"]["found"]
    assert got["s. 120"]["section"] == "7"
    assert got["what is theft"]["section"] == "40A" and got["what is theft"]["found"]
    assert not got["see 1"]["found"] and got["see 1"]["section"] is None
    assert not got["sec. 9999"]["found"]


def test_diff_by_anchors(spark):
    """Long texts of few different words, with moved, changed and repeated parts."""
    rng = random.Random(6)
    text = lambda n: [rng.choice("abcdefgh") for _ in range(n)]
    pairs = []
    for k in range(30):
        old = text(rng.choice([0, 3, 40, 900]))
        new = old[:]
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(new) + 1)
            new[at:at + rng.randrange(9)] = text(rng.randrange(9))
        if k % 5 == 0:
            new = new[len(new) // 2:] + new[:len(new) // 2]
        pairs.append((k, 1, 2, " ".join(old), "\n".join(new)))
    pairs += [(90, 1, 2, None, "a b"), (91, 1, 2, "a b", None)]
    runs = TX.word_diff(spark.createDataFrame(pairs, "essay_id long, from_revision int, to_revision int, old string, new string")).toPandas()
    for k, _, _, old, new in pairs:
        mine = runs[runs.essay_id == k].sort_values("run")
        assert " ".join(w for w in mine.old_words if w).split() == (old or "").split()
        assert " ".join(w for w in mine.new_words if w).split() == (new or "").split()
        if old != new and len(mine):
            assert (mine[mine.op == "equal"].old_words == mine[mine.op == "equal"].new_words).all()
            assert (mine.old_start.tolist()[1:], mine.new_start.tolist()[1:]) == (mine.old_end.tolist()[:-1], mine.new_end.tolist()[:-1])
            assert not ((mine.op == "equal") & (mine.op.shift() == "equal")).any()


def test_diff_hands_python_few_texts_at_a_time(spark, sf001):
    plan = TP.revision_word_diff(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "InPandas" not in plan


def test_more_pairs_are_shared_by_more_tasks(spark, sf001, monkeypatch):
    monkeypatch.setattr(TX, "PAIRS_PER_TASK", 500)
    pairs = TP.latest_revisions(TP.essays(spark, sf001)).count() * TP.embed_sections(spark, sf001).count()
    plan = TP.retrieve_sections(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert f", {pairs // 500 + 1}), REPARTITION_BY_NUM" in plan


def test_nearest_with_few_shared_terms(spark):
    vectors = "id long, vector array<double>, name string"
    corpus = spark.createDataFrame([(1, [1.0, 0.0, 0.0], "x"), (2, [0.0, 1.0, 0.0], "y"), (3, [0.0, 0.6, 0.8], None), (4, [0.0, 0.0, 0.0], "z")], vectors)
    queries = spark.createDataFrame([(10, [1.0, 0.0, 0.0], ""), (11, [0.0, 0.0, 0.0], ""), (12, [0.0, 0.8, 0.6], "")], vectors).withColumnRenamed("id", "q")
    got = {r.q: (r.neighbours, [round(d, 6) for d in r.distances]) for r in TX.nearest_by_terms(queries, "q", corpus, "id", "name").collect()}
    root = round(2 ** 0.5, 6)
    assert got == {10: (["1", "4", "2"], [0.0, 1.0, root]), 11: (["4", "1", "2"], [0.0, 1.0, 1.0]), 12: (["3", "2", "4"], [round(0.08 ** 0.5, 6), round(0.4 ** 0.5, 6), 1.0])}
    assert all(r.neighbours == [] for r in TX.nearest_by_terms(queries, "q", corpus.limit(0), "id", "name").collect())
