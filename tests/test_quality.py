import pytest
from pyspark.sql import functions as F

from tessera.plans import quality as Q
from tests.oracle import assert_same, duck

CASES = [
    (Q.normalize_sentinels, Q.NORMALIZE_SENTINELS_SQL),
    (Q.completeness_score, Q.COMPLETENESS_SCORE_SQL),
    (Q.iqr_outlier_flags, Q.IQR_OUTLIER_FLAGS_SQL),
    (Q.zscore_outlier_flags, Q.ZSCORE_OUTLIER_FLAGS_SQL),
    (Q.correlation_pairs, Q.CORRELATION_PAIRS_SQL),
    (Q.value_histogram, Q.VALUE_HISTOGRAM_SQL),
    (Q.null_matrix_preview, Q.NULL_MATRIX_PREVIEW_SQL),
    (Q.value_distribution, Q.VALUE_DISTRIBUTION_SQL),
    (Q.price_quality_dimensions, Q.PRICE_QUALITY_DIMENSIONS_SQL),
    (Q.median_impute, Q.MEDIAN_IMPUTE_SQL),
    (Q.grouped_median_impute, Q.GROUPED_MEDIAN_IMPUTE_SQL),
    (Q.mode_impute, Q.MODE_IMPUTE_SQL),
    (Q.drop_sparse_columns, Q.DROP_SPARSE_COLUMNS_SQL),
    (Q.dedupe_rows, Q.DEDUPE_ROWS_SQL),
    (Q.map_category_labels, Q.MAP_CATEGORY_LABELS_SQL),
    (Q.clamp_iqr, Q.CLAMP_IQR_SQL),
    (Q.coerce_numeric_text, Q.COERCE_NUMERIC_TEXT_SQL),
    (Q.replace_invalid_values, Q.REPLACE_INVALID_VALUES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sql, sf01)


def test_infer_types(spark, sf01):
    got = {r["column_name"]: r["logical_type"] for r in Q.infer_column_types(spark, sf01).collect()}
    assert got["commodity"] == "Categorical"
    assert got["state"] == "Categorical"
    assert set(got) == set(Q.PRICE_COLUMNS)


def test_duplicate_rate(spark, sf01):
    r = Q.duplicate_rate(spark, sf01).first()
    want = duck("SELECT count(*) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_entries)) AS d "
                "FROM bank_entries", sf01).iloc[0]
    assert r["rows"] == want["n"]
    assert r["distinct_rows"] == want["d"]
    assert r["id_columns"] == []


def test_drop_sparse_rejects_bad_threshold(spark, sf001):
    with pytest.raises(ValueError):
        Q.drop_sparse_columns(spark, sf001, threshold=1.5)


def test_scorecard_and_issues(spark, sf001):
    sc = {r["dimension"]: r["score"] for r in Q.quality_scorecard(spark, sf001).collect()}
    assert set(sc) == {"completeness", "uniqueness", "validity", "consistency", "accuracy", "integrity",
                       "overall"}
    assert all(0 <= v <= 100 for v in sc.values())
    assert min(sc[d] for d in sc if d != "overall") <= sc["overall"] <= 100
    issues = Q.quality_issues(spark, sf001).collect()
    assert any(i["dimension"] == "completeness" for i in issues)


def test_category_variants_finds_case_variants(spark, sf01):
    v = {(r["column_name"], r["variant"]): r["canonical"] for r in Q.category_variants(spark, sf01).collect()}
    assert v[("commodity", "TOMATO")] == "Tomato"
    assert v[("state", "valora")] == "Valora"


def test_recipe_logs_failed_step(spark, sf001):
    log = Q.apply_cleaning_recipe(spark, sf001).orderBy("step").collect()
    assert len(log) == len(Q.PRICE_RECIPE)
    bad = [r for r in log if r["action"] == "median_imputation" and "no_such_column" in r["args_json"]][0]
    assert not bad["success"] and bad["rows_before"] == bad["rows_after"]
    assert all(r["success"] for r in log if r is not bad)


def test_type_changes(spark, sf001):
    got = {r.column_name: r for r in Q.column_type_changes(spark, sf001).collect()}
    assert "variety" not in got and (got["date"].type_after, got["modal_price"].type_after) == ("DateTime", "Numeric")
    counts = duck("SELECT count(DISTINCT trim(state)) AS states, count(*) AS n FROM commodity_prices", sf001).iloc[0]
    assert got["state"].distinct_before <= counts.states and all(r.null_reduction == r.nulls_before - r.nulls_after for r in got.values())
