"""Data-quality jobs: loading, profiling, scoring and cleaning tables.

Each job takes a SparkSession and the folder holding the tables. The
``*_SQL`` constants state the same result in DuckDB SQL over the tables
registered under their own names; the tests compare the two.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalars import SENTINELS, null_if_sentinel, parse_money, trim_ws
from tessera.operators import cleaning as C
from tessera.operators import fuzzy
from tessera.operators import profile as P
from tessera.operators import quality as Q
from tessera.operators import rule_cleaning
from tessera.plans.prices import clean_price_feed
from tessera.session import fresh_dir
from tessera.sources.tables import FILE_COL, ROW_COL, read_in_file_order, read_table

PRICE_COLUMNS = ["date", "state", "district", "market", "commodity", "variety", "min_price", "max_price",
                 "modal_price"]
READING_MEASURES = ["voltage_v", "current_a", "power_w", "brightness_pct"]
CORRELATION_COLUMNS = ["latitude", "longitude", "voltage_v", "current_a", "power_w", "brightness_pct"]


def _sentinel_sql(col: str) -> str:
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    toks = ", ".join("'" + s + "'" for s in SENTINELS)
    return f"CASE WHEN {t} = '' OR lower({t}) IN ({toks}) THEN NULL ELSE {t} END"


def _prices_trimmed(spark: SparkSession, folder: str, keep_order: bool = False) -> DataFrame:
    raw = read_in_file_order(spark, folder, "commodity_prices")
    cols = [null_if_sentinel(c).alias(c) for c in PRICE_COLUMNS]
    if keep_order:
        cols += [F.col(FILE_COL), F.col(ROW_COL)]
    return raw.select(*cols)


def normalize_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    """The price feed with text trimmed, sentinels as nulls and all-number columns as doubles."""
    return P.normalize_sentinels(read_table(spark, folder, "commodity_prices"))


NORMALIZE_SENTINELS_SQL = "SELECT " + ", ".join(f"{_sentinel_sql(c)} AS {c}" for c in PRICE_COLUMNS) + \
    " FROM commodity_prices"


def infer_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Logical type of every price-feed column after sentinel normalization."""
    df = _prices_trimmed(spark, folder, keep_order=True)
    return P.infer_column_types(df, order_by=[FILE_COL, ROW_COL], columns=PRICE_COLUMNS)


def completeness_score(spark: SparkSession, folder: str) -> DataFrame:
    """Null cells per column and overall, with severity, for the price feed."""
    return P.completeness(_prices_trimmed(spark, folder))


COMPLETENESS_SCORE_SQL = (
    "WITH n AS (SELECT " + ", ".join(f"{_sentinel_sql(c)} AS {c}" for c in PRICE_COLUMNS) + " FROM commodity_prices),"
    " r AS (SELECT count(*) AS rows FROM n), u AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_cells, "
                         f"(SELECT rows FROM r) AS cells FROM n" for c in PRICE_COLUMNS)
    + "), a AS (SELECT * FROM u UNION ALL SELECT '__all__', sum(null_cells), sum(cells) FROM u)"
    " SELECT column_name, null_cells::BIGINT AS null_cells,"
    " CASE WHEN cells = 0 THEN 0.0 ELSE 100.0 * null_cells / cells END AS null_pct,"
    " CASE WHEN cells = 0 THEN 100.0 ELSE 100.0 - 100.0 * null_cells / cells END AS score,"
    " CASE WHEN cells > 0 AND 100.0 * null_cells / cells > 40 THEN 'High'"
    " WHEN cells > 0 AND 100.0 * null_cells / cells > 5 THEN 'Medium' ELSE 'Low' END AS severity FROM a"
)


def duplicate_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of bank lines repeating an earlier line, ignoring identifier columns."""
    return P.uniqueness(read_table(spark, folder, "bank_entries"))


def iqr_outlier_flags(spark: SparkSession, folder: str) -> DataFrame:
    """IQR outlier flags for each telemetry measure."""
    df = read_table(spark, folder, "light_readings")
    return P.iqr_outliers(df, READING_MEASURES, keep=["node_id", "timestamp"])


IQR_OUTLIER_FLAGS_SQL = (
    "WITH s AS (SELECT " + ", ".join(
        f"quantile_cont({c}, 0.25) AS {c}_1, quantile_cont({c}, 0.75) AS {c}_3" for c in READING_MEASURES)
    + " FROM light_readings) SELECT node_id, timestamp, " + ", ".join(
        f"coalesce({c} < {c}_1 - 1.5 * ({c}_3 - {c}_1) OR {c} > {c}_3 + 1.5 * ({c}_3 - {c}_1), false) AS {c}_out"
        for c in READING_MEASURES) + " FROM light_readings, s"
)


def zscore_outlier_flags(spark: SparkSession, folder: str) -> DataFrame:
    """z-score outlier flags (threshold 3) for land-surface temperatures."""
    df = read_table(spark, folder, "surface_temps")
    return P.zscore_outliers(df, "lst_kelvin", keep=["location", "date"], threshold=3.0)


ZSCORE_OUTLIER_FLAGS_SQL = """
WITH s AS (SELECT avg(lst_kelvin) AS m, stddev_samp(lst_kelvin) AS sd FROM surface_temps),
z AS (SELECT location, date, lst_kelvin,
  CASE WHEN sd IS NULL OR sd = 0 OR isnan(sd) THEN NULL ELSE (lst_kelvin - m) / sd END AS z FROM surface_temps, s)
SELECT location, date, lst_kelvin, z, coalesce(abs(z) > 3, false) AS is_outlier FROM z
"""


def correlation_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Moderate and strong Pearson correlations between telemetry columns."""
    return P.correlation_pairs(read_table(spark, folder, "light_readings"), CORRELATION_COLUMNS)


CORRELATION_PAIRS_SQL = "WITH p AS (" + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) * "
    f"regr_syy({b}, {a}) > 0 THEN round(regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})), 3) "
    f"END AS r FROM light_readings"
    for i, a in enumerate(CORRELATION_COLUMNS) for b in CORRELATION_COLUMNS[i + 1:]
) + ") SELECT col_a, col_b, r, CASE WHEN abs(r) > 0.7 THEN 'Strong' ELSE 'Moderate' END AS strength " \
    "FROM p WHERE r IS NOT NULL AND abs(r) > 0.5"


def _categorical(df: DataFrame, columns) -> list[str]:
    types = P.types_map(P.infer_column_types(df, columns=columns))
    return [c for c in columns if types[c] == "Categorical"]


def category_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants and their canonical spelling for the categorical price-feed columns."""
    df = _prices_trimmed(spark, folder, keep_order=True).cache()
    cats = _categorical(df, PRICE_COLUMNS)
    return fuzzy.category_variants(df, cats, order=F.struct(FILE_COL, ROW_COL))


def fuzzy_category_merge(spark: SparkSession, folder: str) -> DataFrame:
    """How each trimmed label of the categorical price-feed columns folds into its merged spelling."""
    df = _prices_trimmed(spark, folder, keep_order=True).cache()
    cats = _categorical(df, PRICE_COLUMNS)
    return fuzzy.merge_table(df, cats, order=F.struct(FILE_COL, ROW_COL))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per-column profile of the land-surface temperature table."""
    return P.column_profile(read_table(spark, folder, "surface_temps"))


#: A report is inconsistent when its usual price lies outside its own range.
PRICE_ORDER = "min_price > max_price OR modal_price < min_price OR modal_price > max_price"


def _price_profile(spark: SparkSession, folder: str) -> tuple[DataFrame, Q.Profile]:
    """The price feed as text, and its profile with prices read as numbers."""
    norm = P.normalize_sentinels(read_table(spark, folder, "commodity_prices").select(*PRICE_COLUMNS))
    parsed = norm.withColumns({c: parse_money(F.col(c).cast("string")) for c in ("min_price", "max_price", "modal_price")})
    return norm, Q.profile_table(parsed, integrity_rules={"price_order": F.expr(PRICE_ORDER)})


def quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Six dimension scores and their weighted harmonic mean for the price feed."""
    _, prof = _price_profile(spark, folder)
    return Q.scorecard_frame(spark, prof)


def quality_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Quality issues of the price feed, most severe first."""
    _, prof = _price_profile(spark, folder)
    return Q.issues_frame(spark, prof)


def recommend_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Proposed cleaning actions for the price feed."""
    norm, prof = _price_profile(spark, folder)
    text = [c for c in norm.columns if dict(norm.dtypes)[c] == "string"]
    counts = norm.agg(*[F.approx_count_distinct(F.col(c)).alias(c) for c in norm.columns]).first().asDict()
    distinct = {s["column_name"]: counts[s["column_name"]] for s in prof.column_stats}
    recs = Q.recommend(prof, Q.text_numeric_share(norm, text), distinct)
    return spark.createDataFrame(recs, "column_name string, action string, priority string, reason string")


def drop_constant_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns of the clear-sky temperatures hold at most one value; the table is written without them."""
    df = read_table(spark, folder, "surface_temps").where("cloud_mask = 'Clear'")
    counts = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in df.columns]).first().asDict()
    df.drop(*[c for c, n in counts.items() if n <= 1]).write.parquet(fresh_dir(spark, "without_constants"))
    return spark.createDataFrame([(c, n, n <= 1) for c, n in counts.items()], "column_name string, n_distinct long, dropped boolean")


DROP_CONSTANT_COLUMNS_SQL = "WITH t AS (SELECT * FROM surface_temps WHERE cloud_mask = 'Clear'), n AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct FROM t"
    for c in ("location", "category", "latitude", "longitude", "date", "lst_kelvin", "cloud_mask")) + ") SELECT *, n_distinct <= 1 AS dropped FROM n"


def clamp_negative_values(spark: SparkSession, folder: str) -> DataFrame:
    """Lot quantities with impossible negative amounts set to zero."""
    lots = read_table(spark, folder, "produce_lots").select("lot_id", "quantity_kg", F.col("quantity_kg").alias("quantity_kg_clamped"))
    return C.clamp_negative_values(lots, "quantity_kg_clamped").withColumn("affected", F.coalesce(F.col("quantity_kg") < 0, F.lit(False)))


CLAMP_NEGATIVE_VALUES_SQL = """
SELECT lot_id, quantity_kg, CASE WHEN quantity_kg < 0 THEN 0 ELSE quantity_kg END AS quantity_kg_clamped,
  coalesce(quantity_kg < 0, false) AS affected FROM produce_lots
"""


def value_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """30-bin histogram of land-surface temperature."""
    return P.histogram(read_table(spark, folder, "surface_temps"), "lst_kelvin", 30)


VALUE_HISTOGRAM_SQL = """
WITH s AS (SELECT min(lst_kelvin) AS lo, max(lst_kelvin) AS hi FROM surface_temps),
b AS (SELECT LEAST(CAST(floor((lst_kelvin - lo) / ((hi - lo) / 30)) AS INTEGER) + 1, 30) AS bin
      FROM surface_temps, s WHERE lst_kelvin IS NOT NULL),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31))
SELECT g.bin, lo + (g.bin - 1) * ((hi - lo) / 30) AS lower, lo + g.bin * ((hi - lo) / 30) AS upper,
  coalesce(c.n, 0)::BIGINT AS count
FROM g CROSS JOIN s LEFT JOIN c ON g.bin = c.bin
"""


def null_matrix_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Missingness of key fields for the first 500 applications by id."""
    df = read_table(spark, folder, "mutation_requests")
    return P.null_matrix(df, "app_id", ["applicant_name", "aadhaar", "mobile", "land_area", "buyer_name"], 500)


NULL_MATRIX_PREVIEW_SQL = """
SELECT app_id, (applicant_name IS NULL)::INTEGER AS applicant_name, (aadhaar IS NULL)::INTEGER AS aadhaar,
  (mobile IS NULL)::INTEGER AS mobile, (land_area IS NULL)::INTEGER AS land_area,
  (buyer_name IS NULL)::INTEGER AS buyer_name
FROM mutation_requests ORDER BY app_id LIMIT 500
"""


def value_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count and percent per screening decision, zero-filled over the expected decisions."""
    df = read_table(spark, folder, "trial_decisions").select(trim_ws("decision").alias("decision"))
    return P.value_distribution(df, "decision", domain=["Match", "No Match", "Uncertain"])


VALUE_DISTRIBUTION_SQL = r"""
WITH t AS (SELECT regexp_replace(decision, '^\s+|\s+$', '', 'g') AS value FROM trial_decisions),
c AS (SELECT value, count(*) AS count FROM t GROUP BY value),
d AS (SELECT unnest(['Match', 'No Match', 'Uncertain']) AS value),
a AS (SELECT * FROM c UNION ALL SELECT value, 0 FROM d WHERE value NOT IN (SELECT value FROM c WHERE value IS NOT NULL))
SELECT value, count::BIGINT AS count, 100.0 * count / (SELECT count(*) FROM trial_decisions) AS pct FROM a
"""


def median_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly salary with nulls filled by the median."""
    df = read_table(spark, folder, "household_profiles").select(
        "user_id", F.col("income.monthly_salary").alias("monthly_salary"))
    filled = C.median_fill(df, "monthly_salary")
    return df.select("user_id", "monthly_salary", filled.alias("monthly_salary_filled"),
                     (F.col("monthly_salary").isNull() & filled.isNotNull()).alias("affected"))


MEDIAN_IMPUTE_SQL = """
WITH d AS (SELECT user_id, income.monthly_salary AS monthly_salary FROM household_profiles),
m AS (SELECT quantile_cont(monthly_salary, 0.5) AS med FROM d)
SELECT user_id, monthly_salary, coalesce(monthly_salary, med) AS monthly_salary_filled,
  (monthly_salary IS NULL AND med IS NOT NULL) AS affected FROM d, m
"""


def grouped_median_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Land-surface temperature gaps filled by the land-use category median, else the global one."""
    df = read_table(spark, folder, "surface_temps").select("location", "date", "category", "lst_kelvin")
    return C.grouped_median_fill(df, "lst_kelvin", ["category"], "lst_kelvin_filled")


GROUPED_MEDIAN_IMPUTE_SQL = """
WITH g AS (SELECT category, quantile_cont(lst_kelvin, 0.5) AS gm FROM surface_temps WHERE category IS NOT NULL GROUP BY category),
m AS (SELECT quantile_cont(lst_kelvin, 0.5) AS med FROM surface_temps)
SELECT s.location, s.date, s.category, s.lst_kelvin, coalesce(s.lst_kelvin, g.gm, m.med) AS lst_kelvin_filled
FROM surface_temps s LEFT JOIN g ON s.category = g.category CROSS JOIN m
"""


def mode_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Screening decisions with nulls filled by the most frequent decision."""
    df = read_table(spark, folder, "trial_decisions").select("patient_id", "criterion_id", "decision")
    m = C.mode_value(df, "decision")
    filled = F.coalesce(F.col("decision"), F.lit(m)) if m is not None else F.col("decision")
    return df.select("patient_id", "criterion_id", "decision", filled.alias("decision_filled"))


MODE_IMPUTE_SQL = """
WITH c AS (SELECT decision, count(*) AS n FROM trial_decisions WHERE decision IS NOT NULL GROUP BY decision),
m AS (SELECT decision AS mode FROM c ORDER BY n DESC, decision LIMIT 1)
SELECT patient_id, criterion_id, decision, coalesce(decision, (SELECT mode FROM m)) AS decision_filled
FROM trial_decisions
"""


def drop_sparse_columns(spark: SparkSession, folder: str, columns=("survey_no",), threshold: float = 0.05
                        ) -> DataFrame:
    """Which application columns to drop: named ones and those over 5% null."""
    df = read_table(spark, folder, "mutation_requests")
    recs = C.columns_to_drop(df, list(columns), threshold)
    return spark.createDataFrame(recs, "column_name string, null_fraction double, dropped boolean")


def _null_fraction_sql(cols, table: str, named) -> str:
    parts = [f"SELECT '{c}' AS column_name, (count(*) - count({c})) / count(*) AS null_fraction FROM {table}"
             for c in cols]
    names = ", ".join("'" + n + "'" for n in named)
    return ("WITH u AS (" + " UNION ALL ".join(parts) + ") SELECT column_name, null_fraction, "
            f"(column_name IN ({names}) OR null_fraction > 0.05) AS dropped FROM u")


DROP_SPARSE_COLUMNS_SQL = _null_fraction_sql(
    ["app_id", "applicant_name", "aadhaar", "mobile", "survey_no", "district", "taluk", "village", "land_area",
     "mutation_type", "seller_name", "buyer_name", "uploaded_docs", "submitted_at"], "mutation_requests",
    ["survey_no"])

DEDUPE_SUBSET = ["account_id", "value_date", "details", "withdrawal_amt", "deposit_amt"]


def dedupe_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Bank lines without repeats on the narration subset, keeping the smallest txn_id."""
    df = read_table(spark, folder, "bank_entries")
    return C.remove_duplicates(df, DEDUPE_SUBSET, keep="first", order_by="txn_id")


DEDUPE_ROWS_SQL = """
SELECT DISTINCT txn_id, account_id, value_date, details, withdrawal_amt, deposit_amt, balance_amt FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id, value_date, details, withdrawal_amt, deposit_amt
                               ORDER BY txn_id, balance_amt) AS r FROM bank_entries
) WHERE r = 1
"""

LABEL_MAPPING = {"tomato": "Tomato", "TOMATO": "Tomato", "onion": "Onion", "ONION": "Onion"}


def map_category_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Commodity labels replaced through a fixed mapping on trimmed values."""
    df = read_table(spark, folder, "commodity_prices")
    return df.select("date", "market", "commodity",
                     C.map_labels(F.col("commodity"), LABEL_MAPPING).alias("commodity_new"))


MAP_CATEGORY_LABELS_SQL = r"""
WITH t AS (SELECT date, market, commodity, regexp_replace(commodity, '^\s+|\s+$', '', 'g') AS tr FROM commodity_prices)
SELECT date, market, commodity,
  CASE tr WHEN 'tomato' THEN 'Tomato' WHEN 'TOMATO' THEN 'Tomato' WHEN 'onion' THEN 'Onion'
          WHEN 'ONION' THEN 'Onion' ELSE tr END AS commodity_new FROM t
"""


def clamp_iqr(spark: SparkSession, folder: str) -> DataFrame:
    """Lot quantities clipped to their 1.5 x IQR fences."""
    df = read_table(spark, folder, "produce_lots").select("lot_id", "quantity_kg")
    return df.select("lot_id", "quantity_kg", C.iqr_clamp(df, "quantity_kg", 1.5).alias("quantity_kg_clamped"))


CLAMP_IQR_SQL = """
WITH s AS (SELECT quantile_cont(quantity_kg, 0.25) AS q1, quantile_cont(quantity_kg, 0.75) AS q3 FROM produce_lots)
SELECT lot_id, quantity_kg,
  CASE WHEN quantity_kg < q1 - 1.5 * (q3 - q1) THEN q1 - 1.5 * (q3 - q1)
       WHEN quantity_kg > q3 + 1.5 * (q3 - q1) THEN q3 + 1.5 * (q3 - q1) ELSE quantity_kg END AS quantity_kg_clamped
FROM produce_lots, s
"""


def coerce_numeric_text(spark: SparkSession, folder: str) -> DataFrame:
    """Withdrawal and deposit text as numbers, flagging text that became null."""
    df = read_table(spark, folder, "bank_entries")
    w, d = parse_money("withdrawal_amt"), parse_money("deposit_amt")
    return df.select("txn_id", w.alias("withdrawal"), d.alias("deposit"),
                     (F.col("withdrawal_amt").isNotNull() & w.isNull()).alias("withdrawal_new_null"),
                     (F.col("deposit_amt").isNotNull() & d.isNull()).alias("deposit_new_null"))


def _money_sql(c: str) -> str:
    x = f"regexp_replace({c}, '[$,\\s]', '', 'g')"
    return f"CASE WHEN regexp_full_match({x}, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)') THEN {x}::DOUBLE END"


COERCE_NUMERIC_TEXT_SQL = (
    f"SELECT txn_id, {_money_sql('withdrawal_amt')} AS withdrawal, {_money_sql('deposit_amt')} AS deposit, "
    f"(withdrawal_amt IS NOT NULL AND ({_money_sql('withdrawal_amt')}) IS NULL) AS withdrawal_new_null, "
    f"(deposit_amt IS NOT NULL AND ({_money_sql('deposit_amt')}) IS NULL) AS deposit_new_null FROM bank_entries"
)


def replace_invalid_values(spark: SparkSession, folder: str) -> DataFrame:
    """Ages outside 18-100 and unknown city tiers replaced with null."""
    df = read_table(spark, folder, "household_profiles")
    return df.select(
        "user_id", "age",
        C.valid_values(F.col("age"), min_val=18, max_val=100).cast("int").alias("age_valid"),
        "city_tier",
        C.valid_values(F.col("city_tier"), allowed_values=["tier1", "tier2", "tier3"]).cast("string").alias(
            "city_tier_valid"),
    )


REPLACE_INVALID_VALUES_SQL = """
SELECT user_id, age, CASE WHEN age BETWEEN 18 AND 100 THEN age END AS age_valid, city_tier,
  CASE WHEN city_tier IN ('tier1', 'tier2', 'tier3') THEN city_tier END AS city_tier_valid
FROM household_profiles
"""

PRICE_RECIPE = [
    {"action": "coerce_numeric", "args": {"column": "modal_price"}},
    {"action": "coerce_numeric", "args": {"column": "min_price"}},
    {"action": "remove_duplicates", "args": {"subset": ["date", "commodity", "market"], "keep": "first"}},
    {"action": "normalize_categories", "args": {"column": "commodity"}},
    {"action": "median_imputation", "args": {"column": "modal_price"}},
    {"action": "clamp_iqr_outliers", "args": {"column": "modal_price", "multiplier": 1.5}},
    {"action": "fill_placeholders", "args": {"column": "variety", "placeholder": "Unknown"}},
    {"action": "median_imputation", "args": {"column": "no_such_column"}},
    {"action": "drop_columns", "args": {"columns": [], "threshold": 0.5}},
]


def apply_cleaning_recipe(spark: SparkSession, folder: str, steps=None) -> DataFrame:
    """Replay a cleaning recipe on the normalized price feed and return its log.

    The default recipe coerces prices, removes repeated reports, folds
    commodity spellings, fills and clamps the modal price, fills variety and
    includes one step naming a missing column to show that a failed step is
    logged and leaves the table unchanged.
    """
    df = P.normalize_sentinels(read_table(spark, folder, "commodity_prices"))
    from tessera.session import fresh_dir, cut_lineage

    _, log = C.apply_recipe(df, steps or PRICE_RECIPE, checkpoint=cut_lineage)
    return C.recipe_log_frame(spark, log)


def explore_statement_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Find the date, description, amount and account columns of the bank statement and describe them."""
    from tessera.operators.explore import explore_by_role

    return explore_by_role(read_table(spark, folder, "bank_entries"))


def recipe_json(steps) -> str:
    """A recipe as portable JSON text."""
    return json.dumps(list(steps), sort_keys=True)


def price_quality_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Validity, accuracy and integrity of the raw price feed, on the parsed prices."""
    return Q.price_dimensions(read_table(spark, folder, "commodity_prices"), "min_price", "modal_price", "max_price")


_PRICES = ["min_price", "max_price", "modal_price"]
PRICE_QUALITY_DIMENSIONS_SQL = (
    "WITH t AS (SELECT " + ", ".join(f"{_sentinel_sql(c)} AS {c}" for c in _PRICES) + " FROM commodity_prices), "
    "s AS (SELECT *, " + ", ".join(f"regexp_replace({c}, '[,\\s]', '', 'g') AS t_{c}" for c in _PRICES) + " FROM t), "
    "n AS (SELECT *, " + ", ".join(f"CASE WHEN regexp_full_match(t_{c}, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)') THEN t_{c}::DOUBLE END AS v_{c}" for c in _PRICES) + " FROM s), "
    "d AS (" + " UNION ALL ".join(
        f"SELECT 'validity' AS dimension, '{c}' AS column_name, count({c}) AS checked, "
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND (v_{c} IS NULL OR v_{c} < 0)) AS failing FROM n UNION ALL "
        f"SELECT 'accuracy', '{c}', count(v_{c}), count(*) FILTER (WHERE (v_{c} < q1 - 1.5 * (q3 - q1) OR v_{c} > q3 + 1.5 * (q3 - q1)) AND abs(v_{c} - m) > 3 * sd) "
        f"FROM n, (SELECT quantile_cont(v_{c}, 0.25) AS q1, quantile_cont(v_{c}, 0.75) AS q3, avg(v_{c}) AS m, stddev_samp(v_{c}) AS sd FROM n)" for c in _PRICES) + "), "
    "a AS (SELECT * FROM d UNION ALL SELECT dimension, '__all__', sum(checked), sum(failing) FROM d GROUP BY dimension UNION ALL "
    "SELECT 'integrity', '__all__', count(*), count(*) FILTER (WHERE v_min_price IS NOT NULL AND v_max_price IS NOT NULL "
    "AND (v_min_price > v_modal_price OR v_modal_price > v_max_price)) FROM n) SELECT dimension, column_name, checked::BIGINT AS checked, failing::BIGINT AS failing, "
    "CASE WHEN checked = 0 THEN 100.0 ELSE 100.0 * (1 - failing / checked) END AS score FROM a"
)


def auto_clean_steps(spark: SparkSession, folder: str) -> DataFrame:
    """The steps that clean the raw temperature table by rules, in order."""
    _, steps = rule_cleaning.clean_by_rules(read_table(spark, folder, "surface_temps"))
    return rule_cleaning.step_rows(spark, steps)


def column_type_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What cleaning made of each column of the price feed: its logical type, nulls and distinct values, before and after."""
    before = _prices_trimmed(spark, folder, keep_order=True)
    after = clean_price_feed(spark, folder)
    shared = [c for c in PRICE_COLUMNS if c in after.columns]
    return P.type_changes(before, after, shared, order_by=[FILE_COL, ROW_COL])
