"""Profiling jobs: the first look at the survey tables before modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylab import schemas
from surveylab.operators import profile
from surveylab.plans import inputs
from surveylab.plans.sqltext import BURNOUT_CTE, CLEAN_REMOTE_CTE, CLEAN_WELLBEING_CTE, sql_str


def stress_survey_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, rows, non-null, null and distinct counts of every clean survey column."""
    return profile.column_profile(inputs.wellbeing(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the raw export that repeat an earlier row in every column."""
    return profile.duplicate_count(inputs.raw(spark, data_dir, "wellbeing_responses"))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of the integer answers."""
    return profile.describe_numeric(inputs.wellbeing(spark, data_dir), schemas.WELLBEING_NUMERIC)


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, distinct values, commonest value and its frequency of the text answers."""
    return profile.describe_categorical(inputs.wellbeing(spark, data_dir), schemas.WELLBEING_TEXT)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of the stress label: n, share and percent per level."""
    return profile.value_counts(inputs.wellbeing(spark, data_dir), "Stress_Level")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest class share of willingness to return onsite."""
    return profile.class_balance(inputs.remote(spark, data_dir), "Willing_To_Return_Onsite")


def quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and median of the burnout score."""
    return profile.quantiles(inputs.burnout(spark, data_dir), "Burnout_Score")


def cross_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workers by mental health status and willingness to return onsite."""
    return profile.cross_counts(inputs.remote(spark, data_dir), "Mental_Health_Status", "Willing_To_Return_Onsite")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of integer answers on pairwise-complete rows."""
    return profile.correlation_matrix(inputs.wellbeing(spark, data_dir), schemas.WELLBEING_NUMERIC)


REMOTE_NUMERIC = ["Age", "Hours_Per_Week", "Burnout_Score", "Work_Life_Balance_Rating", "Stress_Level"]


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric remote-worker answers most correlated with returning onsite, by signed r."""
    df = inputs.remote(spark, data_dir)
    feats = {c: F.col(c) for c in REMOTE_NUMERIC}
    feats["Has_Access_To_Therapist"] = F.col("Has_Access_To_Therapist").cast("int")
    return profile.target_correlation(df, F.col("Willing_To_Return_Onsite").cast("int"), feats, k=10)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins of the burnout score, empty bins included."""
    return profile.histogram(inputs.burnout(spark, data_dir), "Burnout_Score", 30)


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of the burnout score on a 1,000-point grid."""
    return profile.kernel_density(inputs.burnout(spark, data_dir), "Burnout_Score", 1000)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of the burnout score per stress level."""
    return profile.box_stats(inputs.burnout(spark, data_dir), "Burnout_Score", "Stress_Level")


def grouped_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of the burnout score per stress level on 100 grid points."""
    return profile.grouped_density(inputs.burnout(spark, data_dir), "Burnout_Score", "Stress_Level", 100)


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column type, non-null count and row count of the raw well-being export."""
    return profile.table_overview(inputs.raw(spark, data_dir, "wellbeing_responses"))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column of the raw well-being export, missing-value tokens read as null."""
    raw = inputs.raw(spark, data_dir, "wellbeing_responses")
    return profile.null_counts(profile.null_tokens_as_null(raw), only_missing=False)


# ---------------------------------------------------------------- reference SQL

def _union(parts: list[str]) -> str:
    return " UNION ALL ".join(parts)


STRESS_SURVEY_PROFILE_SQL = f"WITH {CLEAN_WELLBEING_CTE} " + _union([
    f"SELECT {sql_str(n)} AS column, {sql_str(t.simpleString())} AS type, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST(count({n}) AS BIGINT) AS non_null, CAST(count(*) - count({n}) AS BIGINT) AS n_null, "
    f"CAST(count(DISTINCT {n}) AS BIGINT) AS n_distinct FROM clean"
    for n, t in schemas.WELLBEING_FIELDS])

_RAW_COLS = ", ".join(n for n, _ in schemas.WELLBEING_FIELDS)
DUPLICATE_COUNT_SQL = (
    f"SELECT CAST(sum(c) AS BIGINT) AS n_rows, CAST(sum(c - 1) AS BIGINT) AS n_duplicates FROM "
    f"(SELECT count(*) AS c FROM wellbeing_responses GROUP BY {_RAW_COLS})")

DESCRIBE_NUMERIC_SQL = f"WITH {CLEAN_WELLBEING_CTE} " + _union([
    f"SELECT {sql_str(c)} AS column, CAST(count({c}) AS BIGINT) AS count, avg({c}::DOUBLE) AS mean, "
    f"stddev_samp({c}::DOUBLE) AS std, min({c})::DOUBLE AS min, quantile_cont({c}::DOUBLE, 0.25) AS q1, "
    f"quantile_cont({c}::DOUBLE, 0.5) AS median, quantile_cont({c}::DOUBLE, 0.75) AS q3, max({c})::DOUBLE AS max "
    f"FROM clean" for c in schemas.WELLBEING_NUMERIC])

DESCRIBE_CATEGORICAL_SQL = f"WITH {CLEAN_WELLBEING_CTE} " + _union([
    f"SELECT * FROM (WITH v AS (SELECT {c} AS value, count(*) AS cnt FROM clean WHERE {c} IS NOT NULL GROUP BY 1) "
    f"SELECT {sql_str(c)} AS column, CAST(coalesce((SELECT sum(cnt) FROM v), 0) AS BIGINT) AS count, "
    f"CAST((SELECT count(*) FROM v) AS BIGINT) AS unique, "
    f"(SELECT value FROM v ORDER BY cnt DESC, value LIMIT 1) AS top, "
    f"CAST((SELECT max(cnt) FROM v) AS BIGINT) AS freq)" for c in schemas.WELLBEING_TEXT])

VALUE_COUNTS_SQL = (
    f"WITH {CLEAN_WELLBEING_CTE}, v AS (SELECT Stress_Level AS value, CAST(count(*) AS BIGINT) AS n FROM clean "
    "WHERE Stress_Level IS NOT NULL GROUP BY 1) "
    "SELECT value, n, n / (SELECT sum(n) FROM v)::DOUBLE AS share, 100.0 * (n / (SELECT sum(n) FROM v)::DOUBLE) AS pct "
    "FROM v")

CLASS_BALANCE_SQL = (
    f"WITH {CLEAN_REMOTE_CTE}, v AS (SELECT Willing_To_Return_Onsite, count(*) AS n FROM clean_remote GROUP BY 1) "
    "SELECT min(n) / sum(n)::DOUBLE AS min_share, max(n) / sum(n)::DOUBLE AS max_share FROM v")

QUANTILES_SQL = f"WITH {BURNOUT_CTE} " + _union([
    f"SELECT {p}::DOUBLE AS prob, quantile_cont(Burnout_Score, {p}) AS value FROM scored" for p in (0.25, 0.5, 0.75)])

CROSS_COUNTS_SQL = (
    f"WITH {CLEAN_REMOTE_CTE} SELECT Mental_Health_Status, Willing_To_Return_Onsite, CAST(count(*) AS BIGINT) AS n "
    "FROM clean_remote GROUP BY 1, 2")


def _r_sql(a: str, b: str) -> str:
    if a == b:
        return f"CASE WHEN regr_sxx({a}::DOUBLE, {a}::DOUBLE) > 0 THEN 1.0::DOUBLE END"
    sxx, syy = f"regr_sxx({b}::DOUBLE, {a}::DOUBLE)", f"regr_syy({b}::DOUBLE, {a}::DOUBLE)"
    return f"CASE WHEN {sxx} > 0 AND {syy} > 0 THEN regr_sxy({b}::DOUBLE, {a}::DOUBLE) / sqrt({sxx} * {syy}) END"


CORRELATION_MATRIX_SQL = f"WITH {CLEAN_WELLBEING_CTE} " + _union([
    f"SELECT {sql_str(a)} AS a, {sql_str(b)} AS b, {_r_sql(a, b)} AS r FROM clean"
    for a in schemas.WELLBEING_NUMERIC for b in schemas.WELLBEING_NUMERIC])

TARGET_CORRELATION_SQL = (
    f"WITH {CLEAN_REMOTE_CTE}, t AS (SELECT *, CAST(Willing_To_Return_Onsite AS INTEGER) AS y, "
    "CAST(Has_Access_To_Therapist AS INTEGER) AS therapist FROM clean_remote), r AS ("
    + _union([f"SELECT {sql_str(name)} AS feature, {_r_sql(col, 'y')} AS r FROM t"
              for name, col in [(c, c) for c in REMOTE_NUMERIC] + [("Has_Access_To_Therapist", "therapist")]])
    + ") SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, feature) AS BIGINT) AS rank, "
    "feature, r FROM r) WHERE rank <= 10")

HISTOGRAM_SQL = (
    f"WITH {BURNOUT_CTE}, v AS (SELECT Burnout_Score AS x FROM scored WHERE Burnout_Score IS NOT NULL), "
    "st0 AS (SELECT min(x) AS lo0, max(x) AS hi0 FROM v), "
    "st AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS m, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS mx "
    "FROM st0 WHERE lo0 IS NOT NULL), w AS (SELECT m, (mx - m) / 30.0 AS w FROM st), "
    "b0 AS (SELECT x, floor((x - m) / w) AS b, m, w FROM v, w), "
    "b1 AS (SELECT x, CASE WHEN x < m + b * w THEN b - 1 ELSE b END AS b, m, w FROM b0), "
    "b2 AS (SELECT CASE WHEN x >= m + (b + 1) * w THEN b + 1 ELSE b END AS b FROM b1), "
    "cnt AS (SELECT least(greatest(b, 0), 29) AS bin, count(*) AS n FROM b2 GROUP BY 1) "
    "SELECT CAST(g.range AS BIGINT) AS bin, m + g.range * w AS lo, m + (g.range + 1) * w AS hi, "
    "CAST(coalesce(n, 0) AS BIGINT) AS n FROM range(30) g CROSS JOIN w LEFT JOIN cnt ON cnt.bin = g.range")

KERNEL_DENSITY_SQL = (
    f"WITH {BURNOUT_CTE}, v AS (SELECT Burnout_Score AS x FROM scored WHERE Burnout_Score IS NOT NULL), "
    "st AS (SELECT count(x) AS n, stddev_samp(x) AS s, min(x) AS m, max(x) AS mx FROM v), "
    "p AS (SELECT n, s * pow(n::DOUBLE, -0.2) AS h, m - (mx - m) / 2.0 AS a, mx + (mx - m) / 2.0 AS b FROM st "
    "WHERE n >= 2 AND s > 0), "
    "g AS (SELECT range AS idx, CASE WHEN range = 999 THEN b ELSE a + range * ((b - a) / 999.0) END AS gx, n, h FROM range(1000), p) "
    "SELECT CAST(idx AS BIGINT) AS idx, gx AS x, sum(exp(-pow((gx - x) / h, 2) / 2.0)) / (n * h * sqrt(2 * pi())) AS density "
    "FROM g, v GROUP BY idx, gx, n, h")

BOX_STATS_SQL = (
    f"WITH {BURNOUT_CTE}, v AS (SELECT Stress_Level, Burnout_Score AS x FROM scored "
    "WHERE Stress_Level IS NOT NULL AND Burnout_Score IS NOT NULL), "
    "q AS (SELECT Stress_Level, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, "
    "quantile_cont(x, 0.75) AS q3 FROM v GROUP BY 1), "
    "f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS flo, q3 + 1.5 * (q3 - q1) AS fhi FROM q) "
    "SELECT f.Stress_Level, CAST(n AS BIGINT) AS n, q1, median, q3, min(x) FILTER (WHERE x >= flo) AS whisker_lo, "
    "max(x) FILTER (WHERE x <= fhi) AS whisker_hi, CAST(count(*) FILTER (WHERE x < flo OR x > fhi) AS BIGINT) AS n_outliers "
    "FROM f JOIN v USING (Stress_Level) GROUP BY f.Stress_Level, n, q1, median, q3")

GROUPED_DENSITY_SQL = (
    f"WITH {BURNOUT_CTE}, v AS (SELECT Stress_Level, Burnout_Score AS x FROM scored "
    "WHERE Stress_Level IS NOT NULL AND Burnout_Score IS NOT NULL), "
    "st AS (SELECT Stress_Level, count(*) AS n, stddev_samp(x) AS s, min(x) AS m, max(x) AS mx FROM v GROUP BY 1), "
    "p AS (SELECT Stress_Level, n, s * pow(n::DOUBLE, -0.2) AS h FROM st WHERE n >= 2 AND s > 0), "
    "p2 AS (SELECT p.*, st.m - 2 * h AS a, st.mx + 2 * h AS b FROM p JOIN st USING (Stress_Level)), "
    "g AS (SELECT Stress_Level, range AS idx, CASE WHEN range = 99 THEN b ELSE a + range * ((b - a) / 99.0) END AS gx, n, h "
    "FROM range(100), p2) "
    "SELECT g.Stress_Level, CAST(idx AS BIGINT) AS idx, gx AS x, "
    "sum(exp(-pow((gx - x) / h, 2) / 2.0)) / (n * h * sqrt(2 * pi())) AS density "
    "FROM g JOIN v USING (Stress_Level) GROUP BY g.Stress_Level, idx, gx, n, h")

TABLE_OVERVIEW_SQL = _union([
    f"SELECT {sql_str(n)} AS column, CAST({i + 1} AS INTEGER) AS position, {sql_str(t.simpleString())} AS type, "
    f"CAST(count({n}) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS n_rows FROM wellbeing_responses"
    for i, (n, t) in enumerate(schemas.WELLBEING_FIELDS)])

_TOKENS = ", ".join(sql_str(t) for t in schemas.MISSING_TOKENS)
NULL_COUNTS_SQL = _union([
    (f"SELECT {sql_str(n)} AS column, CAST(count(*) FILTER (WHERE {n} IS NULL OR {n} IN ({_TOKENS})) AS BIGINT) AS n_null "
     f"FROM wellbeing_responses") if t.simpleString() == "string" else
    (f"SELECT {sql_str(n)} AS column, CAST(count(*) FILTER (WHERE {n} IS NULL) AS BIGINT) AS n_null FROM wellbeing_responses")
    for n, t in schemas.WELLBEING_FIELDS])
