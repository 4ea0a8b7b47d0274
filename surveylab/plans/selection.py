"""Feature ranking, splitting and scaling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylab import schemas
from surveylab.models.scalers import MinMaxColumns, StandardColumns
from surveylab.operators import encode, ranking, splits
from surveylab.plans import inputs
from surveylab.plans.sqltext import CLEAN_REMOTE_CTE, CLEAN_WELLBEING_CTE, sql_str
from surveylab.session import cut_lineage

SEED = 42
CHI2_FEATURES = schemas.WELLBEING_NUMERIC
REMOTE_SCORED = ["Age", "Hours_Per_Week", "Burnout_Score", "Work_Life_Balance_Rating", "Stress_Level", "status_code",
                 "exercise_code", "internet_code", "Has_Access_To_Therapist"]
SCALED_REMOTE = ["Age", "Hours_Per_Week", "Burnout_Score", "Work_Life_Balance_Rating"]
RETURN_LABEL = "Willing_To_Return_Onsite"


def chi2_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean answers with a label and all seven integer answers, min-max scaled over these rows."""
    rows = ranking.complete_rows(inputs.wellbeing(spark, data_dir), CHI2_FEATURES, "Stress_Level")
    return ranking.minmax_over(rows, CHI2_FEATURES)


def chi2_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square score of each integer answer against the stress label, on scaled values."""
    return ranking.chi2_scores(chi2_rows(spark, data_dir), CHI2_FEATURES, "Stress_Level")


def remote_scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remote-worker records with the nine scored features, all present (therapist as 0/1)."""
    df = encode.remote_codes(inputs.remote(spark, data_dir))
    df = df.withColumn("Has_Access_To_Therapist", F.col("Has_Access_To_Therapist").cast("long"))
    return ranking.complete_rows(df, REMOTE_SCORED, RETURN_LABEL)


def anova_f_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """ANOVA F of each engineered remote-worker feature against returning onsite."""
    return ranking.anova_f_scores(remote_scored_rows(spark, data_dir), REMOTE_SCORED, RETURN_LABEL)


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned mutual information of each engineered feature with returning onsite."""
    return ranking.mutual_information(remote_scored_rows(spark, data_dir), REMOTE_SCORED, RETURN_LABEL, 10)


def select_k_best(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k best chi-square answers per row, scaled, in original column order."""
    rows = chi2_rows(spark, data_dir)
    chosen = ranking.choose_k(ranking.chi2_scores(rows, CHI2_FEATURES, "Stress_Level"), CHI2_FEATURES, "chi2", k)
    values = F.map_from_arrays(F.array(*[F.lit(c) for c in chosen]), F.array(*[F.col(c) for c in chosen]))
    return rows.select("response_id", "Stress_Level", values.alias("features"))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 80/20 train/test assignment of clean well-being answers."""
    return splits.random_split(inputs.wellbeing(spark, data_dir), "response_id", 0.2, SEED).select(
        "response_id", "split")


def remote_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean remote-worker records with a 75/25 split stratified by returning onsite."""
    return splits.stratified_split(inputs.remote(spark, data_dir), "record_id", RETURN_LABEL, 0.25, SEED)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test assignment keeping the return-onsite class proportions, 25% test."""
    return remote_split(spark, data_dir).select("record_id", RETURN_LABEL, "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven stratified cross-validation folds of the training records."""
    train = remote_split(spark, data_dir).where(F.col("split") == "train")
    return splits.stratified_folds(train, "record_id", RETURN_LABEL, 7, SEED).select("record_id", RETURN_LABEL, "fold")


def split_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return-onsite label shares within the train and test splits."""
    return splits.split_distribution(remote_split(spark, data_dir), RETURN_LABEL)


def _scaled(spark: SparkSession, data_dir: str, estimator) -> DataFrame:
    df = remote_split(spark, data_dir)
    model = estimator(inputCols=SCALED_REMOTE).fit(df.where(F.col("split") == "train"))
    return model.transform(df).select("record_id", "split", *SCALED_REMOTE)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric answers min-max scaled with bounds fitted on the training split."""
    return _scaled(spark, data_dir, MinMaxColumns)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric answers standardised by the training split's mean and population std."""
    return _scaled(spark, data_dir, StandardColumns)


STATUS_FEATURES = ["exercise", "internet", "burnout", "balance", "hours", "age", "therapist", "work_mode_remote"]


def status_rows(remote_rows: DataFrame) -> DataFrame:
    """Three-class status task rows: label and eight unscaled features, complete rows only."""
    coded = encode.remote_codes(remote_rows)
    df = coded.select(
        "record_id", F.col("status_code").alias("label"),
        F.col("exercise_code").cast("double").alias("exercise"), F.col("internet_code").cast("double").alias("internet"),
        F.col("Burnout_Score").cast("double").alias("burnout"),
        F.col("Work_Life_Balance_Rating").cast("double").alias("balance"),
        F.col("Hours_Per_Week").cast("double").alias("hours"), F.col("Age").cast("double").alias("age"),
        F.col("Has_Access_To_Therapist").cast("double").alias("therapist"),
        F.when(F.col("Work_Mode").isNotNull(), (F.col("Work_Mode") == "Remote").cast("double")).alias("work_mode_remote"))
    return df.dropna(subset=["label"] + STATUS_FEATURES)


def status_task(spark: SparkSession, data_dir: str, scaled: bool = True) -> DataFrame:
    """Status rows with a 75/25 split stratified by status, standard-scaled on train rows."""
    # Splitting reads its rows several times, and so does whoever fits on them.
    rows = cut_lineage(splits.stratified_split(cut_lineage(status_rows(inputs.remote(spark, data_dir))), "record_id", "label", 0.25, SEED))
    if not scaled:
        return rows
    model = StandardColumns(inputCols=STATUS_FEATURES).fit(rows.where(F.col("split") == "train"))
    return model.transform(rows)


def mental_health_status_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engineered, split and train-standardised features of the three-class status task."""
    return status_task(spark, data_dir).select("record_id", "split", "label", *STATUS_FEATURES)


# ---------------------------------------------------------------- reference SQL

def hash_sql(key: str, purpose: str, seed: int = SEED) -> str:
    return f"CAST('0x' || substr(md5('{seed}:{purpose}:' || CAST({key} AS VARCHAR)), 1, 15) AS BIGINT)"


def _minmax_sql(c: str, base: str) -> str:
    lo, hi = f"min({c}::DOUBLE) OVER ()", f"max({c}::DOUBLE) OVER ()"
    return f"(CASE WHEN {hi} > {lo} THEN ({c} - {lo}) / ({hi} - {lo}) ELSE ({c} - {lo}) / 1.0 END)"


_CHI2_ROWS = (f"{CLEAN_WELLBEING_CTE}, cr AS (SELECT * FROM clean WHERE Stress_Level IS NOT NULL AND "
              + " AND ".join(f"{c} IS NOT NULL" for c in CHI2_FEATURES) + "), sc AS (SELECT response_id, Stress_Level, "
              + ", ".join(f"{_minmax_sql(c, 'cr')} AS {c}" for c in CHI2_FEATURES) + " FROM cr)")

CHI2_SCORES_SQL = (
    f"WITH {_CHI2_ROWS}, pc AS (SELECT Stress_Level, count(*) AS n_c, "
    + ", ".join(f"sum({c}) AS o_{i}" for i, c in enumerate(CHI2_FEATURES)) + " FROM sc GROUP BY 1) "
    + " UNION ALL ".join(
        f"SELECT * FROM (SELECT {sql_str(c)} AS feature, CASE WHEN max(t) <> 0 THEN sum(pow(o_{i} - e, 2) / e) END AS chi2 "
        f"FROM (SELECT o_{i}, n_c / (sum(n_c) OVER ()) * (sum(o_{i}) OVER ()) AS e, sum(o_{i}) OVER () AS t FROM pc))"
        for i, c in enumerate(CHI2_FEATURES)))

_REMOTE_SCORED = (
    f"{CLEAN_REMOTE_CTE}, rs AS (SELECT *, "
    + "CAST(CASE Mental_Health_Status WHEN 'Poor' THEN 0 WHEN 'Moderate' THEN 1 WHEN 'Good' THEN 2 END AS DOUBLE) AS status_code, "
    + "CAST(CASE Exercise_Frequency WHEN 'Never' THEN 0 WHEN 'Rarely' THEN 1 WHEN '2-3x/Week' THEN 2 WHEN 'Daily' THEN 3 END AS DOUBLE) AS exercise_code, "
    + "CAST(CASE Internet_Issues_Frequency WHEN 'Never' THEN 0 WHEN 'Sometimes' THEN 1 WHEN 'Often' THEN 2 END AS DOUBLE) AS internet_code, "
    + "CAST(Has_Access_To_Therapist AS DOUBLE) AS therapist FROM clean_remote), "
    + "fr AS (SELECT * FROM rs WHERE " + " AND ".join(
        f"{'therapist' if c == 'Has_Access_To_Therapist' else c} IS NOT NULL" for c in REMOTE_SCORED) + ")")


def _col(c: str) -> str:
    return "therapist" if c == "Has_Access_To_Therapist" else c


ANOVA_F_SCORES_SQL = f"WITH {_REMOTE_SCORED} " + " UNION ALL ".join(
    f"SELECT * FROM (WITH g AS (SELECT Willing_To_Return_Onsite, count(*) AS n_g, avg({_col(c)}::DOUBLE) AS m_g, "
    f"var_pop({_col(c)}::DOUBLE) AS v_g FROM fr GROUP BY 1), a AS (SELECT sum(n_g * m_g) / sum(n_g) AS m, sum(n_g) AS n, "
    f"count(*) AS k FROM g) SELECT {sql_str(c)} AS feature, CASE WHEN k >= 2 AND n > k AND sum(n_g * v_g) <> 0 THEN "
    f"(sum(n_g * pow(m_g - m, 2)) / (k - 1)) / (sum(n_g * v_g) / (n - k)) END AS f FROM g, a GROUP BY k, n)"
    for c in REMOTE_SCORED)

MUTUAL_INFORMATION_SQL = f"WITH {_REMOTE_SCORED} " + " UNION ALL ".join(
    f"SELECT * FROM (WITH s AS (SELECT count(DISTINCT {_col(c)}) AS d, min({_col(c)}::DOUBLE) AS lo, "
    f"max({_col(c)}::DOUBLE) AS hi FROM fr), v AS (SELECT Willing_To_Return_Onsite AS y, {_col(c)}::DOUBLE AS x, "
    "(hi - lo) / 10.0 AS w, lo, d FROM fr, s), b0 AS (SELECT y, x, w, lo, d, floor((x - lo) / w) AS b FROM v), "
    "b1 AS (SELECT y, x, w, lo, d, CASE WHEN x < lo + b * w THEN b - 1 ELSE b END AS b FROM b0), "
    "b2 AS (SELECT y, CASE WHEN d <= 10 THEN x ELSE least(greatest(CASE WHEN x >= lo + (b + 1) * w THEN b + 1 ELSE b END, 0), 9) END AS b FROM b1), "
    "j AS (SELECT b, y, count(*) AS c FROM b2 GROUP BY 1, 2), "
    "p AS (SELECT c, sum(c) OVER () AS n, sum(c) OVER (PARTITION BY b) AS cb, sum(c) OVER (PARTITION BY y) AS cy FROM j) "
    f"SELECT {sql_str(c)} AS feature, greatest(sum((c / n) * ln((c * n) / (cb * cy))), 0.0) AS mi FROM p)"
    for c in REMOTE_SCORED)

RANDOM_SPLIT_SQL = (
    f"WITH {CLEAN_WELLBEING_CTE}, r AS (SELECT response_id, row_number() OVER (ORDER BY {hash_sql('response_id', 'split')}, "
    "response_id) AS rk, count(*) OVER () AS n FROM clean) "
    "SELECT response_id, CASE WHEN rk <= ceil(0.2::DOUBLE * n) THEN 'test' ELSE 'train' END AS split FROM r")


def stratified_split_sql(base_cte: str, table: str, key: str, label: str, test_size: float) -> str:
    """Largest-remainder stratified split in SQL, with the same hash order as the Spark job."""
    return (
        f"{base_cte}, cc AS (SELECT {label} AS lab, count(*) AS n_c FROM {table} GROUP BY 1), "
        f"tot AS (SELECT sum(n_c) AS n, CAST(ceil({test_size}::DOUBLE * sum(n_c)) AS BIGINT) AS nt FROM cc), "
        "fl AS (SELECT lab, n_c, (nt * n_c) // n AS q0, (nt * n_c) % n AS rem, nt FROM cc, tot), "
        "ex AS (SELECT *, row_number() OVER (ORDER BY rem DESC, n_c DESC, lab) AS rr, "
        "nt - sum(q0) OVER () AS extra FROM fl), qt AS (SELECT lab, q0 + CASE WHEN rr <= extra THEN 1 ELSE 0 END AS q FROM ex), "
        f"rk AS (SELECT t.*, row_number() OVER (PARTITION BY {label} ORDER BY {hash_sql(key, 'split')}, {key}) AS r "
        f"FROM {table} t), sp AS (SELECT rk.*, CASE WHEN r <= q THEN 'test' ELSE 'train' END AS split "
        f"FROM rk JOIN qt ON qt.lab IS NOT DISTINCT FROM rk.{label})")


_REMOTE_SPLIT = stratified_split_sql(CLEAN_REMOTE_CTE, "clean_remote", "record_id", RETURN_LABEL, 0.25)

STRATIFIED_SPLIT_SQL = f"WITH {_REMOTE_SPLIT} SELECT record_id, {RETURN_LABEL}, split FROM sp"

STRATIFIED_FOLDS_SQL = (
    f"WITH {_REMOTE_SPLIT} SELECT record_id, {RETURN_LABEL}, CAST((row_number() OVER (PARTITION BY {RETURN_LABEL} "
    f"ORDER BY {hash_sql('record_id', 'folds')}, record_id) - 1) % 7 AS INTEGER) AS fold FROM sp WHERE split = 'train'")

SPLIT_DISTRIBUTION_SQL = (
    f"WITH {_REMOTE_SPLIT}, c AS (SELECT split, {RETURN_LABEL}, count(*) AS n FROM sp GROUP BY 1, 2) "
    f"SELECT split, {RETURN_LABEL}, CAST(n AS BIGINT) AS n, n / (sum(n) OVER (PARTITION BY split))::DOUBLE AS share FROM c")


def _train_scaled(c: str, kind: str) -> str:
    if kind == "minmax":
        lo = f"min({c}::DOUBLE) FILTER (WHERE split = 'train') OVER ()"
        hi = f"max({c}::DOUBLE) FILTER (WHERE split = 'train') OVER ()"
        return f"(CASE WHEN {hi} > {lo} THEN ({c} - {lo}) / ({hi} - {lo}) ELSE ({c} - {lo}) / 1.0 END)"
    mean = f"avg({c}::DOUBLE) FILTER (WHERE split = 'train') OVER ()"
    sd = f"stddev_pop({c}::DOUBLE) FILTER (WHERE split = 'train') OVER ()"
    return f"(CASE WHEN {sd} > 0 THEN ({c} - {mean}) / {sd} ELSE ({c} - {mean}) / 1.0 END)"


MINMAX_SCALE_SQL = (f"WITH {_REMOTE_SPLIT} SELECT record_id, split, "
                    + ", ".join(f"{_train_scaled(c, 'minmax')} AS {c}" for c in SCALED_REMOTE) + " FROM sp")
STANDARD_SCALE_SQL = (f"WITH {_REMOTE_SPLIT} SELECT record_id, split, "
                      + ", ".join(f"{_train_scaled(c, 'standard')} AS {c}" for c in SCALED_REMOTE) + " FROM sp")

_STATUS_ROWS = (
    f"{CLEAN_REMOTE_CTE}, st0 AS (SELECT record_id, "
    "CAST(CASE Mental_Health_Status WHEN 'Poor' THEN 0 WHEN 'Moderate' THEN 1 WHEN 'Good' THEN 2 END AS BIGINT) AS label, "
    "CAST(CASE Exercise_Frequency WHEN 'Never' THEN 0 WHEN 'Rarely' THEN 1 WHEN '2-3x/Week' THEN 2 WHEN 'Daily' THEN 3 END AS DOUBLE) AS exercise, "
    "CAST(CASE Internet_Issues_Frequency WHEN 'Never' THEN 0 WHEN 'Sometimes' THEN 1 WHEN 'Often' THEN 2 END AS DOUBLE) AS internet, "
    "Burnout_Score::DOUBLE AS burnout, Work_Life_Balance_Rating::DOUBLE AS balance, Hours_Per_Week::DOUBLE AS hours, "
    "Age::DOUBLE AS age, CAST(Has_Access_To_Therapist AS DOUBLE) AS therapist, "
    "CASE WHEN Work_Mode IS NOT NULL THEN CAST(Work_Mode = 'Remote' AS DOUBLE) END AS work_mode_remote FROM clean_remote), "
    "st1 AS (SELECT * FROM st0 WHERE label IS NOT NULL AND " + " AND ".join(f"{c} IS NOT NULL" for c in STATUS_FEATURES) + ")")

MENTAL_HEALTH_STATUS_FEATURES_SQL = (
    "WITH " + stratified_split_sql(_STATUS_ROWS, "st1", "record_id", "label", 0.25)
    + " SELECT record_id, split, label, " + ", ".join(f"{_train_scaled(c, 'standard')} AS {c}" for c in STATUS_FEATURES)
    + " FROM sp")
