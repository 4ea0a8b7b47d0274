"""Cleaning and encoding jobs that prepare survey answers for modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylab import schemas
from surveylab.operators import clean, encode, table
from surveylab.operators.encode import LevelIndexer
from surveylab.plans import inputs
from surveylab.plans.sqltext import BURNOUT_CTE, CLEAN_REMOTE_CTE, CLEAN_WELLBEING_CTE, sql_str

IMPUTED = ["Mental_Health_Condition", "Physical_Activity"]
NOMINAL_REMOTE = ["Gender", "Country", "Job_Role", "Work_Mode"]
REMOTE_IDENTIFIERS = ["Employee_ID", "Name", "org_id", "submitted_at", "received_at"]
STRESS_FEATURES = ["Burnout_Score", "Emotional_Exhaustion", "Depersonalization", "Reduced_Personal_Accomplishment",
                   "Hours_Worked_Per_Week", "Social_Isolation_Rating", "Work_Life_Balance_Rating",
                   "Number_of_Virtual_Meetings", "Years_of_Experience", "Age"]
# The model feature list scoring requests are brought to; Sleep_Hours is not in the request.
REQUEST_FEATURES = ["Age", "Hours_Per_Week", "Burnout_Score", "Work_Life_Balance_Rating", "Stress_Level",
                    "Sleep_Hours"]


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing condition and activity answers filled with each column's commonest answer."""
    df = clean.impute_mode(inputs.wellbeing(spark, data_dir), IMPUTED)
    return df.select("response_id", *IMPUTED)


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export rows with whole-row repeats removed (every column compared, nulls equal)."""
    df = clean.drop_duplicates(inputs.raw(spark, data_dir, "wellbeing_responses"))
    return df.select("response_id", "Employee_ID", "org_id", "submitted_at", "received_at", "Stress_Level", "comment")


def cap_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years of experience clipped to the 1.5-IQR fences, as double; no row removed."""
    df = clean.cap_outliers_iqr(inputs.wellbeing(spark, data_dir), "Years_of_Experience", 1.5)
    return df.select("response_id", "Years_of_Experience")


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frozen, sorted level list with a code per level for every text answer."""
    return clean.category_levels(inputs.wellbeing(spark, data_dir), schemas.WELLBEING_TEXT)


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text answers of the survey, key kept, ids and free text excluded."""
    return table.select_by_type(inputs.wellbeing(spark, data_dir), "categorical",
                                exclude=["Employee_ID", "comment"], keep=["response_id"])


def drop_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remote-worker records without identifier and bookkeeping columns."""
    return table.drop_columns(inputs.remote(spark, data_dir), REMOTE_IDENTIFIERS)


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten records of highest burnout score, ties by record id."""
    df = table.top_k(inputs.remote(spark, data_dir), "Burnout_Score", 10, True, "record_id")
    return df.select("rank", "record_id", "Employee_ID", "Burnout_Score")


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of status, exercise and internet-issue frequency."""
    return encode.remote_codes(inputs.remote(spark, data_dir)).select(
        "record_id", "status_code", "exercise_code", "internet_code")


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dummy values of the nominal answers in long form, first sorted level dropped."""
    df = inputs.remote(spark, data_dir)
    return encode.one_hot_long(df, "record_id", encode.fit_dummies(df, NOMINAL_REMOTE))


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stress label coded alphabetically, with the decoded name."""
    df = inputs.wellbeing(spark, data_dir)
    model = LevelIndexer(inputCol="Stress_Level", outputCol="label").fit(df)
    return model.transform(df).select("response_id", "Stress_Level", "label",
                                      model.decode(F.col("label")).alias("decoded"))


# Chi-square workflow coding of the stress label: Low 0, Medium 1, anything else 2.
DUMMY_LABEL_CODES = {"Low": 0, "Medium": 1}


def label_from_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stress label coded Low 0, Medium 1, anything else (High or null) 2."""
    df = inputs.wellbeing(spark, data_dir)
    return df.select("response_id", encode.label_from_dummies(F.col("Stress_Level"), DUMMY_LABEL_CODES, 2).alias("label"))


def interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engineered products of remote-worker answers."""
    df = encode.remote_interactions(encode.remote_codes(inputs.remote(spark, data_dir)))
    return df.select("record_id", "status_burnout", "exercise_status", "balance_status", "stress_burnout")


def bin_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right-closed fixed bins of burnout score, balance and stress."""
    return encode.remote_bins(inputs.remote(spark, data_dir)).select("record_id", "burnout_bin", "balance_bin", "stress_bin")


def cast_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boolean answers and bin numbers as integers."""
    df = encode.remote_bins(inputs.remote(spark, data_dir))
    df = encode.boolean_codes(df, {"Has_Access_To_Therapist": "therapist", "Willing_To_Return_Onsite": "return_onsite"})
    return df.select("record_id", "therapist", "return_onsite", *[F.col(c).cast("long").alias(c) for c in
                                                                  ("burnout_bin", "balance_bin", "stress_bin")])


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests brought to a fixed feature list (absent features 0)."""
    req = inputs.raw(spark, data_dir, "scoring_requests").dropDuplicates(["request_id"])
    return encode.align_features(req.select("request_id", "features"), "features", REQUEST_FEATURES)


def stress_features(burnout_rows: DataFrame, labeler=None) -> DataFrame:
    """The ten-feature stress table: doubles, coded label, complete rows only."""
    if labeler is None:
        labeler = LevelIndexer(inputCol="Stress_Level", outputCol="label").fit(burnout_rows)
    coded = labeler.transform(burnout_rows)
    out = coded.select("response_id", *[F.col(c).cast("double").alias(c) for c in STRESS_FEATURES], "label")
    return out.dropna(subset=STRESS_FEATURES + ["label"])


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten burnout and answer features with the alphabetical label code, complete rows only."""
    return stress_features(inputs.burnout(spark, data_dir))


# ---------------------------------------------------------------- reference SQL

def _mode_sql(c: str) -> str:
    return (f"(SELECT v FROM (SELECT {c} AS v, count(*) AS n FROM clean WHERE {c} IS NOT NULL GROUP BY 1) "
            "ORDER BY n DESC, v LIMIT 1)")


IMPUTE_MODE_SQL = (f"WITH {CLEAN_WELLBEING_CTE} SELECT response_id, "
                   + ", ".join(f"coalesce({c}, {_mode_sql(c)}) AS {c}" for c in IMPUTED) + " FROM clean")

DROP_DUPLICATES_SQL = ("SELECT response_id, Employee_ID, org_id, submitted_at, received_at, Stress_Level, comment "
                       "FROM (SELECT DISTINCT * FROM wellbeing_responses)")

CAP_OUTLIERS_IQR_SQL = (
    f"WITH {CLEAN_WELLBEING_CTE}, q AS (SELECT quantile_cont(Years_of_Experience::DOUBLE, 0.25) AS q1, "
    "quantile_cont(Years_of_Experience::DOUBLE, 0.75) AS q3 FROM clean), "
    "f AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q) "
    "SELECT response_id, CASE WHEN Years_of_Experience < lo THEN lo WHEN Years_of_Experience > hi THEN hi "
    "ELSE Years_of_Experience::DOUBLE END AS Years_of_Experience FROM clean, f")

CATEGORY_LEVELS_SQL = (
    f"WITH {CLEAN_WELLBEING_CTE}, v AS ("
    + " UNION ".join(f"SELECT DISTINCT {sql_str(c)} AS column, {c} AS level FROM clean WHERE {c} IS NOT NULL"
                     for c in schemas.WELLBEING_TEXT)
    + ') SELECT "column", level, CAST(row_number() OVER (PARTITION BY "column" ORDER BY level) - 1 AS BIGINT) AS code FROM v')

SELECT_BY_TYPE_SQL = f"WITH {CLEAN_WELLBEING_CTE} SELECT response_id, {', '.join(schemas.WELLBEING_TEXT)} FROM clean"

DROP_IDENTIFIERS_SQL = (f"WITH {CLEAN_REMOTE_CTE} SELECT "
                        + ", ".join(n for n, _ in schemas.REMOTE_FIELDS if n not in REMOTE_IDENTIFIERS)
                        + " FROM clean_remote")

TOP_K_SQL = (f"WITH {CLEAN_REMOTE_CTE} SELECT CAST(row_number() OVER (ORDER BY Burnout_Score DESC NULLS LAST, record_id) "
             "AS INTEGER) AS rank, record_id, Employee_ID, Burnout_Score FROM clean_remote "
             "ORDER BY Burnout_Score DESC NULLS LAST, record_id LIMIT 10")


def _case_codes(col: str, codes: dict[str, int]) -> str:
    return f"CAST(CASE {col} " + " ".join(f"WHEN {sql_str(k)} THEN {v}" for k, v in codes.items()) + " END AS BIGINT)"


REMOTE_CODES_SQL_COLUMNS = (
    f"{_case_codes('Mental_Health_Status', schemas.STATUS_CODES)} AS status_code, "
    f"{_case_codes('Exercise_Frequency', schemas.EXERCISE_CODES)} AS exercise_code, "
    f"{_case_codes('Internet_Issues_Frequency', schemas.INTERNET_CODES)} AS internet_code")

ORDINAL_ENCODE_SQL = f"WITH {CLEAN_REMOTE_CTE} SELECT record_id, {REMOTE_CODES_SQL_COLUMNS} FROM clean_remote"

ONE_HOT_SQL = f"WITH {CLEAN_REMOTE_CTE}, " + ", ".join(
    f"lv_{c} AS (SELECT level FROM (SELECT DISTINCT {c} AS level FROM clean_remote WHERE {c} IS NOT NULL) "
    f"ORDER BY level OFFSET 1)" for c in NOMINAL_REMOTE) + " " + " UNION ALL ".join(
    f"SELECT record_id, {sql_str(c)} AS column, level, {sql_str(c + '_')} || level AS name, "
    f"CAST(CASE WHEN {c} = level THEN 1 ELSE 0 END AS INTEGER) AS value FROM clean_remote, lv_{c}"
    for c in NOMINAL_REMOTE)

LABEL_ENCODE_SQL = (
    f"WITH {CLEAN_WELLBEING_CTE}, lv AS (SELECT level, CAST(row_number() OVER (ORDER BY level) - 1 AS BIGINT) AS code "
    "FROM (SELECT DISTINCT Stress_Level AS level FROM clean WHERE Stress_Level IS NOT NULL)) "
    "SELECT response_id, Stress_Level, lv.code AS label, lv.level AS decoded FROM clean LEFT JOIN lv ON lv.level = Stress_Level")

LABEL_FROM_DUMMIES_SQL = (f"WITH {CLEAN_WELLBEING_CTE} SELECT response_id, CAST(CASE Stress_Level WHEN 'Low' THEN 0 "
                          "WHEN 'Medium' THEN 1 ELSE 2 END AS BIGINT) AS label FROM clean")

INTERACTIONS_SQL = (
    f"WITH {CLEAN_REMOTE_CTE}, c AS (SELECT *, {REMOTE_CODES_SQL_COLUMNS} FROM clean_remote) "
    "SELECT record_id, status_code * Burnout_Score AS status_burnout, exercise_code * status_code AS exercise_status, "
    "Work_Life_Balance_Rating * status_code AS balance_status, Stress_Level * Burnout_Score AS stress_burnout FROM c")


def _bin_sql(col: str, edges) -> str:
    whens = " ".join(f"WHEN {col} > {edges[i]} AND {col} <= {edges[i + 1]} THEN {i}" for i in range(len(edges) - 1))
    return f"CAST(CASE {whens} END AS BIGINT)"


BINS_SQL_COLUMNS = (f"{_bin_sql('Burnout_Score', encode.BURNOUT_EDGES)} AS burnout_bin, "
                    f"{_bin_sql('Work_Life_Balance_Rating', encode.BALANCE_EDGES)} AS balance_bin, "
                    f"{_bin_sql('Stress_Level', encode.STRESS_EDGES)} AS stress_bin")

BIN_FIXED_SQL = f"WITH {CLEAN_REMOTE_CTE} SELECT record_id, {BINS_SQL_COLUMNS} FROM clean_remote"

CAST_TO_INT_SQL = (f"WITH {CLEAN_REMOTE_CTE} SELECT record_id, CAST(Has_Access_To_Therapist AS BIGINT) AS therapist, "
                   f"CAST(Willing_To_Return_Onsite AS BIGINT) AS return_onsite, {BINS_SQL_COLUMNS} FROM clean_remote")

ALIGN_FEATURES_SQL = (
    "SELECT request_id, " + ", ".join(
        f"CAST(features.{n} AS DOUBLE) AS {n}" if n != "Sleep_Hours" else "0.0::DOUBLE AS Sleep_Hours"
        for n in REQUEST_FEATURES)
    + " FROM (SELECT DISTINCT ON (request_id) * FROM scoring_requests)")

FEATURE_TABLE_SQL = (
    f"WITH {BURNOUT_CTE}, lv AS (SELECT level, CAST(row_number() OVER (ORDER BY level) - 1 AS BIGINT) AS code "
    "FROM (SELECT DISTINCT Stress_Level AS level FROM scored WHERE Stress_Level IS NOT NULL)) "
    "SELECT response_id, " + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in STRESS_FEATURES)
    + ", lv.code AS label FROM scored JOIN lv ON lv.level = Stress_Level WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in STRESS_FEATURES))
