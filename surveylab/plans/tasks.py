"""The modelling tasks: rows, labels, splits and feature lists shared by the model jobs."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylab.models.fitted import ArrayClassifier
from surveylab.models.forest import EXTRA_TREES, fit_forest
from surveylab.operators import encode, ranking, splits
from surveylab.plans import inputs, selection
from surveylab.session import cut_lineage

SEED = 42
RETURN_RAW = ["Age", "Hours_Per_Week", "Burnout_Score", "Work_Life_Balance_Rating", "Stress_Level"]
RETURN_CODES = ["status_code", "exercise_code", "internet_code"]
RETURN_PRODUCTS = ["status_burnout", "exercise_status", "balance_status"]
RETURN_BINS = ["burnout_bin", "balance_bin", "stress_bin"]
NOMINAL = ["Gender", "Country", "Job_Role", "Work_Mode"]
MAX_SELECTED = 20


@dataclass
class Task:
    """Rows with ``record_id``/``response_id``, ``label``, ``split`` and double feature columns."""

    rows: DataFrame
    features: list[str]
    key: str
    n_classes: int

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test")


def status_task(spark: SparkSession, data_dir: str, scaled: bool = True) -> Task:
    """Three-class Mental_Health_Status task (Poor 0, Moderate 1, Good 2), 75/25 stratified."""
    return Task(selection.status_task(spark, data_dir, scaled=scaled), list(selection.STATUS_FEATURES), "record_id", 3)


RETURN_ANSWERS = RETURN_RAW + ["Mental_Health_Status", "Exercise_Frequency", "Internet_Issues_Frequency",
                                "Has_Access_To_Therapist"] + NOMINAL


def engineered(rows: DataFrame, dummies: dict[str, list[tuple[str, str]]]) -> DataFrame:
    """Add the codes, products, bins and dummy columns of the return-onsite task to remote-worker answers."""
    df = encode.remote_bins(encode.remote_interactions(encode.remote_codes(rows)), include_lowest=True)
    return encode.one_hot_wide(df, dummies).withColumn("therapist", F.col("Has_Access_To_Therapist").cast("double"))


def return_engineered(remote_rows: DataFrame) -> tuple[DataFrame, list[str], dict[str, list[tuple[str, str]]]]:
    """Engineered return-onsite features (doubles) and label 0/1 of rows with every used answer, feature names, and dummy levels.

    Rows are filtered on the raw answers before deriving features, so the
    filter never spans the derived expressions.
    """
    df = remote_rows.dropna(subset=RETURN_ANSWERS)
    dummies = encode.fit_dummies(df, NOMINAL)
    dummy_names = [name for pairs in dummies.values() for _, name in pairs]
    features = RETURN_RAW + RETURN_CODES + RETURN_PRODUCTS + RETURN_BINS + dummy_names + ["therapist"]
    out = engineered(df, dummies).select("record_id", F.col("Willing_To_Return_Onsite").cast("long").alias("label"),
                                         *[F.col(c).cast("double").alias(c) for c in features])
    return out.dropna(subset=RETURN_BINS), features, dummies


def ranking_trees(train: DataFrame, features: list[str], key: str = "record_id") -> ArrayClassifier:
    """100 extremely randomized trees whose importances rank the features."""
    return fit_forest(train, features, key, replace(EXTRA_TREES, trees=100, seed=SEED), 2)


def feature_ranking(train: DataFrame, features: list[str], label: str = "label") -> DataFrame:
    """Mutual information, ANOVA F and extra-trees importance, combined into one ranking."""
    mi = ranking.mutual_information(train, features, label, 10)
    f = ranking.anova_f_scores(train, features, label)
    model = ranking_trees(train, features)
    tree = train.sparkSession.createDataFrame(list(zip(features, [float(v) for v in model.featureImportances])),
                                              "feature string, importance double")
    return ranking.combined_ranking(mi, f, tree, features)


def return_task(spark: SparkSession, data_dir: str) -> Task:
    return ranked_return_task(spark, data_dir)[0]


def ranked_return_task(spark: SparkSession, data_dir: str) -> tuple[Task, DataFrame, dict[str, list[tuple[str, str]]]]:
    """Binary return-onsite task: engineered features, 75/25 stratified split, top features by ranking.

    The ranking is fitted on training rows only. Returns the task, the ranking
    table and the dummy levels.
    """
    answers = inputs.remote(spark, data_dir).select("record_id", "Willing_To_Return_Onsite", *RETURN_ANSWERS)
    rows, features, dummies = return_engineered(cut_lineage(answers))
    rows = cut_lineage(splits.stratified_split(cut_lineage(rows), "record_id", "label", 0.25, SEED))
    ranked = feature_ranking(rows.where(F.col("split") == "train"), features).cache()
    chosen = [r["feature"] for r in ranked.where(F.col("rank") <= MAX_SELECTED).orderBy("rank").collect()]
    return Task(rows.select("record_id", "label", "split", *chosen), chosen, "record_id", 2), ranked, dummies
