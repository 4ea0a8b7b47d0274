"""Classifier jobs: fit on a task's training rows, predict its test rows.

Every job returns one row per test record with the actual class, the
predicted class and the class probabilities in label order (or margins for
margin classifiers).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylab.models import estimators as est
from surveylab.models.adaboost import Stumps
from surveylab.models.boosting import PLAIN, PRESETS
from surveylab.models.calibration import calibrated
from surveylab.models.descent import LINEAR_SVM, NETWORK, RBF_SVM, Descent, Kernel
from surveylab.models.fitted import ArrayClassifier
from surveylab.models.forest import EXTRA_TREES, FOREST_PRESETS
from surveylab.models.neighbours import nearest_rows, votes_of
from surveylab.models.predict import argmax_lowest, assemble, prediction_table
from surveylab.models.scalers import StandardColumns
from surveylab.models.together import Settings, TrainingRows, fit_all, with_folds
from surveylab.operators import splits
from surveylab.plans import selection, tasks
from surveylab.plans.survey import write_table
from surveylab.session import cut_lineage, run_folder

CALIBRATION_FOLDS = 5


def fit_predict(task: tasks.Task, estimator, train: DataFrame | None = None, test: DataFrame | None = None):
    """Fit ``estimator`` on assembled training rows; return (model, scored test rows)."""
    train = task.train if train is None else train
    test = task.test if test is None else test
    model = estimator.fit(assemble(train, task.features))
    return model, model.transform(assemble(test, task.features))


def standardised(task: tasks.Task) -> tasks.Task:
    """The task with features scaled by the mean and standard deviation of its training rows."""
    scaler = StandardColumns(inputCols=task.features).fit(task.train)
    return tasks.Task(scaler.transform(task.rows), task.features, task.key, task.n_classes)


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1, multinomial) on the status task."""
    task = tasks.status_task(spark, data_dir)
    _, scored = fit_predict(task, est.logistic(1.0, 3000))
    return prediction_table(scored, task.key)


def gaussian_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes on the status task."""
    task = tasks.status_task(spark, data_dir)
    _, scored = fit_predict(task, est.gaussian_nb())
    return prediction_table(scored, task.key)


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Gini tree of depth at most 6 with leaves of at least 4 rows on the status task."""
    task = tasks.status_task(spark, data_dir)
    _, scored = fit_predict(task, est.decision_tree(6, 4))
    return prediction_table(scored, task.key)


def fitted_on(task: tasks.Task, settings: list[Settings]) -> list[ArrayClassifier]:
    return fit_all(TrainingRows(task.train, task.features, task.key, task.n_classes), settings)


def test_predictions(task: tasks.Task, model: ArrayClassifier) -> DataFrame:
    scored = model.transform(task.test)
    return scored.select(task.key, F.col("label").cast("long").alias("actual"), "prediction", "probability")


def preset_predictions(task: tasks.Task, presets: dict[str, Settings]) -> DataFrame:
    """Predictions under every preset, named by the column ``preset``."""
    tables = [test_predictions(task, model).withColumn("preset", F.lit(name)) for name, model in zip(presets, fitted_on(task, list(presets.values())))]
    return reduce(DataFrame.unionByName, tables)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest under both presets on the status task; the preset is a column."""
    return preset_predictions(tasks.status_task(spark, data_dir), FOREST_PRESETS)


def extra_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """200 extremely randomized trees of depth 8 with leaves of 4 on the status task."""
    task = tasks.status_task(spark, data_dir)
    return test_predictions(task, fitted_on(task, [EXTRA_TREES])[0])


def mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed-forward network (hidden 100 and 50) on train-min-max-scaled status features."""
    task = tasks.status_task(spark, data_dir, scaled=False)
    return test_predictions(task, fitted_on(task, [NETWORK])[0])


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-loss gradient boosting, 200 trees of depth 4, on the return-onsite task."""
    task = tasks.return_task(spark, data_dir)
    return test_predictions(task, fitted_on(task, [PLAIN])[0])


def regularized_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-order boosting on the return-onsite task, grown by level (xgb) and by leaf (lgbm)."""
    return preset_predictions(tasks.return_task(spark, data_dir), PRESETS)


def adaboost(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 boosted stumps on the status task."""
    task = tasks.status_task(spark, data_dir)
    return test_predictions(task, fitted_on(task, [Stumps()])[0])


def knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest training records vote on each test record of the status task, evenly and by inverse distance."""
    task = tasks.status_task(spark, data_dir)
    found, tables = cut_lineage(nearest_rows(task.train, task.test, task.features, task.key)), []
    for weights in ("uniform", "distance"):
        votes = votes_of(found, task.key, task.n_classes, by_distance=weights == "distance")
        tables.append(task.test.select(task.key, F.col("label").alias("actual")).join(votes, task.key).select(
            task.key, F.lit(weights).alias("weights"), "actual", "prediction", "probability"))
    return tables[0].unionByName(tables[1])


def margins(task: tasks.Task, model: ArrayClassifier) -> DataFrame:
    """Test rows with the margins of a support vector machine: of class 1, or one per class."""
    scored = model.with_scores(task.test, "descent.outputs", "margin")
    best = (F.col("margin")[0] > 0).cast("long") if task.n_classes == 2 else argmax_lowest(F.col("margin"))
    return scored.select(task.key, F.col("label").cast("long").alias("actual"), best.alias("prediction"), "margin")


def linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hinge-loss linear SVM (C = 1) on standardised return-onsite features; margin of class 1."""
    task = tasks.return_task(spark, data_dir)
    return margins(task, fitted_on(task, [LINEAR_SVM])[0])


def kernel_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """SVM with an RBF (C = 2) and a cubic kernel (C = 1) on standardised return-onsite features."""
    task = tasks.return_task(spark, data_dir)
    models = fitted_on(task, [RBF_SVM, Descent(loss="hinge", kernel=Kernel("poly"))])
    rbf, poly = (margins(task, m).select("record_id", F.lit(kind).alias("kernel"), "actual", "prediction", "margin") for kind, m in zip(("rbf", "poly"), models))
    return rbf.unionByName(poly)


def calibrate_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities of the linear SVM, from a curve fitted on margins of held-out folds."""
    task = tasks.return_task(spark, data_dir)
    folded = splits.stratified_folds(task.train, task.key, "label", CALIBRATION_FOLDS, tasks.SEED)
    data = TrainingRows(folded, task.features, task.key, task.n_classes, "fold")
    model, *by_fold = fit_all(data, with_folds(LINEAR_SVM, CALIBRATION_FOLDS))
    return test_predictions(task, calibrated(data.packed, model, by_fold))


def tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importances from 100 extremely randomized trees predicting returning onsite."""
    model = tasks.ranking_trees(scored_rows(spark, data_dir), selection.REMOTE_SCORED)
    return spark.createDataFrame(list(zip(selection.REMOTE_SCORED, model.featureImportances)), "feature string, importance double")


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.remote_scored_rows(spark, data_dir).withColumn("label", F.col(selection.RETURN_LABEL).cast("long"))


def combined_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature ranking from mutual information, ANOVA F and tree importance; written out."""
    ranked = tasks.feature_ranking(scored_rows(spark, data_dir), selection.REMOTE_SCORED)
    return write_table(ranked, f"{run_folder(spark, 'combined_ranking')}/ranking")


def rank_absolute(spark: SparkSession, features: list[str], values, k: int) -> DataFrame:
    """(rank, feature, abs_coefficient) of the ``k`` largest absolute values, ties to the earlier feature."""
    ordered = sorted(enumerate(abs(float(v)) for v in values), key=lambda p: (-p[1], p[0]))[:k]
    rows = [(i + 1, features[j], v) for i, (j, v) in enumerate(ordered)]
    return spark.createDataFrame(rows, "rank int, feature string, abs_coefficient double")


def coefficient_importance(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Largest absolute coefficients of the return-onsite logistic regression on standardised features."""
    task = standardised(tasks.return_task(spark, data_dir))
    model = est.logistic(1.0, 1000).fit(assemble(task.train, task.features))
    return rank_absolute(spark, task.features, model.coefficientMatrix.toArray()[0], k)
