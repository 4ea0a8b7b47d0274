import pytest

from surveylab.operators import metrics
from surveylab.plans import evaluation as E
from tests.oracle import assert_same

CASES = [
    (E.accuracy, E.ACCURACY_SQL), (E.binary_metrics, E.BINARY_METRICS_SQL), (E.macro_metrics, E.MACRO_METRICS_SQL),
    (E.weighted_metrics, E.WEIGHTED_METRICS_SQL), (E.confusion_matrix, E.CONFUSION_MATRIX_SQL),
    (E.classification_report, E.CLASSIFICATION_REPORT_SQL), (E.roc_curve, E.ROC_CURVE_SQL),
    (E.roc_auc, E.ROC_AUC_SQL), (E.overfit_report, E.OVERFIT_REPORT_SQL), (E.best_models, E.BEST_MODELS_SQL),
    (E.most_balanced_model, E.MOST_BALANCED_MODEL_SQL), (E.accuracy_gate, E.ACCURACY_GATE_SQL),
    (E.tuning_gain, E.TUNING_GAIN_SQL), (E.filter_model_runs, E.FILTER_MODEL_RUNS_SQL),
    (E.soft_voting, E.SOFT_VOTING_SQL), (E.prediction_log_validation, E.PREDICTION_LOG_VALIDATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_evaluation_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_evaluation_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_metric_edge_cases(spark):
    pred = spark.createDataFrame([(0, 0), (0, 0), (0, 1), (1, 1), (1, 0), (2, 1)], "actual long, predicted long")
    pred = pred.selectExpr("1 AS g", "*")
    macro = metrics.macro_metrics(pred, ["g"]).first()
    weighted = metrics.weighted_metrics(pred, ["g"]).first()
    assert round(macro.f1, 6) == 0.355556
    assert round(weighted.f1, 6) == 0.466667
    scored = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "actual long, score double")
    auc = metrics.roc_auc(scored.selectExpr("1 AS g", "*", "0L AS predicted"), ["g"]).first().roc_auc
    assert auc == pytest.approx(0.875)
