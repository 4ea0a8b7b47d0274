import pytest
from pyspark.sql import functions as F

from surveylab.plans import models as M

PROBABILITY_JOBS = [M.logistic_regression, M.gaussian_nb, M.decision_tree, M.mlp, M.extra_trees, M.adaboost]


def check_predictions(df, n_classes):
    rows = df.collect()
    assert rows, "no test rows scored"
    keys = [r.record_id for r in rows]
    assert len(keys) == len(set(keys))
    correct = 0
    for r in rows:
        assert len(r.probability) == n_classes
        assert all(0.0 <= p <= 1.0 for p in r.probability)
        assert sum(r.probability) == pytest.approx(1.0, abs=1e-9)
        best = max(r.probability)
        assert r.prediction == r.probability.index(best)
        correct += r.prediction == r.actual
    majority = max(sum(r.actual == c for r in rows) for c in range(n_classes)) / len(rows)
    assert correct / len(rows) >= majority - 0.02


@pytest.mark.parametrize("job", PROBABILITY_JOBS, ids=[j.__name__ for j in PROBABILITY_JOBS])
def test_status_classifiers(spark, sf001, job):
    df = job(spark, sf001)
    assert [f.name for f in df.schema.fields] == ["record_id", "actual", "prediction", "probability"]
    check_predictions(df, 3)


def test_random_forest_presets(spark, sf0001):
    df = M.random_forest(spark, sf0001)
    assert sorted(r.preset for r in df.select("preset").distinct().collect()) == ["a", "b"]
    for preset in ("a", "b"):
        check_predictions(df.where(F.col("preset") == preset).drop("preset"), 3)


def test_boosting_presets(spark, sf0001):
    df = M.regularized_boosting(spark, sf0001)
    for preset in ("xgb", "lgbm"):
        check_predictions(df.where(F.col("preset") == preset).drop("preset"), 2)


def test_linear_svm_margin_sign_gives_prediction(spark, sf0001):
    for r in M.linear_svm(spark, sf0001).collect():
        assert len(r.margin) == 1
        assert r.prediction == (1 if r.margin[0] > 0 else 0)


def test_combined_ranking_is_a_permutation(spark, sf0001):
    rows = M.tree_scores(spark, sf0001).collect()
    assert sum(r.importance for r in rows) == pytest.approx(1.0, abs=1e-6)
    ranked = M.combined_ranking(spark, sf0001).collect()
    assert sorted(r.rank for r in ranked) == list(range(1, len(ranked) + 1))
    assert {r.feature for r in ranked} == {r.feature for r in rows}
    assert all(0.0 <= r.combined <= 1.0 for r in ranked)


def test_coefficient_importance_ranks_absolute_values(spark, sf0001):
    rows = M.coefficient_importance(spark, sf0001).collect()
    assert 0 < len(rows) <= 20
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert all(r.abs_coefficient >= 0 for r in rows)
    assert all(a.abs_coefficient >= b.abs_coefficient for a, b in zip(rows, rows[1:]))
    assert len({r.feature for r in rows}) == len(rows)


def test_rank_absolute_ties_to_earlier_feature(spark):
    rows = M.rank_absolute(spark, ["a", "b", "c"], [-2.0, 2.0, 0.5], 2).collect()
    assert [(r.rank, r.feature, r.abs_coefficient) for r in rows] == [(1, "a", 2.0), (2, "b", 2.0)]
