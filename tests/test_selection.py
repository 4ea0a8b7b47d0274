import pytest
from pyspark.sql import functions as F

from surveylab.operators import ranking, splits
from surveylab.plans import selection as S
from tests.oracle import assert_same

CASES = [
    (S.chi2_scores, S.CHI2_SCORES_SQL), (S.anova_f_scores, S.ANOVA_F_SCORES_SQL),
    (S.mutual_information, S.MUTUAL_INFORMATION_SQL), (S.random_split, S.RANDOM_SPLIT_SQL),
    (S.stratified_split, S.STRATIFIED_SPLIT_SQL), (S.stratified_folds, S.STRATIFIED_FOLDS_SQL),
    (S.split_distribution, S.SPLIT_DISTRIBUTION_SQL), (S.minmax_scale, S.MINMAX_SCALE_SQL),
    (S.standard_scale, S.STANDARD_SCALE_SQL), (S.mental_health_status_features, S.MENTAL_HEALTH_STATUS_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_selection_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_selection_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_scores_by_hand(spark):
    df = spark.createDataFrame([(0.0, 0), (0.5, 0), (1.0, 1), (1.0, 1)], "x double, y long")
    assert ranking.chi2_scores(df, ["x"], "y").first().chi2 == pytest.approx(0.9)
    assert ranking.anova_f_scores(df, ["x"], "y").first().f == pytest.approx(9.0)


def test_split_ignores_partitioning(spark):
    # Made-up keys with a skewed label: one class holds most rows.
    rows = [(i, i % 10 == 0) for i in range(5000)]
    df = spark.createDataFrame(rows, "k long, y boolean")
    a = splits.stratified_split(df, "k", "y", 0.25, 7).select("k", "split")
    b = splits.stratified_split(df.repartition(13), "k", "y", 0.25, 7).select("k", "split")
    assert a.exceptAll(b).count() == 0
    assert a.where(F.col("split") == "test").count() == 1250
    other = splits.stratified_split(df, "k", "y", 0.25, 8).where(F.col("split") == "test")
    assert other.count() == 1250
    folds = splits.stratified_folds(df, "k", "y", 7, 7).groupBy("y", "fold").count().collect()
    per_class = {}
    for r in folds:
        per_class.setdefault(r.y, []).append(r["count"])
    assert all(max(v) - min(v) <= 1 for v in per_class.values())


def test_quota_tie_rules():
    assert splits.class_quotas({False: 3, True: 3}, 3) == {False: 2, True: 1}
    assert splits.class_quotas({0: 5, 1: 3}, 2) == {0: 1, 1: 1}


def test_select_k_best_keeps_the_highest_scores(spark, sf0001):
    scores = {r.feature: r.chi2 for r in S.chi2_scores(spark, sf0001).collect()}
    rows = S.select_k_best(spark, sf0001, k=3)
    kept = set(rows.first().features)
    assert kept == set(sorted(scores, key=scores.get, reverse=True)[:3])
    assert rows.count() == S.chi2_rows(spark, sf0001).count()
    assert rows.filter(F.size("features") != 3).count() == 0
