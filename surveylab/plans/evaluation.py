"""Evaluation jobs over the model prediction log: metrics per run and fold, comparisons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylab.operators import metrics
from surveylab.operators.common import broadcast_if_small
from surveylab.plans import inputs
from surveylab.session import run_folder

GROUP = ["run_id", "task", "model_name", "fold"]
BINARY_TASK = "return_onsite"
CLASS_COUNT = {"return_onsite": 2, "stress_level": 3}
# Display names of the class codes per task.
CLASS_NAMES = {"stress_level": ["Low", "Medium", "High"], "return_onsite": ["No", "Yes"]}


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prediction log with retried rows counted once per (run_id, example_id)."""
    return inputs.raw(spark, data_dir, "prediction_log").dropDuplicates(["run_id", "example_id"])


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct predictions per run and fold."""
    return metrics.accuracy(predictions(spark, data_dir), GROUP).select(*GROUP, F.col("n").cast("long"), "accuracy")


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 precision, recall and F1 per binary run and fold."""
    pred = predictions(spark, data_dir).where(F.col("task") == BINARY_TASK)
    return metrics.binary_metrics(pred, GROUP)


def macro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted class means of precision, recall and F1 per run and fold."""
    return metrics.macro_metrics(predictions(spark, data_dir), GROUP)


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted class means of precision, recall and F1 per run and fold."""
    return metrics.weighted_metrics(predictions(spark, data_dir), GROUP)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per actual and predicted class per run and fold, empty cells included."""
    return metrics.confusion_matrix(predictions(spark, data_dir), ["run_id", "fold"])


def _class_name(task: Column, code: Column) -> Column:
    expr = None
    for t, names in CLASS_NAMES.items():
        arr = F.array(*[F.lit(n) for n in names])
        cond = task == F.lit(t)
        value = F.coalesce(F.try_element_at(arr, (code + 1).cast("int")), code.cast("string"))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(code.cast("string"))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class rows plus accuracy, macro and weighted rows per run and fold."""
    rep = metrics.classification_report(predictions(spark, data_dir), ["run_id", "task", "fold"],
                                        _class_name(F.col("task"), F.col("class")))
    return rep.select("run_id", "fold", "class", "precision", "recall", "f1", "support")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receiver operating points per binary run and fold, one per distinct score."""
    pred = predictions(spark, data_dir).where(F.col("task") == BINARY_TASK)
    return metrics.roc_curve(pred, ["run_id", "fold"])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve per binary run and fold; null without scores."""
    pred = predictions(spark, data_dir).where(F.col("task") == BINARY_TASK)
    return metrics.roc_auc(pred, GROUP).select(*GROUP, "roc_auc")


def run_accuracy(pred: DataFrame) -> DataFrame:
    """Per run: test accuracy (fold 0), mean and population std of fold 1-7 accuracies, gap, flag."""
    acc = metrics.accuracy(pred, GROUP)
    per_run = acc.groupBy("run_id", "task", "model_name").agg(
        F.max(F.when(F.col("fold") == 0, F.col("accuracy"))).alias("test_accuracy"),
        F.avg(F.when(F.col("fold").between(1, 7), F.col("accuracy"))).alias("cv_mean"),
        F.stddev_pop(F.when(F.col("fold").between(1, 7), F.col("accuracy"))).alias("cv_std"))
    gap = F.abs(F.col("cv_mean") - F.col("test_accuracy"))
    return per_run.withColumn("gap", gap).withColumn("overfitting", F.coalesce(F.col("gap") > 0.1, F.lit(False)))


def overfit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap between cross-validated and test accuracy per run, flagged above 0.1."""
    return run_accuracy(predictions(spark, data_dir))


def test_f1(pred: DataFrame) -> DataFrame:
    """(run_id, task, model_name, f1) on fold 0: class-1 F1 for binary runs, macro F1 otherwise."""
    test = pred.where(F.col("fold") == 0)
    groups = ["run_id", "task", "model_name"]
    binary = metrics.binary_metrics(test.where(F.col("task") == BINARY_TASK), groups).select(*groups, "f1")
    multi = metrics.macro_metrics(test.where(F.col("task") != BINARY_TASK), groups).select(*groups, "f1")
    return binary.unionByName(multi)


def best_runs(pred: DataFrame, metric: str = "f1", n: int = 5) -> DataFrame:
    """Top ``n`` runs per task on fold 0 by ``metric`` (accuracy or f1), ties to the smaller run_id."""
    if metric == "accuracy":
        scores = metrics.accuracy(pred.where(F.col("fold") == 0), ["run_id", "task", "model_name"]).select(
            "run_id", "task", "model_name", F.col("accuracy").alias("value"))
    elif metric == "f1":
        scores = test_f1(pred).withColumnRenamed("f1", "value")
    else:
        raise ValueError(f"metric must be accuracy or f1, not {metric!r}")
    ranked = metrics.rank_rows(scores, ["task"], [F.col("value").desc_nulls_last(), F.col("run_id")])
    return ranked.where(F.col("rank") <= n).select("task", "rank", "run_id", "model_name", "value")


def best_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best runs per task by test F1 (class-1 or macro)."""
    return best_runs(predictions(spark, data_dir), "f1", 5)


def most_balanced_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The binary run whose smaller of class-1 precision and recall on the test split is largest."""
    pred = predictions(spark, data_dir).where((F.col("task") == BINARY_TASK) & (F.col("fold") == 0))
    bm = metrics.binary_metrics(pred, ["run_id", "model_name"])
    bm = bm.withColumn("balance", F.least("precision", "recall"))
    return bm.orderBy(F.col("balance").desc(), F.col("run_id")).limit(1).select(
        "run_id", "model_name", "precision", "recall", "balance")


def accuracy_gate(spark: SparkSession, data_dir: str, target: float = 0.7) -> DataFrame:
    """Whether each task's best test accuracy strictly exceeds the target."""
    acc = metrics.accuracy(predictions(spark, data_dir).where(F.col("fold") == 0), ["run_id", "task"])
    best = acc.groupBy("task").agg(F.max("accuracy").alias("best_accuracy"))
    return best.select("task", "best_accuracy", F.lit(float(target)).alias("target"),
                       (F.col("best_accuracy") > F.lit(float(target))).alias("passed"))


def tuning_gain_of(pred: DataFrame, before_run: int, after_run: int) -> DataFrame:
    """Class-1 test F1 of two runs and the percent gain 100 (after - before) / before."""
    test = pred.where((F.col("fold") == 0) & F.col("run_id").isin(before_run, after_run))
    f1 = metrics.binary_metrics(test, ["run_id"])
    row = f1.agg(F.max(F.when(F.col("run_id") == before_run, F.col("f1"))).alias("f1_before"),
                 F.max(F.when(F.col("run_id") == after_run, F.col("f1"))).alias("f1_after"))
    return row.select(F.lit(before_run).cast("long").alias("before_run"), F.lit(after_run).cast("long").alias("after_run"),
                      "f1_before", "f1_after",
                      F.when(F.col("f1_before") != 0,
                             100.0 * (F.col("f1_after") - F.col("f1_before")) / F.col("f1_before")).alias("pct"))


TUNED_SUFFIX = " (tuned)"


def tuned_pairs(pred: DataFrame) -> DataFrame:
    """(before_run, after_run) of binary runs whose model was re-run tuned, matched by name."""
    runs = pred.where(F.col("task") == BINARY_TASK).select("run_id", "model_name").distinct()
    tuned = runs.where(F.col("model_name").endswith(TUNED_SUFFIX)).select(
        F.col("run_id").alias("after_run"),
        F.expr(f"left(model_name, length(model_name) - {len(TUNED_SUFFIX)})").alias("base"))
    base = runs.select(F.col("run_id").alias("before_run"), F.col("model_name").alias("base"))
    return tuned.join(base, "base").select("before_run", "after_run")


def tuning_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 gain of the first tuned binary run over the run of the same model before tuning."""
    pred = predictions(spark, data_dir)
    pair = tuned_pairs(pred).orderBy("after_run", "before_run").first()
    if pair is None:
        return spark.createDataFrame([], "before_run bigint, after_run bigint, f1_before double, f1_after double, "
                                         "pct double")
    return tuning_gain_of(pred, pair["before_run"], pair["after_run"])


def filter_runs(pred: DataFrame, task: str, min_f1: float = 0.0, exclude: str = "Ensemble") -> DataFrame:
    """Runs of ``task`` with test F1 above ``min_f1`` whose name does not contain ``exclude``."""
    f1 = test_f1(pred.where(F.col("task") == task))
    keep = (F.col("f1") > F.lit(float(min_f1))) & ~F.col("model_name").contains(exclude)
    return f1.where(keep).select("run_id", "model_name", "f1")


def filter_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary runs with positive test F1, ensembles excluded."""
    return filter_runs(predictions(spark, data_dir), BINARY_TASK, 0.0, "Ensemble")


def soft_vote(pred: DataFrame, members_per_task: int = 5) -> DataFrame:
    """Average the class probabilities of each task's best runs and predict the largest mean.

    Members are the runs of highest test F1 whose probability is present on
    every test row; only examples predicted by every member are voted.
    """
    test = pred.where(F.col("fold") == 0)
    eligible = test.groupBy("run_id").agg(F.count_if(F.col("probability").isNull()).alias("missing"))
    scores = test_f1(pred).join(eligible.where(F.col("missing") == 0), "run_id")
    ranked = metrics.rank_rows(scores, ["task"], [F.col("f1").desc_nulls_last(), F.col("run_id")])
    members = ranked.where(F.col("rank") <= members_per_task).select("task", "run_id")
    member_lists = members.groupBy("task").agg(F.array_sort(F.collect_list("run_id")).alias("members"),
                                              F.count(F.lit(1)).alias("k"))
    rows = test.join(broadcast_if_small(members), ["task", "run_id"])
    per_pos = rows.select("task", "example_id", "run_id", "actual", F.posexplode("probability").alias("pos", "p"))
    means = per_pos.groupBy("task", "example_id", "pos").agg(F.avg("p").alias("p"),
                                                             F.countDistinct("run_id").alias("voters"),
                                                             F.min("actual").alias("actual"))
    voted = means.groupBy("task", "example_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "p"))).alias("ps"), F.min("voters").alias("voters"),
        F.min("actual").alias("actual"))
    voted = voted.join(F.broadcast(member_lists), "task").where(F.col("voters") == F.col("k"))
    probs = F.transform("ps", lambda s: s["p"])
    best = F.array_position(probs, F.array_max(probs)) - 1
    return voted.select("task", "example_id", "actual", best.cast("long").alias("prediction"),
                        probs.alias("probability"), "members")


def soft_voting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft-voting ensemble of the five best logged runs per task."""
    return soft_vote(predictions(spark, data_dir), 5)


def validity(task: Column, actual: Column, predicted: Column, fold: Column, probability: Column,
             score: Column) -> Column:
    """True when a prediction row is well formed for its task."""
    k = F.when(task == "return_onsite", F.lit(2)).when(task == "stress_level", F.lit(3))
    total = F.aggregate(probability, F.lit(0.0), lambda acc, x: acc + x)
    prob_ok = probability.isNull() | ((F.size(probability) == k) & (F.abs(total - 1.0) <= 1e-6))
    score_ok = score.isNull() | score.between(0.0, 1.0)
    ok = (k.isNotNull() & actual.between(F.lit(0), k - 1) & predicted.between(F.lit(0), k - 1)
          & fold.between(0, 7) & prob_ok & score_ok)
    return F.coalesce(ok, F.lit(False))


def validate_predictions(raw: DataFrame, valid_path: str, invalid_path: str) -> DataFrame:
    """Split the log into valid and quarantined rows (written out) and count per run."""
    dup = raw.groupBy("run_id", "example_id").agg(F.count(F.lit(1)).alias("copies"))
    unique = raw.dropDuplicates(["run_id", "example_id"])
    flagged = unique.withColumn("_valid", validity(F.col("task"), F.col("actual"), F.col("predicted"), F.col("fold"),
                                                   F.col("probability"), F.col("score")))
    flagged.where("_valid").drop("_valid").write.mode("overwrite").parquet(valid_path)
    flagged.where(~F.col("_valid")).drop("_valid").write.mode("overwrite").parquet(invalid_path)
    spark = raw.sparkSession
    valid = spark.read.parquet(valid_path).groupBy("run_id").agg(F.count(F.lit(1)).alias("n_valid"))
    invalid = spark.read.parquet(invalid_path).groupBy("run_id").agg(F.count(F.lit(1)).alias("n_invalid"))
    dups = dup.groupBy("run_id").agg(F.sum(F.col("copies") - 1).alias("n_duplicates"))
    return (dups.join(valid, "run_id", "left").join(invalid, "run_id", "left")
            .select("run_id", F.coalesce("n_valid", F.lit(0)).cast("long").alias("n_valid"),
                    F.coalesce("n_invalid", F.lit(0)).cast("long").alias("n_invalid"),
                    F.col("n_duplicates").cast("long")))


def prediction_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, invalid and duplicate prediction rows per run; clean and quarantine tables written."""
    out = run_folder(spark, "prediction_log_validation")
    return validate_predictions(inputs.raw(spark, data_dir, "prediction_log"), f"{out}/valid", f"{out}/quarantine")


# ---------------------------------------------------------------- reference SQL

_P = "p AS (SELECT DISTINCT ON (run_id, example_id) * FROM prediction_log)"
_G = "run_id, task, model_name, fold"


def _div(num: str, den: str) -> str:
    return f"(CASE WHEN ({den}) <> 0 THEN ({num})::DOUBLE / ({den}) ELSE 0.0 END)"


ACCURACY_SQL = (f"WITH {_P} SELECT {_G}, CAST(count(*) AS BIGINT) AS n, "
                f"avg(CASE WHEN actual = predicted THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy FROM p GROUP BY {_G}")

_BIN_COUNTS = (f"b AS (SELECT {_G}, count(*) FILTER (WHERE actual = 1 AND predicted = 1) AS tp, "
               "count(*) FILTER (WHERE actual = 0 AND predicted = 1) AS fp, "
               f"count(*) FILTER (WHERE actual = 1 AND predicted = 0) AS fn FROM p WHERE task = 'return_onsite' GROUP BY {_G})")

BINARY_METRICS_SQL = (f"WITH {_P}, {_BIN_COUNTS} SELECT {_G}, {_div('tp', 'tp + fp')} AS precision, "
                      f"{_div('tp', 'tp + fn')} AS recall, {_div('2 * tp', '2 * tp + fp + fn')} AS f1 FROM b")

_PER_CLASS = (
    f"cls AS (SELECT {_G}, actual AS c FROM p UNION SELECT {_G}, predicted AS c FROM p), "
    f"pcc AS (SELECT cls.run_id, cls.task, cls.model_name, cls.fold, c, "
    "count(*) FILTER (WHERE actual = c AND predicted = c) AS tp, count(*) FILTER (WHERE predicted = c) AS pn, "
    f"count(*) FILTER (WHERE actual = c) AS sup FROM cls JOIN p USING ({_G}) "
    "GROUP BY cls.run_id, cls.task, cls.model_name, cls.fold, c), "
    f"pc0 AS (SELECT *, {_div('tp', 'pn')} AS pr, {_div('tp', 'sup')} AS rc FROM pcc), "
    f"pc AS (SELECT *, {_div('2 * pr * rc', 'pr + rc')} AS f FROM pc0)")

MACRO_METRICS_SQL = (f"WITH {_P}, {_PER_CLASS} SELECT {_G}, avg(pr) AS precision, avg(rc) AS recall, avg(f) AS f1 "
                     f"FROM pc GROUP BY {_G}")

WEIGHTED_METRICS_SQL = (f"WITH {_P}, {_PER_CLASS} SELECT {_G}, {_div('sum(pr * sup)', 'sum(sup)')} AS precision, "
                        f"{_div('sum(rc * sup)', 'sum(sup)')} AS recall, {_div('sum(f * sup)', 'sum(sup)')} AS f1 "
                        f"FROM pc GROUP BY {_G}")

CONFUSION_MATRIX_SQL = (
    f"WITH {_P}, cls AS (SELECT run_id, fold, actual AS c FROM p UNION SELECT run_id, fold, predicted AS c FROM p), "
    "cnt AS (SELECT run_id, fold, actual, predicted, count(*) AS n FROM p GROUP BY ALL) "
    "SELECT a.run_id, a.fold, a.c AS actual, b.c AS predicted, CAST(coalesce(cnt.n, 0) AS BIGINT) AS n "
    "FROM cls a JOIN cls b ON a.run_id = b.run_id AND a.fold = b.fold "
    "LEFT JOIN cnt ON cnt.run_id = a.run_id AND cnt.fold = a.fold AND cnt.actual = a.c AND cnt.predicted = b.c")

CLASSIFICATION_REPORT_SQL = (
    f"WITH {_P}, {_PER_CLASS}, nm AS (SELECT * FROM (VALUES ('stress_level', 0, 'Low'), ('stress_level', 1, 'Medium'), "
    "('stress_level', 2, 'High'), ('return_onsite', 0, 'No'), ('return_onsite', 1, 'Yes')) t(task, c, name)) "
    "SELECT run_id, fold, coalesce(nm.name, CAST(pc.c AS VARCHAR)) AS class, pr AS precision, rc AS recall, f AS f1, "
    "CAST(sup AS BIGINT) AS support FROM pc LEFT JOIN nm USING (task, c) "
    "UNION ALL SELECT run_id, fold, 'macro avg', avg(pr), avg(rc), avg(f), CAST(sum(sup) AS BIGINT) FROM pc "
    f"GROUP BY {_G} "
    f"UNION ALL SELECT run_id, fold, 'weighted avg', {_div('sum(pr * sup)', 'sum(sup)')}, "
    f"{_div('sum(rc * sup)', 'sum(sup)')}, {_div('sum(f * sup)', 'sum(sup)')}, CAST(sum(sup) AS BIGINT) FROM pc "
    f"GROUP BY {_G} "
    "UNION ALL SELECT run_id, fold, 'accuracy', NULL::DOUBLE, NULL::DOUBLE, "
    f"avg(CASE WHEN actual = predicted THEN 1.0 ELSE 0.0 END)::DOUBLE, CAST(count(*) AS BIGINT) FROM p GROUP BY {_G}")

_CUM = (
    "sc AS (SELECT run_id, task, model_name, fold, score, count(*) FILTER (WHERE actual = 1) AS pos, "
    "count(*) FILTER (WHERE actual = 0) AS neg FROM p WHERE task = 'return_onsite' AND score IS NOT NULL GROUP BY ALL), "
    f"cum AS (SELECT *, sum(pos) OVER (PARTITION BY {_G} ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cpos, "
    f"sum(neg) OVER (PARTITION BY {_G} ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cneg, "
    f"sum(pos) OVER (PARTITION BY {_G}) AS tp_all, sum(neg) OVER (PARTITION BY {_G}) AS tn_all FROM sc)")

ROC_CURVE_SQL = (
    f"WITH {_P}, {_CUM} SELECT run_id, fold, score AS threshold, "
    "CASE WHEN tp_all > 0 AND tn_all > 0 THEN cneg / tn_all::DOUBLE END AS fpr, "
    "CASE WHEN tp_all > 0 AND tn_all > 0 THEN cpos / tp_all::DOUBLE END AS tpr FROM cum "
    "UNION ALL SELECT DISTINCT run_id, fold, NULL::DOUBLE, CASE WHEN tp_all > 0 AND tn_all > 0 THEN 0.0 END, "
    "CASE WHEN tp_all > 0 AND tn_all > 0 THEN 0.0 END FROM cum")

ROC_AUC_SQL = (
    f"WITH {_P}, {_CUM}, a AS (SELECT {_G}, CASE WHEN max(tp_all) > 0 AND max(tn_all) > 0 THEN "
    f"sum(neg * (cpos - pos + pos / 2.0)) / (max(tp_all) * max(tn_all))::DOUBLE END AS roc_auc FROM cum GROUP BY {_G}), "
    f"g AS (SELECT DISTINCT {_G} FROM p WHERE task = 'return_onsite') "
    f"SELECT g.run_id, g.task, g.model_name, g.fold, a.roc_auc FROM g LEFT JOIN a USING ({_G})")

_ACC = (f"acc AS (SELECT {_G}, avg(CASE WHEN actual = predicted THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy "
        f"FROM p GROUP BY {_G})")

OVERFIT_REPORT_SQL = (
    f"WITH {_P}, {_ACC}, r AS (SELECT run_id, task, model_name, max(accuracy) FILTER (WHERE fold = 0) AS test_accuracy, "
    "avg(accuracy) FILTER (WHERE fold BETWEEN 1 AND 7) AS cv_mean, "
    "stddev_pop(accuracy) FILTER (WHERE fold BETWEEN 1 AND 7) AS cv_std FROM acc GROUP BY ALL) "
    "SELECT *, abs(cv_mean - test_accuracy) AS gap, coalesce(abs(cv_mean - test_accuracy) > 0.1, false) AS overfitting FROM r")

_TEST_F1 = (
    f"t AS (SELECT * FROM p WHERE fold = 0), "
    "tb AS (SELECT run_id, task, model_name, count(*) FILTER (WHERE actual = 1 AND predicted = 1) AS tp, "
    "count(*) FILTER (WHERE actual = 0 AND predicted = 1) AS fp, count(*) FILTER (WHERE actual = 1 AND predicted = 0) AS fn "
    "FROM t WHERE task = 'return_onsite' GROUP BY ALL), "
    "tcls AS (SELECT run_id, task, model_name, actual AS c FROM t WHERE task <> 'return_onsite' "
    "UNION SELECT run_id, task, model_name, predicted FROM t WHERE task <> 'return_onsite'), "
    "tpc AS (SELECT tcls.run_id, tcls.task, tcls.model_name, c, count(*) FILTER (WHERE actual = c AND predicted = c) AS tp, "
    "count(*) FILTER (WHERE predicted = c) AS pn, count(*) FILTER (WHERE actual = c) AS sup "
    "FROM tcls JOIN t USING (run_id, task, model_name) GROUP BY ALL), "
    f"tpc2 AS (SELECT *, {_div('tp', 'pn')} AS pr, {_div('tp', 'sup')} AS rc FROM tpc), "
    f"f1s AS (SELECT run_id, task, model_name, {_div('2 * tp', '2 * tp + fp + fn')} AS f1 FROM tb "
    f"UNION ALL SELECT run_id, task, model_name, avg({_div('2 * pr * rc', 'pr + rc')}) FROM tpc2 GROUP BY ALL)")

BEST_MODELS_SQL = (
    f"WITH {_P}, {_TEST_F1}, r AS (SELECT task, CAST(row_number() OVER (PARTITION BY task ORDER BY f1 DESC NULLS LAST, "
    "run_id) AS INTEGER) AS rank, run_id, model_name, f1 AS value FROM f1s) SELECT * FROM r WHERE rank <= 5")

MOST_BALANCED_MODEL_SQL = (
    f"WITH {_P}, {_BIN_COUNTS}, m AS (SELECT run_id, model_name, {_div('tp', 'tp + fp')} AS precision, "
    f"{_div('tp', 'tp + fn')} AS recall FROM b WHERE fold = 0) "
    "SELECT run_id, model_name, precision, recall, least(precision, recall) AS balance FROM m "
    "ORDER BY balance DESC, run_id LIMIT 1")

ACCURACY_GATE_SQL = (f"WITH {_P}, {_ACC} SELECT task, max(accuracy) AS best_accuracy, 0.7::DOUBLE AS target, "
                     "max(accuracy) > 0.7::DOUBLE AS passed FROM acc WHERE fold = 0 GROUP BY task")

TUNING_GAIN_SQL = (
    f"WITH {_P}, {_BIN_COUNTS}, runs AS (SELECT DISTINCT run_id, model_name FROM p WHERE task = 'return_onsite'), "
    "pair AS (SELECT b0.run_id AS before_run, a.run_id AS after_run FROM runs a JOIN runs b0 "
    "ON b0.model_name = left(a.model_name, length(a.model_name) - 8) WHERE a.model_name LIKE '% (tuned)' "
    "ORDER BY after_run, before_run LIMIT 1), "
    f"f AS (SELECT run_id, {_div('2 * tp', '2 * tp + fp + fn')} AS f1 FROM b WHERE fold = 0) "
    "SELECT CAST(before_run AS BIGINT) AS before_run, CAST(after_run AS BIGINT) AS after_run, fb.f1 AS f1_before, "
    "fa.f1 AS f1_after, CASE WHEN fb.f1 <> 0 THEN 100.0 * (fa.f1 - fb.f1) / fb.f1 END AS pct FROM pair "
    "LEFT JOIN f fb ON fb.run_id = before_run LEFT JOIN f fa ON fa.run_id = after_run")

FILTER_MODEL_RUNS_SQL = (f"WITH {_P}, {_TEST_F1} SELECT run_id, model_name, f1 FROM f1s WHERE task = 'return_onsite' "
                         "AND f1 > 0 AND NOT contains(model_name, 'Ensemble')")

SOFT_VOTING_SQL = (
    f"WITH {_P}, {_TEST_F1}, el AS (SELECT run_id FROM t GROUP BY run_id HAVING count(*) FILTER (WHERE probability IS NULL) = 0), "
    "r AS (SELECT task, run_id, row_number() OVER (PARTITION BY task ORDER BY f1 DESC NULLS LAST, run_id) AS rk "
    "FROM f1s JOIN el USING (run_id)), mem AS (SELECT task, run_id FROM r WHERE rk <= 5), "
    "ml AS (SELECT task, list(run_id ORDER BY run_id) AS members, count(*) AS k FROM mem GROUP BY task), "
    "rows AS (SELECT t.* FROM t JOIN mem USING (task, run_id)), "
    "ex AS (SELECT task, example_id, run_id, actual, unnest(probability) AS pv, "
    "unnest(generate_series(0, len(probability) - 1)) AS pos FROM rows), "
    "mp AS (SELECT task, example_id, pos, avg(pv) AS pv, count(DISTINCT run_id) AS voters, min(actual) AS actual "
    "FROM ex GROUP BY ALL), "
    "v AS (SELECT task, example_id, list(pv ORDER BY pos) AS ps, min(voters) AS voters, min(actual) AS actual "
    "FROM mp GROUP BY ALL) "
    "SELECT v.task, example_id, actual, CAST(list_position(ps, list_max(ps)) - 1 AS BIGINT) AS prediction, "
    "ps AS probability, members FROM v JOIN ml USING (task) WHERE voters = k")

PREDICTION_LOG_VALIDATION_SQL = (
    "WITH d AS (SELECT run_id, example_id, count(*) - 1 AS extra FROM prediction_log GROUP BY ALL), "
    "u AS (SELECT DISTINCT ON (run_id, example_id) * FROM prediction_log), "
    "k AS (SELECT *, CASE task WHEN 'return_onsite' THEN 2 WHEN 'stress_level' THEN 3 END AS kk FROM u), "
    "f AS (SELECT run_id, coalesce(kk IS NOT NULL AND actual BETWEEN 0 AND kk - 1 AND predicted BETWEEN 0 AND kk - 1 "
    "AND fold BETWEEN 0 AND 7 AND (probability IS NULL OR (len(probability) = kk AND abs(list_sum(probability) - 1.0) <= 1e-6)) "
    "AND (score IS NULL OR score BETWEEN 0.0 AND 1.0), false) AS ok FROM k) "
    "SELECT run_id, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n_valid, "
    "CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS n_invalid, "
    "CAST((SELECT sum(extra) FROM d WHERE d.run_id = f.run_id) AS BIGINT) AS n_duplicates FROM f GROUP BY run_id")
