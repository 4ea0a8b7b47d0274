"""Evaluation of predictions tables: one job evaluates many models and folds.

A predictions table has columns ``actual``, ``predicted`` (class codes), an
optional class-1 ``score`` and group columns such as run and fold. Every
metric is an aggregate per group; zero denominators give 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveylab.operators.running import bucketed_running_sum


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def accuracy(pred: DataFrame, groups: list[str]) -> DataFrame:
    """(groups, n, accuracy)."""
    return pred.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("actual") == F.col("predicted")).cast("double")).alias("accuracy"))


def binary_counts(pred: DataFrame, groups: list[str]) -> DataFrame:
    a, p = F.col("actual"), F.col("predicted")
    return pred.groupBy(*groups).agg(F.count_if((a == 1) & (p == 1)).alias("tp"),
                                     F.count_if((a == 0) & (p == 1)).alias("fp"),
                                     F.count_if((a == 1) & (p == 0)).alias("fn"))


def binary_metrics(pred: DataFrame, groups: list[str]) -> DataFrame:
    """(groups, precision, recall, f1) of class 1."""
    c = binary_counts(pred, groups)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return c.select(*groups, _ratio(tp, tp + fp).alias("precision"), _ratio(tp, tp + fn).alias("recall"),
                    _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def confusion_counts(pred: DataFrame, groups: list[str]) -> DataFrame:
    return pred.groupBy(*groups, "actual", "predicted").agg(F.count(F.lit(1)).alias("n"))


def per_class(pred: DataFrame, groups: list[str]) -> DataFrame:
    """(groups, class, precision, recall, f1, support) over the union of actual and predicted classes."""
    conf = confusion_counts(pred, groups)
    sides = F.array(
        F.struct(F.col("actual").alias("cls"), F.col("n").alias("act"), F.lit(0).cast("long").alias("prd"),
                 F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0).alias("tp")),
        F.struct(F.col("predicted").alias("cls"), F.lit(0).cast("long").alias("act"), F.col("n").alias("prd"),
                 F.lit(0).cast("long").alias("tp")))
    long_form = conf.select(*groups, F.inline(sides))
    c = long_form.groupBy(*groups, "cls").agg(F.sum("act").alias("support"), F.sum("prd").alias("pred_n"),
                                              F.sum("tp").alias("tp"))
    p = _ratio(F.col("tp"), F.col("pred_n"))
    r = _ratio(F.col("tp"), F.col("support"))
    out = c.select(*groups, F.col("cls").alias("class"), p.alias("precision"), r.alias("recall"), "support")
    return out.withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))


def macro_metrics(pred: DataFrame, groups: list[str]) -> DataFrame:
    """(groups, precision, recall, f1): plain means over classes."""
    return per_class(pred, groups).groupBy(*groups).agg(
        F.avg("precision").alias("precision"), F.avg("recall").alias("recall"), F.avg("f1").alias("f1"))


def weighted_metrics(pred: DataFrame, groups: list[str]) -> DataFrame:
    """(groups, precision, recall, f1): means weighted by class support."""
    s = F.sum("support")
    return per_class(pred, groups).groupBy(*groups).agg(
        _ratio(F.sum(F.col("precision") * F.col("support")), s).alias("precision"),
        _ratio(F.sum(F.col("recall") * F.col("support")), s).alias("recall"),
        _ratio(F.sum(F.col("f1") * F.col("support")), s).alias("f1"))


def confusion_matrix(pred: DataFrame, groups: list[str]) -> DataFrame:
    """(groups, actual, predicted, n) over all pairs of the group's classes, empty cells 0.

    The class grid has at most K x K cells per group for K label classes.
    """
    conf = confusion_counts(pred, groups)
    classes = per_class(pred, groups).select(*groups, "class")
    grid = classes.alias("a").join(classes.alias("p"), groups).select(
        *groups, F.col("a.class").alias("actual"), F.col("p.class").alias("predicted"))
    return (grid.join(conf, groups + ["actual", "predicted"], "left")
            .select(*groups, "actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def classification_report(pred: DataFrame, groups: list[str], names: Column) -> DataFrame:
    """Per-class rows plus 'accuracy', 'macro avg' and 'weighted avg' rows per group.

    ``names`` maps a class code (column ``class``) to its display name.
    """
    pc = per_class(pred, groups)
    classes = pc.select(*groups, names.alias("class"), "precision", "recall", "f1", F.col("support").cast("long"))
    total = F.sum("support")
    macro = pc.groupBy(*groups).agg(F.lit("macro avg").alias("class"), F.avg("precision").alias("precision"),
                                    F.avg("recall").alias("recall"), F.avg("f1").alias("f1"),
                                    total.cast("long").alias("support"))
    weighted = pc.groupBy(*groups).agg(
        F.lit("weighted avg").alias("class"),
        _ratio(F.sum(F.col("precision") * F.col("support")), total).alias("precision"),
        _ratio(F.sum(F.col("recall") * F.col("support")), total).alias("recall"),
        _ratio(F.sum(F.col("f1") * F.col("support")), total).alias("f1"), total.cast("long").alias("support"))
    acc = accuracy(pred, groups).select(*groups, F.lit("accuracy").alias("class"),
                                        F.lit(None).cast("double").alias("precision"),
                                        F.lit(None).cast("double").alias("recall"),
                                        F.col("accuracy").alias("f1"), F.col("n").cast("long").alias("support"))
    return classes.unionByName(macro).unionByName(weighted).unionByName(acc)


# Scores in [0, 1] are cut into this many ranges for the running sums.
SCORE_BUCKETS = 1024


def score_counts(pred: DataFrame, groups: list[str]) -> DataFrame:
    """(groups, score, pos, neg): rows per distinct score, split by actual class."""
    return (pred.where(F.col("score").isNotNull()).groupBy(*groups, "score")
            .agg(F.count_if(F.col("actual") == 1).alias("pos"), F.count_if(F.col("actual") == 0).alias("neg")))


def _cumulative(pred: DataFrame, groups: list[str]) -> DataFrame:
    sc = score_counts(pred, groups)
    bucket = F.least(F.greatest(F.floor(F.col("score") * SCORE_BUCKETS), F.lit(-1)), F.lit(SCORE_BUCKETS))
    cum = bucketed_running_sum(sc, groups, bucket, [F.col("score").desc()], ["pos", "neg"], descending_buckets=True)
    totals = sc.groupBy(*groups).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return cum.join(totals, groups)


def roc_curve(pred: DataFrame, groups: list[str]) -> DataFrame:
    """(groups, threshold, fpr, tpr): one point per distinct score plus the (0, 0) start."""
    cum = _cumulative(pred, groups)
    ok = (F.col("P") > 0) & (F.col("N") > 0)
    points = cum.select(*groups, F.col("score").alias("threshold"),
                        F.when(ok, F.col("cum_neg") / F.col("N")).alias("fpr"),
                        F.when(ok, F.col("cum_pos") / F.col("P")).alias("tpr"))
    start = (cum.select(*groups, "P", "N").distinct()
             .select(*groups, F.lit(None).cast("double").alias("threshold"),
                     F.when(ok, F.lit(0.0)).alias("fpr"), F.when(ok, F.lit(0.0)).alias("tpr")))
    return start.unionByName(points)


def roc_auc(pred: DataFrame, groups: list[str]) -> DataFrame:
    """(groups, roc_auc): trapezoid area, i.e. P(score of a 1 > score of a 0), ties half.

    Null when a group has no scored row or only one actual class.
    """
    cum = _cumulative(pred, groups)
    above = F.col("cum_pos") - F.col("pos")
    auc = cum.groupBy(*groups, "P", "N").agg(F.sum(F.col("neg") * (above + F.col("pos") / 2.0)).alias("s"))
    auc = auc.select(*groups, F.when((F.col("P") > 0) & (F.col("N") > 0),
                                     F.col("s") / (F.col("P") * F.col("N"))).alias("roc_auc"))
    return pred.select(*groups).distinct().join(auc, groups, "left")


def rank_rows(df: DataFrame, partition: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based ``rank`` (row number) within ``partition`` by ``order``."""
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))
