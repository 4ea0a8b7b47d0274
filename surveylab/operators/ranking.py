"""Univariate feature scores against a class label, from per-class aggregates.

Every score is computed from one grouped aggregate of the rows (per class,
or per class and value), so the pass over the data is a partial aggregate and
the rest works on a table whose size is features x classes (x bins).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveylab.models.scalers import MinMaxColumns


def complete_rows(df: DataFrame, features: list[str], label: str) -> DataFrame:
    return df.dropna(subset=list(features) + [label])


def minmax_over(df: DataFrame, features: list[str]) -> DataFrame:
    """Min-max scale ``features`` over ``df`` itself (a constant column gives 0)."""
    return MinMaxColumns(inputCols=features).fit(df).transform(df)


def _per_class_long(df: DataFrame, features: list[str], label: str, aggs) -> DataFrame:
    """(feature, class, stats...) from one per-class aggregate."""
    exprs = [F.count(F.lit(1)).alias("n_c")]
    for i, f in enumerate(features):
        exprs += [fn(F.col(f).cast("double")).alias(f"{name}_{i}") for name, fn in aggs]
    per = df.groupBy(label).agg(*exprs)
    structs = [F.struct(F.lit(f).alias("feature"), F.lit(i).alias("pos"),
                        *[F.col(f"{name}_{i}").alias(name) for name, _ in aggs]) for i, f in enumerate(features)]
    return per.select(F.col(label).alias("class"), "n_c", F.inline(F.array(*structs)))


def chi2_scores(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """(feature, chi2) on per-class sums of non-negative features.

    O_c is the feature's sum in class c and E_c = (n_c / n) x sum of O; the
    score is sum (O_c - E_c)^2 / E_c, null when the feature sums to 0.
    """
    long_form = _per_class_long(df, features, label, [("o", F.sum)])
    w = Window.partitionBy("feature")
    e = F.col("n_c") / F.sum("n_c").over(w) * F.sum("o").over(w)
    terms = long_form.withColumn("e", e).withColumn("total", F.sum("o").over(w))
    return terms.groupBy("feature", "pos").agg(
        F.when(F.first("total") != 0, F.sum(F.pow(F.col("o") - F.col("e"), 2) / F.col("e"))).alias("chi2")
    ).orderBy("pos").select("feature", "chi2")


def anova_f_scores(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """(feature, f): one-way ANOVA F = (SSB / (K - 1)) / (SSW / (n - K))."""
    long_form = _per_class_long(df, features, label, [("mean", F.avg), ("var", F.var_pop)])
    w = Window.partitionBy("feature")
    grand = F.sum(F.col("mean") * F.col("n_c")).over(w) / F.sum("n_c").over(w)
    parts = long_form.withColumn("grand", grand)
    per = parts.groupBy("feature", "pos").agg(
        F.count(F.lit(1)).alias("k"), F.sum("n_c").alias("n"),
        F.sum(F.col("n_c") * F.pow(F.col("mean") - F.col("grand"), 2)).alias("ssb"),
        F.sum(F.col("n_c") * F.col("var")).alias("ssw"))
    f = (F.col("ssb") / (F.col("k") - 1)) / (F.col("ssw") / (F.col("n") - F.col("k")))
    ok = (F.col("k") >= 2) & (F.col("n") > F.col("k")) & (F.col("ssw") != 0)
    return per.orderBy("pos").select("feature", F.when(ok, f).alias("f"))


def bin_index(x: Column, lo: Column, width: Column, bins: int) -> Column:
    """Equal-width, left-closed bin of ``x``; the maximum falls in the last bin."""
    b0 = F.floor((x - lo) / width)
    b1 = F.when(x < lo + b0 * width, b0 - 1).otherwise(b0)
    b2 = F.when(x >= lo + (b1 + 1) * width, b1 + 1).otherwise(b1)
    return F.least(F.greatest(b2, F.lit(0)), F.lit(bins - 1))


def mutual_information(df: DataFrame, features: list[str], label: str, bins: int = 10) -> DataFrame:
    """(feature, mi) in nats between a binned feature and the label.

    A feature with at most ``bins`` distinct values is used as is; otherwise
    it is cut into ``bins`` equal-width bins over [min, max].
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(i).alias("pos"), F.col(f).cast("double").alias("x"))
                      for i, f in enumerate(features)])
    long_form = df.select(F.col(label).alias("y"), F.inline(pairs))
    cells = long_form.groupBy("feature", "pos", "x", "y").agg(F.count(F.lit(1)).alias("c"))
    stats = cells.groupBy("feature").agg(F.countDistinct("x").alias("d"), F.min("x").alias("lo"),
                                         F.max("x").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    binned = cells.join(F.broadcast(stats), "feature").withColumn(
        "b", F.when(F.col("d") <= bins, F.col("x")).otherwise(bin_index(F.col("x"), F.col("lo"), width, bins)))
    joint = binned.groupBy("feature", "pos", "b", "y").agg(F.sum("c").alias("c"))
    wf = Window.partitionBy("feature")
    probs = (joint.withColumn("n", F.sum("c").over(wf))
             .withColumn("cb", F.sum("c").over(Window.partitionBy("feature", "b")))
             .withColumn("cy", F.sum("c").over(Window.partitionBy("feature", "y"))))
    term = (F.col("c") / F.col("n")) * F.log((F.col("c") * F.col("n")) / (F.col("cb") * F.col("cy")))
    return probs.groupBy("feature", "pos").agg(F.sum(term).alias("mi")).orderBy("pos").select(
        "feature", F.greatest(F.col("mi"), F.lit(0.0)).alias("mi"))


def normalise_scores(scores: DataFrame, col: str) -> Column:
    """Min-max normalise a score column across features; all equal gives 0, null counts as 0."""
    w = Window.partitionBy()
    lo, hi = F.min(col).over(w), F.max(col).over(w)
    value = F.when(hi > lo, (F.col(col) - lo) / (hi - lo)).otherwise(F.lit(0.0))
    return F.coalesce(value, F.lit(0.0))


def combined_ranking(mi: DataFrame, f: DataFrame, tree: DataFrame, features: list[str]) -> DataFrame:
    """(feature, mi, f, tree, combined, rank): mean of min-max normalised scores, rank 1 largest.

    The three score tables have one row per feature, so the windows run over
    a table of feature count rows.
    """
    order = F.create_map(*[x for i, n in enumerate(features) for x in (F.lit(n), F.lit(i))])
    joined = mi.join(f, "feature", "full").join(tree.withColumnRenamed("importance", "tree"), "feature", "full")
    scored = joined.withColumn("combined", (normalise_scores(joined, "mi") + normalise_scores(joined, "f")
                                            + normalise_scores(joined, "tree")) / 3.0)
    scored = scored.withColumn("_pos", F.element_at(order, F.col("feature")))
    rank = F.row_number().over(Window.orderBy(F.col("combined").desc(), F.col("_pos"))).cast("int")
    return scored.withColumn("rank", rank).select("feature", "mi", "f", "tree", "combined", "rank")


def choose_k(scores: DataFrame, features: list[str], score_col: str, k: int) -> list[str]:
    """The k best features by score (nulls last, ties to the later column), in original column order."""
    rows = {r["feature"]: r[score_col] for r in scores.collect()}
    pos = {f: i for i, f in enumerate(features)}
    ranked = sorted(features, key=lambda f: (rows.get(f) is None, -(rows.get(f) or 0.0), -pos[f]))
    chosen = set(ranked[:k])
    return [f for f in features if f in chosen]
