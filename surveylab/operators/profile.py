"""Profiling operators: overviews, null and duplicate counts, summaries, distributions.

Each operator is one aggregate (or two, when a fitted statistic such as a
minimum is needed first); results are small tables.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveylab.functions.text import null_tokens
from surveylab.operators.common import broadcast_if_small, inline_rows, require_columns, scalar_row


def type_name(dt: T.DataType) -> str:
    return dt.simpleString()


def table_overview(df: DataFrame) -> DataFrame:
    """(column, position, type, non_null, n_rows), in table order, from one aggregate."""
    fields = df.schema.fields
    aggs = [F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)]
    counts = df.agg(F.count(F.lit(1)).alias("n"), *aggs)
    structs = [F.struct(F.lit(f.name).alias("column"), F.lit(i + 1).alias("position"),
                        F.lit(type_name(f.dataType)).alias("type"),
                        F.col(f"c{i}").alias("non_null"), F.col("n").alias("n_rows"))
               for i, f in enumerate(fields)]
    return inline_rows(counts, structs)


def null_tokens_as_null(df: DataFrame) -> DataFrame:
    """Null the missing-value tokens in every text column, as a CSV reader would."""
    return df.withColumns({f.name: null_tokens(F.col(f.name)) for f in df.schema.fields
                           if isinstance(f.dataType, T.StringType)})


def null_counts(df: DataFrame, only_missing: bool = False) -> DataFrame:
    """(column, n_null) in table order; with ``only_missing`` only columns with nulls."""
    fields = df.schema.fields
    aggs = [F.count_if(F.col(f.name).isNull()).alias(f"c{i}") for i, f in enumerate(fields)]
    counts = df.agg(*aggs)
    structs = [F.struct(F.lit(f.name).alias("column"), F.col(f"c{i}").alias("n_null"))
               for i, f in enumerate(fields)]
    out = inline_rows(counts, structs)
    return out.where(F.col("n_null") > 0) if only_missing else out


def duplicate_count(df: DataFrame) -> DataFrame:
    """(n_rows, n_duplicates): rows equal to an earlier row in every column, nulls equal."""
    groups = df.groupBy(*df.columns).count()
    return groups.agg(F.sum("count").cast("long").alias("n_rows"),
                      F.sum(F.col("count") - 1).cast("long").alias("n_duplicates"))


def column_profile(df: DataFrame) -> DataFrame:
    """(column, type, n_rows, non_null, n_null, n_distinct) per column, in one shuffle.

    Values are unpivoted as text (an injective cast), counted per (column,
    value) with a partial aggregate, then counted per column.
    """
    fields = df.schema.fields
    pairs = F.array(*[F.struct(F.lit(i).alias("pos"), F.col(f.name).cast("string").alias("value"))
                      for i, f in enumerate(fields)])
    long_form = df.select(F.inline(pairs))
    per_value = long_form.groupBy("pos", "value").agg(F.count(F.lit(1)).alias("cnt"))
    per_col = per_value.groupBy("pos").agg(
        F.sum("cnt").cast("long").alias("n_rows"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("cnt")).otherwise(0)).cast("long").alias("non_null"),
        F.count("value").cast("long").alias("n_distinct"))
    names = df.sparkSession.createDataFrame(
        [(i, f.name, type_name(f.dataType)) for i, f in enumerate(fields)],
        "pos int, column string, type string")
    return (F.broadcast(names).join(per_col, "pos", "left")
            .select("column", "type", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                    F.coalesce("non_null", F.lit(0)).cast("long").alias("non_null"),
                    (F.coalesce("n_rows", F.lit(0)) - F.coalesce("non_null", F.lit(0))).cast("long").alias("n_null"),
                    F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct")))


QUARTILES = [0.25, 0.5, 0.75]


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, count, mean, std, min, q1, median, q3, max) from one aggregate.

    Quartiles are exact with linear interpolation (``percentile``), whose
    buffer holds one count per distinct value.
    """
    require_columns(df, cols)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"a{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.percentile(x, F.array(*[F.lit(p) for p in QUARTILES])).alias(f"q{i}"),
                 F.max(x).alias(f"hi{i}")]
    stats = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("count"), F.col(f"a{i}").alias("mean"),
                        F.col(f"s{i}").alias("std"), F.col(f"lo{i}").alias("min"),
                        F.col(f"q{i}")[0].alias("q1"), F.col(f"q{i}")[1].alias("median"),
                        F.col(f"q{i}")[2].alias("q3"), F.col(f"hi{i}").alias("max"))
               for i, c in enumerate(cols)]
    return inline_rows(stats, structs)


def _unpivot_text(df: DataFrame, cols: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])
    return df.select(F.inline(pairs)).where(F.col("value").isNotNull())


def describe_categorical(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, count, unique, top, freq); top is the commonest value, ties to the smallest."""
    require_columns(df, cols)
    per_value = _unpivot_text(df, cols).groupBy("column", "value").agg(F.count(F.lit(1)).alias("cnt"))
    per_col = per_value.groupBy("column").agg(
        F.sum("cnt").cast("long").alias("count"), F.count(F.lit(1)).cast("long").alias("unique"),
        F.min_by("value", F.struct((-F.col("cnt")).alias("k"), F.col("value").alias("v"))).alias("top"),
        F.max("cnt").cast("long").alias("freq"))
    names = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(cols)], "pos int, column string")
    return (F.broadcast(names).join(per_col, "column", "left").orderBy("pos")
            .select("column", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                    F.coalesce("unique", F.lit(0)).cast("long").alias("unique"), "top", "freq"))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """(value, n, share, pct) over non-null values, commonest first."""
    require_columns(df, [col])
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(
        F.count(F.lit(1)).alias("n"))
    total = scalar_row(counts, F.sum("n").alias("t"))["t"] or 0
    share = F.col("n") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return (counts.withColumn("share", share).withColumn("pct", F.lit(100.0) * F.col("share"))
            .orderBy(F.col("n").desc(), F.col("value")))


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """(min_share, max_share) over the classes present in ``label``."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg((F.min("n") / F.sum("n")).alias("min_share"), (F.max("n") / F.sum("n")).alias("max_share"))


def quantiles(df: DataFrame, col: str, probs=QUARTILES) -> DataFrame:
    """(prob, value): exact quantiles with linear interpolation, nulls ignored."""
    q = df.agg(F.percentile(F.col(col).cast("double"), F.array(*[F.lit(float(p)) for p in probs])).alias("q"))
    structs = [F.struct(F.lit(float(p)).alias("prob"), F.col("q")[i].alias("value")) for i, p in enumerate(probs)]
    return inline_rows(q, structs)


def cross_counts(df: DataFrame, a: str, b: str) -> DataFrame:
    """(a, b, n) for every combination present; null is its own group."""
    return df.groupBy(a, b).agg(F.count(F.lit(1)).alias("n"))


def _pair_stats(x: Column, y: Column, tag: str):
    return [F.regr_sxy(y, x).alias(f"sxy{tag}"), F.regr_sxx(y, x).alias(f"sxx{tag}"),
            F.regr_syy(y, x).alias(f"syy{tag}")]


def _pearson(tag: str, diagonal: bool = False) -> Column:
    sxx, syy, sxy = F.col(f"sxx{tag}"), F.col(f"syy{tag}"), F.col(f"sxy{tag}")
    if diagonal:
        return F.when(sxx > 0, F.lit(1.0))
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """(a, b, r): Pearson r on pairwise-complete rows, for every ordered pair.

    All pairs come from one aggregate of co-moments; a constant column or
    fewer than two rows gives null instead of an error.
    """
    require_columns(df, cols)
    aggs, pairs = [], []
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            b = cols[j]
            aggs += _pair_stats(F.col(a).cast("double"), F.col(b).cast("double"), f"_{i}_{j}")
            pairs.append((i, j))
    stats = df.agg(*aggs)
    structs = []
    for i, j in pairs:
        r = _pearson(f"_{i}_{j}", diagonal=(i == j))
        structs.append(F.struct(F.lit(cols[i]).alias("a"), F.lit(cols[j]).alias("b"), r.alias("r")))
        if i != j:
            structs.append(F.struct(F.lit(cols[j]).alias("a"), F.lit(cols[i]).alias("b"), r.alias("r")))
    return inline_rows(stats, structs)


def target_correlation(df: DataFrame, target: Column, features: dict[str, Column], k: int = 10) -> DataFrame:
    """(rank, feature, r): features by signed Pearson r with ``target``, largest first."""
    aggs = []
    for i, (name, x) in enumerate(features.items()):
        aggs += _pair_stats(x.cast("double"), target.cast("double"), f"_{i}")
    stats = df.agg(*aggs)
    structs = [F.struct(F.lit(name).alias("feature"), _pearson(f"_{i}").alias("r"))
               for i, name in enumerate(features)]
    ranked = inline_rows(stats, structs)
    order = Window.orderBy(F.col("r").desc_nulls_last(), F.col("feature"))
    return (ranked.withColumn("rank", F.row_number().over(order).cast("long"))
            .where(F.col("rank") <= k).select("rank", "feature", "r"))


def equal_width_bin(x: Column, lo: float, width: float, bins: int) -> Column:
    """Bin index with lo + b * width <= x < lo + (b + 1) * width; the top value in the last bin."""
    b0 = F.floor((x - F.lit(lo)) / F.lit(width))
    b1 = F.when(x < F.lit(lo) + b0 * F.lit(width), b0 - 1).otherwise(b0)
    b2 = F.when(x >= F.lit(lo) + (b1 + 1) * F.lit(width), b1 + 1).otherwise(b1)
    return F.least(F.greatest(b2, F.lit(0)), F.lit(bins - 1)).cast("long")


def histogram(df: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """(bin, lo, hi, n): equal-width bins over [min, max], empty bins kept."""
    x = F.col(col).cast("double")
    row = scalar_row(df, F.min(x).alias("vmin"), F.max(x).alias("vmax"))
    spark = df.sparkSession
    if row["vmin"] is None:
        return spark.createDataFrame([], "bin bigint, lo double, hi double, n bigint")
    m, big = float(row["vmin"]), float(row["vmax"])
    if m == big:
        m, big = m - 0.5, big + 0.5
    width = (big - m) / bins
    counts = (df.where(x.isNotNull()).groupBy(equal_width_bin(x, m, width, bins).alias("bin"))
              .agg(F.count(F.lit(1)).alias("n")))
    grid = spark.range(bins).withColumnRenamed("id", "bin")
    b = F.col("bin")
    return (grid.join(counts, "bin", "left")
            .select(b, (F.lit(m) + b * F.lit(width)).alias("lo"), (F.lit(m) + (b + 1) * F.lit(width)).alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
            .orderBy("bin"))


SQRT_2PI = math.sqrt(2.0 * math.pi)


def _grid_x(start: Column, stop: Column, idx: Column, points: int) -> Column:
    step = (stop - start) / F.lit(float(points - 1))
    return F.when(idx == points - 1, stop).otherwise(start + idx * step)


def kernel_density(df: DataFrame, col: str, points: int = 1000) -> DataFrame:
    """(idx, x, density): Gaussian kernel density with Scott's bandwidth.

    Values are first counted per distinct value, so the work per grid point
    grows with the number of distinct values, not rows.
    """
    x = F.col(col).cast("double")
    st = scalar_row(df, F.count(x).alias("n"), F.stddev_samp(x).alias("s"), F.min(x).alias("vmin"), F.max(x).alias("vmax"))
    spark = df.sparkSession
    empty = spark.createDataFrame([], "idx bigint, x double, density double")
    n = st["n"]
    if n < 2 or not st["s"]:
        return empty
    h = float(st["s"]) * n ** (-0.2)
    m, big = float(st["vmin"]), float(st["vmax"])
    start, stop = m - (big - m) / 2.0, big + (big - m) / 2.0
    weights = df.where(x.isNotNull()).groupBy(x.alias("v")).agg(F.count(F.lit(1)).alias("w"))
    idx = F.col("idx")
    gx = _grid_x(F.lit(start), F.lit(stop), idx.cast("double"), points)
    contrib = (weights.select("v", "w", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("idx"))
               .withColumn("x", gx)
               .withColumn("k", F.col("w") * F.exp(-F.pow((F.col("x") - F.col("v")) / F.lit(h), 2) / 2.0)))
    return (contrib.groupBy("idx", "x").agg(F.sum("k").alias("s"))
            .select(idx.cast("long").alias("idx"), "x", (F.col("s") / F.lit(n * h * SQRT_2PI)).alias("density"))
            .orderBy("idx"))


def box_stats(df: DataFrame, value: str, by: str) -> DataFrame:
    """(group, n, q1, median, q3, whisker_lo, whisker_hi, n_outliers) per group.

    Whiskers are the most extreme observed values within 1.5 IQR of the box.
    """
    x = F.col(value).cast("double")
    rows = df.where(F.col(by).isNotNull() & x.isNotNull()).select(F.col(by), x.alias("x"))
    q = rows.groupBy(by).agg(F.count(F.lit(1)).alias("n"),
                             F.percentile("x", F.array(*[F.lit(p) for p in QUARTILES])).alias("q"))
    q = q.select(by, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    q = q.withColumns({"flo": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
                       "fhi": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))})
    fences = broadcast_if_small(q.select(by, "flo", "fhi"))
    wh = rows.join(fences, by).groupBy(by).agg(
        F.min(F.when(F.col("x") >= F.col("flo"), F.col("x"))).alias("whisker_lo"),
        F.max(F.when(F.col("x") <= F.col("fhi"), F.col("x"))).alias("whisker_hi"),
        F.count_if((F.col("x") < F.col("flo")) | (F.col("x") > F.col("fhi"))).cast("long").alias("n_outliers"))
    return q.join(wh, by).select(by, F.col("n").cast("long").alias("n"), "q1", "median", "q3",
                                 "whisker_lo", "whisker_hi", "n_outliers").orderBy(by)


def grouped_density(df: DataFrame, value: str, by: str, points: int = 100) -> DataFrame:
    """(group, idx, x, density): per-group Gaussian density on a grid reaching 2 bandwidths past the data."""
    x = F.col(value).cast("double")
    rows = df.where(F.col(by).isNotNull() & x.isNotNull()).select(F.col(by), x.alias("v"))
    stats = rows.groupBy(by).agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
                                 F.min("v").alias("vmin"), F.max("v").alias("vmax"))
    stats = (stats.where((F.col("n") >= 2) & (F.col("s") > 0))
             .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
             .withColumn("start", F.col("vmin") - 2 * F.col("h")).withColumn("stop", F.col("vmax") + 2 * F.col("h")))
    weights = rows.groupBy(by, "v").agg(F.count(F.lit(1)).alias("w"))
    idx = F.col("idx")
    contrib = (weights.join(broadcast_if_small(stats), by)
               .select(by, "v", "w", "n", "h", "start", "stop",
                       F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("idx"))
               .withColumn("x", _grid_x(F.col("start"), F.col("stop"), idx.cast("double"), points))
               .withColumn("k", F.col("w") * F.exp(-F.pow((F.col("x") - F.col("v")) / F.col("h"), 2) / 2.0)))
    return (contrib.groupBy(by, "idx", "x", "n", "h").agg(F.sum("k").alias("s"))
            .select(by, idx.cast("long").alias("idx"), "x",
                    (F.col("s") / (F.col("n") * F.col("h") * F.lit(SQRT_2PI))).alias("density"))
            .orderBy(by, "idx"))
