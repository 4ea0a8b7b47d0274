"""Reproducible train/test splits and stratified folds.

Rows are ordered by ``(md5(seed:purpose:key), key)``, which depends only on
the seed and the key, never on partitioning or arrival order. Ranks within a
class come from bucketed running counts: the hash's top bits cut a class into
buckets, the bucket sizes are totalled, and the window runs inside buckets,
so no task ever holds a whole class.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylab.functions.codes import key_hash
from surveylab.operators.running import bucketed_running_sum

HASH_BITS = 60
# Target number of rows per hash bucket when ranking.
ROWS_PER_BUCKET = 200_000


def bucket_bits(n: int) -> int:
    """Bits of the hash used as bucket id, so buckets hold about ROWS_PER_BUCKET rows."""
    if n <= ROWS_PER_BUCKET:
        return 0
    return math.ceil(math.log2(n / ROWS_PER_BUCKET))


def hash_rank(df: DataFrame, key: str, seed: int, purpose: str, groups: list[str], n_hint: int) -> DataFrame:
    """Add ``_rank`` (1-based) within ``groups`` in the order of the seeded key hash."""
    bits = bucket_bits(n_hint)
    h = key_hash(F.col(key), seed, purpose)
    hashed = df.withColumn("_h", h).withColumn("_one", F.lit(1))
    bucket = F.shiftright(F.col("_h"), HASH_BITS - bits) if bits else F.lit(0)
    ranked = bucketed_running_sum(hashed, groups, bucket, [F.col("_h"), F.col(key)], ["_one"])
    return ranked.withColumnRenamed("cum__one", "_rank").drop("_h", "_one")


def test_count(n: int, test_size: float) -> int:
    """Rows in the test set: ceil(test_size x n)."""
    return int(math.ceil(test_size * n))


def random_split(df: DataFrame, key: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` ('train' or 'test'): exactly ceil(test_size x n) test rows, chosen by key hash."""
    n = df.count()
    k = test_count(n, test_size)
    ranked = hash_rank(df, key, seed, "split", [], n)
    return ranked.withColumn("split", F.when(F.col("_rank") <= k, "test").otherwise("train")).drop("_rank")


def class_quotas(counts: dict, n_test: int) -> dict:
    """Share ``n_test`` among classes by largest remainder of the proportional shares.

    Ties go to the larger class, then to the smaller label.
    """
    n = sum(counts.values())
    if n == 0:
        return {}
    ideal = {c: Fraction(n_test * m, n) for c, m in counts.items()}
    quota = {c: int(math.floor(v)) for c, v in ideal.items()}
    left = n_test - sum(quota.values())
    order = sorted(counts, key=lambda c: (-(ideal[c] - quota[c]), -counts[c], (c is None, c)))
    for c in order[:left]:
        quota[c] += 1
    return quota


def stratified_split(df: DataFrame, key: str, label: str, test_size: float, seed: int = 42) -> DataFrame:
    """Add ``split`` keeping the label's class proportions in the test set."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    quotas = class_quotas(counts, test_count(n, test_size))
    ranked = hash_rank(df, key, seed, "split", [label], max(counts.values(), default=0))
    quota = _lookup(F.col(label), quotas)
    return ranked.withColumn("split", F.when(F.col("_rank") <= quota, "test").otherwise("train")).drop("_rank")


def stratified_folds(df: DataFrame, key: str, label: str, k: int, seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..k-1: within each class, folds differ in size by at most one row."""
    n_hint = df.groupBy(label).count().agg(F.max("count")).first()[0] or 0
    ranked = hash_rank(df, key, seed, "folds", [label], n_hint)
    return ranked.withColumn("fold", F.pmod(F.col("_rank") - 1, F.lit(k)).cast("int")).drop("_rank")


def ordered_folds(df: DataFrame, key: str, label: str, k: int) -> DataFrame:
    """Unshuffled stratified folds: within each class, rows in key order are dealt round-robin.

    The running count is bucketed by key range (quantile cut points of the
    key), so no task holds a whole class.
    """
    n_hint = df.groupBy(label).count().agg(F.max("count")).first()[0] or 0
    bits = bucket_bits(n_hint)
    if bits:
        cuts = df.approxQuantile(key, [i / 2 ** bits for i in range(1, 2 ** bits)], 0.001)
        bucket = F.lit(0)
        for cut in sorted(set(cuts)):
            bucket = bucket + F.when(F.col(key) > F.lit(cut), 1).otherwise(0)
    else:
        bucket = F.lit(0)
    ranked = bucketed_running_sum(df.withColumn("_one", F.lit(1)), [label], bucket, [F.col(key)], ["_one"])
    return ranked.withColumn("fold", F.pmod(F.col("cum__one") - 1, F.lit(k)).cast("int")).drop("cum__one", "_one")


def _lookup(col: Column, values: dict) -> Column:
    expr = None
    for c, v in values.items():
        cond = col.isNull() if c is None else (col == F.lit(c))
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr.otherwise(F.lit(0)) if expr is not None else F.lit(0)


def split_distribution(df: DataFrame, label: str) -> DataFrame:
    """(split, label, n, share within the split)."""
    counts = df.groupBy("split", label).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("split").agg(F.sum("n").alias("t"))
    return counts.join(F.broadcast(totals), "split").select("split", label, F.col("n").cast("long"),
                                                            (F.col("n") / F.col("t")).alias("share"))
