"""Running sums without a single-partition window.

A window ordered over a whole group sends the group to one task. Here the
ordering key is cut into ranges, each range is totalled, the (small) table of
range totals gets its offsets, and the window then runs inside each range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveylab.operators.common import broadcast_if_small


def bucketed_running_sum(df: DataFrame, groups: list[str], bucket: Column, order: list[Column],
                         values: list[str], descending_buckets: bool = False) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over rows up to and including this one.

    Rows are ordered within ``groups`` first by ``bucket`` (ascending unless
    ``descending_buckets``) and then by ``order``; ``bucket`` must be
    monotone with ``order`` so that the bucket order agrees with the row order.
    """
    with_bucket = df.withColumn("_bucket", bucket)
    totals = with_bucket.groupBy(*groups, "_bucket").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    border = F.col("_bucket").desc() if descending_buckets else F.col("_bucket").asc()
    prior = Window.partitionBy(*groups).orderBy(border).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, "_bucket", *[F.coalesce(F.sum(f"_t_{v}").over(prior), F.lit(0)).alias(f"_o_{v}")
                                                 for v in values])
    inner = Window.partitionBy(*groups, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = with_bucket.join(broadcast_if_small(offsets), groups + ["_bucket"])
    return joined.select(*df.columns, *[(F.col(f"_o_{v}") + F.sum(v).over(inner)).alias(f"cum_{v}") for v in values])
