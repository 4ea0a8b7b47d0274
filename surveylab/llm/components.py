"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylab.llm.tables import Workspace


def _stars(links: DataFrame, work: Workspace) -> DataFrame:
    """One contraction: every node's links move to its smallest neighbour. Links are (a, b) with a > b."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
    larger = work.keep(larger)
    least = larger.groupBy("a").agg(F.min("b").alias("m"))
    smaller = larger.join(least, "a")
    moved = smaller.filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return work.keep(least.select("a", F.col("m").alias("b")).union(moved).distinct())


def components(links: DataFrame, work: Workspace) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that has a link.

    ``links`` has two integer columns. Counts and joins are spread over the
    nodes; a node with very many links is pre-aggregated and its join split.
    The number of rounds grows with the logarithm of the longest chain.
    """
    a, b = links.columns
    now = work.keep(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b").distinct()
    )
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, now = state, _stars(now, work)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
