"""Mix text sources to target weights with hash thresholds found in nested histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveylab.llm.tables import WORD, Workspace, documents, text_or_empty

BUCKET_BITS = 10
LEVELS = 3
HASH_BITS = 63


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most_repeats: int = 2
) -> DataFrame:
    """Split ``share`` of all words over the sources by weight.

    ``sizes`` has one row per ``source`` with its ``source_size``. Sources take
    the weights in turn, in code-point order with null last. A target stops at
    ``most_repeats`` times its source's size and the excess goes to the others
    by weight. Sources are full in the order of size per weight, so one ordered
    pass over the source rows finds which are.
    """
    everywhere = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    rows = (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
        .withColumn("most", F.col("source_size") * F.lit(float(most_repeats)))
        .withColumn("budget", F.sum("source_size").over(everywhere) * F.lit(share))
    )
    before = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    left = F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    rows = rows.withColumn("full", left * F.col("weight") >= F.col("most") * weight_left)
    rest = F.col("budget") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(everywhere)
    open_weight = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everywhere)
    target = F.when(F.col("full"), F.col("most")).otherwise(rest * F.col("weight") / open_weight)
    return rows.select("source", "source_size", F.least(target, F.col("most")).alias("target"))


def hash_thresholds(sized: DataFrame, targets: DataFrame, work: Workspace) -> DataFrame:
    """Per source: how often all documents are taken, and below which hash once more.

    ``sized`` has ``source``, ``size`` and ``hash`` (63 bits). Words are summed
    by source and leading hash bits; only the bucket in which the budget runs
    out is counted again by its next bits. The last bucket goes in when that
    brings the source nearer to its target.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    cut = work.keep(
        targets.withColumn("repeats", whole.cast("long"))
        .withColumn("want", F.col("target") - F.col("repeats") * F.col("source_size"))
        .withColumn("bucket", F.lit(0).cast("long"))
        .withColumn("within", F.lit(None).cast("long"))
    )
    for level in range(1, LEVELS + 1):
        shift = HASH_BITS - BUCKET_BITS * level
        c, s = cut.alias("c"), sized.alias("s")
        inside = F.col("s.source").eqNullSafe(F.col("c.source")) & (
            F.shiftright("s.hash", shift + BUCKET_BITS) == F.col("c.bucket")
        )
        sums = (
            s.join(c, inside)
            .groupBy("s.source", "c.want", F.shiftright("s.hash", shift).alias("next"))
            .agg(F.sum("s.size").alias("words"))
        )
        upto = Window.partitionBy("source").orderBy("next")
        edge = (
            sums.withColumn("upto", F.sum("words").over(upto))
            .filter(F.col("upto") > F.col("want"))
            .groupBy("source")
            .agg(F.min(F.struct("next", "words", (F.col("want") - F.col("upto") + F.col("words")).alias("want"))).alias("e"))
            .alias("e")
        )
        found = F.col("e.e").isNotNull()
        cut = work.keep(
            c.join(edge, F.col("c.source").eqNullSafe(F.col("e.source")), "left").select(
                "c.source", "c.source_size", "c.target", "c.repeats",
                F.when(found, F.col("e.e.want")).otherwise(F.col("c.want")).alias("want"),
                F.when(found, F.col("e.e.next")).otherwise(F.shiftleft("c.bucket", BUCKET_BITS)).alias("bucket"),
                F.col("e.e.words").alias("within"),
            )
        )
    nearer = F.coalesce(F.col("within") - F.col("want") < F.col("want"), F.lit(False)).cast("long")
    below = F.shiftleft(F.col("bucket") + nearer, HASH_BITS - BUCKET_BITS * LEVELS)
    return work.keep(cut.select("source", "source_size", "target", "repeats", below.alias("below")))


def _sized(docs: DataFrame, key: str, text: str, source: str) -> DataFrame:
    body = text_or_empty(text)
    return docs.select(
        F.col(key).alias("key"),
        F.col(source).alias("source"),
        F.regexp_count(body, F.lit(WORD)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.col(key), body), 1).alias("hash"),
    )


def plan_mix(docs: DataFrame, work: Workspace, key="doc_id", text="text", source="source", **mix) -> tuple[DataFrame, DataFrame]:
    """The counted documents (``key``, ``source``, ``size``, ``hash``) and the thresholds of their sources."""
    sized = work.keep(_sized(docs, key, text, source))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return sized, hash_thresholds(sized, source_targets(sizes, **mix), work)


def mix_report(docs: DataFrame, **columns) -> DataFrame:
    """One row per document: its words, its source's words and target, and the words the mix takes.

    Null texts have no words. Rows of a source without words take nothing.
    Repeated rows count as documents of their own but share one hash, so they
    are taken alike. An empty table gives an empty result.
    """
    sized, cuts = plan_mix(docs, Workspace(docs.sparkSession, "mixing"), **columns)
    d, c = sized.alias("d"), cuts.alias("c")
    copies = F.col("c.repeats") + (F.col("d.hash") < F.col("c.below")).cast("long")
    return d.join(c, F.col("d.source").eqNullSafe(F.col("c.source"))).select(
        F.col("d.key").alias("doc_id"), "d.size", "c.source_size", "c.target", (F.col("d.size") * copies).alias("taken"), "d.source"
    )


def mix_documents(docs: DataFrame, key="doc_id", text="text", source="source", **mix) -> DataFrame:
    """The mixed corpus: rows of ``docs`` with all their columns, repeated as often as the mix takes them."""
    _, cuts = plan_mix(docs, Workspace(docs.sparkSession, "mixing"), key, text, source, **mix)
    c = cuts.select(F.col("source").alias("_mix_source"), F.col("repeats").alias("_mix_repeats"), F.col("below").alias("_mix_below"))
    hashed = F.shiftrightunsigned(F.xxhash64(F.col(key), text_or_empty(text)), 1)
    copies = F.col("_mix_repeats") + (hashed < F.col("_mix_below")).cast("long")
    return (
        docs.join(c, F.col(source).eqNullSafe(F.col("_mix_source")))
        .withColumn("_mix_copy", F.explode(F.array_repeat(F.lit(0), copies.cast("int"))))
        .select(*[docs[name] for name in docs.columns])
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from each document when sources weigh 5, 2, 1 in turn and share 150% of all words."""
    return mix_report(documents(spark, folder))
