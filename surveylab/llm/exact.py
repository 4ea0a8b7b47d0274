"""Exact duplicates by block naming: equal texts, and only those, get one integer identity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylab.llm.tables import Workspace, documents, text_or_empty

BLOCK_CHARS = 4096
SPACES = r"[\x20\x09-\x0D]+"


def name_repeated(parts: DataFrame, work: Workspace) -> DataFrame:
    """Replace the parts of each row by integer names; rows with a part that occurs once drop out.

    ``parts`` has ``row``, ``at`` and ``part``; repeated rows share their ``row``. Parts that occur at least twice
    are sorted and numbered, so equal parts share a name and different parts
    never do. A row holding a part that nothing else has is unique and needs no
    name. Repeats are counted before the shuffle, so a part that a third of all
    rows hold costs one record per task, and the join splits its partition.
    """
    repeated = parts.groupBy("part").agg(F.count("*").alias("n")).filter("n > 1").select("part")
    names = work.keep(
        work.keep(repeated).repartitionByRange("part").sortWithinPartitions("part")
        .withColumn("name", F.monotonically_increasing_id())
    )
    named = parts.join(names, "part", "left").select("row", "at", "name")
    return work.keep(
        named.groupBy("row")
        .agg(F.min(F.col("name").isNotNull()).alias("shared"), F.sort_array(F.collect_set(F.struct("at", "name"))).alias("names"))
        .filter("shared")
        .select("row", F.col("names.name").alias("names"))
    )


def text_identities(texts: DataFrame, work: Workspace, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``row``, ``level`` and ``name`` of each text that may have an equal one.

    ``texts`` has ``row`` and ``text``. Each text is cut into blocks of
    ``block_chars`` characters. Blocks get integer names, then adjacent names
    are paired and the pairs named, until one name stands for the whole text.
    Two texts are equal exactly when level and name agree. The number of
    passes is the logarithm of the longest text's blocks.
    """
    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    blocks = F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(blocks)
    rows = name_repeated(texts.select("row", F.posexplode(blocks).alias("at", "part")), work)
    level, done = 0, []
    while True:
        done.append(rows.filter(F.size("names") == 1).select("row", F.lit(level).alias("level"), F.col("names")[0].alias("name")))
        rest = rows.filter(F.size("names") > 1)
        if rest.isEmpty():
            break
        pairs = F.transform(
            F.sequence(F.lit(0), F.size("names") - 1, F.lit(2)),
            lambda i: F.struct(F.get("names", i).alias("left"), F.coalesce(F.get("names", i + 1), F.lit(-1)).alias("right")),
        )
        rows = name_repeated(rest.select("row", F.posexplode(pairs).alias("at", "part")), work)
        level += 1
    identities = done[0]
    for more in done[1:]:
        identities = identities.unionByName(more)
    return identities


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document: which document of its group of equal texts stays, and the group's size.

    Texts are equal when identical after each run of ASCII white space became
    one space; a null text counts as empty. The smallest ``key`` stays, null
    keys come last, and of repeated rows with one key a single row stays.
    Other columns are ignored; an empty table gives an empty result.
    """
    work = Workspace(docs.sparkSession, "exact_duplicates")
    plain = F.regexp_replace(text_or_empty(text), SPACES, " ")
    texts = docs.select(F.col(key).alias("doc_id"), plain.alias("text"))
    # The row's address in later joins. Only the block names decide which texts are equal.
    address = F.struct("doc_id", F.unhex(F.sha2("text", 256)).alias("digest")).alias("row")
    rows = work.keep(texts.select(address).withColumn("order", F.monotonically_increasing_id()))
    named = work.keep(rows.join(text_identities(texts.select(address, "text"), work, block_chars), "row", "left"))
    first = F.min(F.struct(F.col("row.doc_id").isNull().alias("no_key"), F.col("row.doc_id").alias("doc_id"), "order"))
    groups = work.keep(
        named.filter("name is not null").groupBy("level", "name").agg(first.alias("first"), F.count("*").alias("size"))
    )
    alone = F.col("first").isNull()
    return named.join(groups, ["level", "name"], "left").select(
        F.col("row.doc_id").alias("doc_id"),
        F.when(alone, F.col("row.doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("first.order") == F.col("order"))).alias("kept"),
        F.lower(F.hex("row.digest")).alias("text_sha256"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents by equal text and mark the one of each group that stays."""
    return exact_duplicates(documents(spark, folder))
