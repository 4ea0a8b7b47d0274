"""Prepare a training corpus: rank, deduplicate, decontaminate, mix and tokenise the documents.

Each stage is a function of (spark, docs, folder) and sees what the stage
before it wrote. The folder holds the tables that stages need besides.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from surveylab.llm import decontamination, mixing, ngram_join, quality, tokens
from surveylab.llm.tables import Workspace, documents


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return quality.good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents linked by shared word 5-grams, keep the one with the smallest id."""
    return ngram_join.without_near_copies(docs)


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.without_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents until each source has its share of words."""
    return mixing.mix_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the ids of all documents to token files; returns each document's place in them."""
    return tokens.token_digests(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("benchmark decontamination", drop_leaked),
    ("mixing sources to target weights", mix),
    ("token-ID output", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage reads it."""
    work, docs = Workspace(spark, "corpus_pipeline"), documents(spark, folder)
    for _, stage in STAGES[:-1]:
        docs = work.keep(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
