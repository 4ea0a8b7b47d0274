"""Intermediate tables and the row helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylab.session import run_folder

WORD = r"[^\x20\x09-\x0D]+"


class Workspace:
    """The tables of one run, in a fresh folder below the session's shared checkpoint folder.

    A written table cuts the lineage: a task that is lost later rereads it
    instead of repeating the work before it. Spark also knows its size and can
    choose a join by it.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)
        self.written = 0

    def keep(self, df: DataFrame) -> DataFrame:
        self.written += 1
        path = f"{self.folder}/{self.written:03d}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def text_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def by_batch(rows: DataFrame, work: Callable[[Iterator[dict]], Iterator[dict]], schema: str) -> DataFrame:
    """Apply ``work`` to the column lists of each Arrow batch of a partition; it yields column lists."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    kinds = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for out in work(batch.to_pydict() for batch in batches):
            yield pa.RecordBatch.from_arrays([pa.array(out[f.name], type=f.type) for f in kinds], schema=kinds)

    return rows.mapInArrow(run, schema)
