"""Read survey tables with a declared schema, after checking their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from surveylab import schemas


class SchemaError(ValueError):
    """A table lacks a required column or carries it with another type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def validate_columns(found: T.StructType, declared: T.StructType, required: list[str],
                     table: str) -> None:
    """Fail early when a declared column is absent or has another type."""
    have = {f.name: f.dataType for f in found.fields}
    missing = [f.name for f in declared.fields if f.name not in have]
    if missing:
        raise SchemaError(f"{table}: missing columns {missing}")
    wrong = [f.name for f in declared.fields
             if have[f.name].simpleString() != f.dataType.simpleString()]
    if wrong:
        raise SchemaError(f"{table}: columns with unexpected types {wrong}")
    absent = [c for c in required if c not in have]
    if absent:
        raise SchemaError(f"{table}: missing required columns {absent}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    The file schema is checked first (a metadata-only read), then the table is
    read with the declared schema so that later stages never see inferred types.
    """
    declared = schemas.TABLES[name]
    path = table_path(data_dir, name)
    validate_columns(spark.read.parquet(path).schema, declared, schemas.REQUIRED[name], name)
    return spark.read.schema(declared).parquet(path)


def read_parquet_stream(spark: SparkSession, path: str, name: str, max_files: int | None = None):
    """Read a table folder as a stream of arriving files, with its declared schema."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)
