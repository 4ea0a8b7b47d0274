"""Projection, filter and ordering operators with checked column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveylab.operators.common import require_columns

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def select_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep and order named columns."""
    require_columns(df, cols)
    return df.select(*cols)


def drop_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Remove named columns; naming an absent column is an error."""
    require_columns(df, cols)
    return df.drop(*cols)


def select_by_type(df: DataFrame, kind: str, exclude: list[str] = (), keep: list[str] = ()) -> DataFrame:
    """The numeric (integer and floating) or categorical (string) columns, in table order.

    ``keep`` columns (such as a key) come first; ``exclude`` names must exist.
    """
    require_columns(df, list(exclude) + list(keep))
    if kind == "numeric":
        kinds = NUMERIC_TYPES
    elif kind == "categorical":
        kinds = (T.StringType,)
    else:
        raise ValueError(f"kind must be numeric or categorical, not {kind!r}")
    chosen = [f.name for f in df.schema.fields
              if isinstance(f.dataType, kinds) and not isinstance(f.dataType, T.BooleanType) and f.name not in exclude and f.name not in keep]
    return df.select(*keep, *chosen)


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    return df.where(predicate)


def top_k(df: DataFrame, by: str, k: int, descending: bool, tiebreak: str) -> DataFrame:
    """First ``k`` rows by ``by`` (nulls last), ties by ``tiebreak`` ascending, with rank 1..k.

    Planned as a per-partition top-k merged once, never a full sort.
    """
    key = F.col(by).desc_nulls_last() if descending else F.col(by).asc_nulls_last()
    chosen = df.orderBy(key, F.col(tiebreak).asc()).limit(k)
    return chosen.withColumn("rank", F.row_number().over(Window.orderBy(key, F.col(tiebreak).asc())).cast("int"))
