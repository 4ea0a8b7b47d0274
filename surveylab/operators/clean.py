"""Cleaning operators: mode imputation, whole-row dedup, IQR capping, level lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveylab.operators.common import require_columns, scalar_row


def column_modes(df: DataFrame, cols: list[str]) -> dict:
    """Commonest non-null value per column, ties to the smallest; one aggregate."""
    require_columns(df, cols)
    row = scalar_row(df, *[F.mode(F.col(c), True).alias(f"m{i}") for i, c in enumerate(cols)])
    return {c: row[f"m{i}"] for i, c in enumerate(cols)}


def impute_mode(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace nulls in ``cols`` by each column's mode; a column with no values stays null."""
    modes = column_modes(df, cols)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(m)) for c, m in modes.items() if m is not None})


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Keep one row of each group of rows equal in every column (nulls equal)."""
    return df.dropDuplicates()


def iqr_fences(df: DataFrame, col: str, k: float = 1.5) -> tuple[float | None, float | None]:
    """Fences Q1 - k IQR and Q3 + k IQR from exact interpolated quartiles."""
    q = scalar_row(df, F.percentile(F.col(col).cast("double"), F.array(F.lit(0.25), F.lit(0.75))).alias("q"))["q"]
    if q is None:
        return None, None
    q1, q3 = q
    return q1 - k * (q3 - q1), q3 + k * (q3 - q1)


def cap_outliers_iqr(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Clip ``col`` to its IQR fences as a double; nulls stay null and no row is removed."""
    lo, hi = iqr_fences(df, col, k)
    x = F.col(col).cast("double")
    if lo is None:
        return df.withColumn(col, x)
    return df.withColumn(col, F.when(x < F.lit(lo), F.lit(lo)).when(x > F.lit(hi), F.lit(hi)).otherwise(x))


def category_levels(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, level, code): distinct non-null values per column in binary order, coded from 0.

    The window runs per column over distinct levels only.
    """
    require_columns(df, cols)
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level")) for c in cols])
    levels = df.select(F.inline(pairs)).where(F.col("level").isNotNull()).distinct()
    order = Window.partitionBy("column").orderBy("level")
    return levels.withColumn("code", (F.row_number().over(order) - 1).cast("long"))


def levels_of(df: DataFrame, col: str) -> list[str]:
    """Sorted distinct non-null values of one low-cardinality column, for freezing an encoding."""
    rows = df.where(F.col(col).isNotNull()).select(F.col(col).cast("string").alias("v")).distinct().collect()
    return sorted((r["v"] for r in rows), key=lambda s: s.encode("utf-8"))
