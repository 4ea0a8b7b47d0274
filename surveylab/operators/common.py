"""Small helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side table may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking that it has at most ``limit`` rows.

    The count is a cheap action on a small aggregate; above the limit the
    join is left to the planner (sort-merge join with AQE skew handling).
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def require_columns(df: DataFrame, cols) -> None:
    """Fail when a named column does not exist (case-sensitive)."""
    names = set(df.columns)
    absent = [c for c in cols if c not in names]
    if absent:
        raise ValueError(f"columns not in table: {absent}")


def inline_rows(df: DataFrame, structs) -> DataFrame:
    """Turn one aggregate row into many rows: ``structs`` become one row each."""
    return df.select(F.inline(F.array(*structs)))


def scalar_row(df: DataFrame, *aggs):
    """Run one aggregate and return its single row to the driver (statistics only)."""
    return df.agg(*aggs).first()
