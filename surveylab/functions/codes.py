"""Coding expressions: ordinal maps, fixed bins, products, hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ordinal(col: Column, mapping: dict[str, int]) -> Column:
    """Code a text answer by ``mapping``; unmapped values and nulls give null."""
    pairs = []
    for key, code in mapping.items():
        pairs += [F.lit(key), F.lit(int(code)).cast("long")]
    return F.try_element_at(F.create_map(*pairs), col)


def right_closed_bin(col: Column, edges: list[float], include_lowest: bool = False) -> Column:
    """Bin number of ``col`` for right-closed bins (a, b], numbered from 0.

    A value at or below the first edge, above the last one, or null gives
    null, the way ``pandas.cut`` behaves; with ``include_lowest`` the first
    edge itself falls in bin 0.
    """
    expr = None
    for i in range(len(edges) - 1):
        low = (col >= F.lit(edges[i])) if (i == 0 and include_lowest) else (col > F.lit(edges[i]))
        cond = low & (col <= F.lit(edges[i + 1]))
        expr = F.when(cond, F.lit(i).cast("long")) if expr is None else expr.when(cond, F.lit(i).cast("long"))
    return expr


def product(a: Column, b: Column) -> Column:
    """Product of two answers; null when either factor is null."""
    return a * b


def bool_to_int(col: Column) -> Column:
    """1 for true, 0 for false, null for null."""
    return col.cast("long")


def key_hash(key: Column, seed: int, purpose: str) -> Column:
    """A 60-bit non-negative hash of ``seed:purpose:key``.

    The first 15 hex digits of an MD5, so the order it gives does not depend
    on partitioning and other engines can reproduce it.
    """
    text = F.concat(F.lit(f"{seed}:{purpose}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")
