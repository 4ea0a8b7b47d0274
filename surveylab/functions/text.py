"""Text cleaning expressions: trimming, missing tokens, canonical levels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from surveylab.schemas import MISSING_TOKENS


def strip(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.trim(col, F.lit(" \t\n\x0b\f\r"))


def null_tokens(col: Column, tokens: list[str] = MISSING_TOKENS) -> Column:
    """Null a value that is one of the missing-value tokens (compared exactly)."""
    return F.when(~col.isin(*tokens), col)


def clean_text(col: Column, tokens: list[str] = MISSING_TOKENS) -> Column:
    """Trim, then null missing-value tokens."""
    return null_tokens(strip(col), tokens)


def canonical(col: Column, levels: list[str]) -> Column:
    """Match ``col`` case-insensitively against ``levels``; other values become null.

    A literal map from lower-case spelling to canonical spelling keeps the
    lookup inside generated code.
    """
    pairs = []
    for level in levels:
        pairs += [F.lit(level.lower()), F.lit(level)]
    return F.try_element_at(F.create_map(*pairs), F.lower(col))


def title_case(col: Column) -> Column:
    """Upper-case the first letter of every word, lower-case the rest."""
    return F.initcap(col)
