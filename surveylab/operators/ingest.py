"""Cleaning of raw survey exports into one typed row per answer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveylab import schemas
from surveylab.functions.text import canonical, clean_text, title_case


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``.

    Re-delivered rows are exact copies, so any representative is right; the
    aggregate is partial per partition before the shuffle on ``key``.
    """
    return df.dropDuplicates([key])


def clean_text_columns(df: DataFrame, levels: dict[str, list[str]],
                       title: tuple[str, ...] = ()) -> DataFrame:
    """Trim every text column and null missing tokens; canonicalise known levels.

    Columns in ``levels`` are matched case-insensitively to their canonical
    spelling (other values become null); columns in ``title`` are put in
    title case; all other text keeps its case.
    """
    out = {}
    for field in df.schema.fields:
        if not isinstance(field.dataType, T.StringType):
            continue
        value = clean_text(F.col(field.name))
        if field.name in levels:
            value = canonical(value, levels[field.name])
        elif field.name in title:
            value = title_case(value)
        out[field.name] = value
    return df.withColumns(out)


def clean_wellbeing(raw: DataFrame) -> DataFrame:
    """One clean row per distinct ``response_id`` of the well-being survey."""
    return clean_text_columns(distinct_by_key(raw, "response_id"), schemas.WELLBEING_LEVELS)


def clean_remote(raw: DataFrame) -> DataFrame:
    """One clean row per distinct ``record_id`` of the remote-worker survey."""
    return clean_text_columns(distinct_by_key(raw, "record_id"), schemas.REMOTE_LEVELS,
                              title=("Country",))
