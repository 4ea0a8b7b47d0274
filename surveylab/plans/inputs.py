"""The clean inputs shared by the jobs, as lazy DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveylab import schemas
from surveylab.operators.burnout import add_burnout, fit_scaler
from surveylab.operators.ingest import clean_remote, clean_text_columns, clean_wellbeing
from surveylab.sources.tables import read_table


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def wellbeing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean well-being answers, one row per response_id."""
    return clean_wellbeing(read_table(spark, data_dir, "wellbeing_responses"))


def remote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean remote-worker records, one row per record_id."""
    return clean_remote(read_table(spark, data_dir, "remote_worker_survey"))


def burnout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean well-being answers with the burnout index added (scaler fitted on all rows)."""
    raw_rows = read_table(spark, data_dir, "wellbeing_responses")
    scaler = fit_scaler(clean_text_columns(raw_rows, schemas.WELLBEING_LEVELS))
    return add_burnout(clean_wellbeing(raw_rows), scaler)
