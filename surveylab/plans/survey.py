"""Ingest and burnout jobs over the well-being and remote-worker surveys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylab.plans import inputs
from surveylab.plans.sqltext import BURNOUT_CTE, CLEAN_REMOTE_CTE, CLEAN_WELLBEING_CTE
from surveylab.session import run_folder


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` (replacing it) and return the written table.

    Overwrite makes a rerun after a stop idempotent: the folder ends with
    exactly one copy of the rows.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def survey_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the well-being export: one typed row per distinct response_id, written out."""
    clean = inputs.wellbeing(spark, data_dir)
    return write_table(clean, f"{run_folder(spark, 'survey_ingest')}/clean")


def remote_survey_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the remote-worker export: one typed row per distinct record_id, written out."""
    clean = inputs.remote(spark, data_dir)
    return write_table(clean, f"{run_folder(spark, 'remote_survey_ingest')}/clean")


BURNOUT_COLUMNS = ["response_id", "Employee_ID", "Stress_Level", "Job_Role", "Industry",
                   "Hours_Worked_Per_Week", "Sleep_Quality", "Social_Isolation_Rating",
                   "Work_Life_Balance_Rating", "Productivity_Change", "Emotional_Exhaustion",
                   "Depersonalization", "Reduced_Personal_Accomplishment", "Burnout_Score",
                   "Burnout_Category"]


def burnout_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched survey: burnout dimensions, score and category per answer, written out."""
    enriched = inputs.burnout(spark, data_dir).select(*BURNOUT_COLUMNS)
    return write_table(enriched, f"{run_folder(spark, 'burnout_index')}/enriched")


def burnout_by_role(burnout_rows: DataFrame) -> DataFrame:
    """Mean and sample std of Burnout_Score per job role, highest mean first."""
    return (burnout_rows.where(F.col("Job_Role").isNotNull())
            .groupBy("Job_Role")
            .agg(F.count("Burnout_Score").alias("n"),
                 F.avg("Burnout_Score").alias("mean"),
                 F.stddev_samp("Burnout_Score").alias("std"))
            .orderBy(F.col("mean").desc_nulls_last(), F.col("Job_Role")))


def group_mean_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which job roles carry the highest burnout: n, mean and sample std per role."""
    return burnout_by_role(inputs.burnout(spark, data_dir))


SURVEY_INGEST_SQL = f"WITH {CLEAN_WELLBEING_CTE} SELECT * FROM clean"
REMOTE_SURVEY_INGEST_SQL = f"WITH {CLEAN_REMOTE_CTE} SELECT * FROM clean_remote"
BURNOUT_INDEX_SQL = f"WITH {BURNOUT_CTE} SELECT {', '.join(BURNOUT_COLUMNS)} FROM scored"
BURNOUT_BY_ROLE_SQL = (
    f"WITH {BURNOUT_CTE} SELECT Job_Role, CAST(count(Burnout_Score) AS BIGINT) AS n, "
    "avg(Burnout_Score) AS mean, stddev_samp(Burnout_Score) AS std FROM scored "
    "WHERE Job_Role IS NOT NULL GROUP BY Job_Role ORDER BY mean DESC NULLS LAST, Job_Role"
)
