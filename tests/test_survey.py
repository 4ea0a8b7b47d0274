from pyspark.sql import functions as F

from surveylab.plans import survey
from tests.oracle import assert_same


def test_survey_ingest_matches_sql(spark, sf001):
    assert_same(survey.survey_ingest(spark, sf001), survey.SURVEY_INGEST_SQL, sf001)


def test_remote_ingest_matches_sql(spark, sf001):
    assert_same(survey.remote_survey_ingest(spark, sf001), survey.REMOTE_SURVEY_INGEST_SQL, sf001)


def test_burnout_index_matches_sql(spark, sf001):
    assert_same(survey.burnout_index(spark, sf001), survey.BURNOUT_INDEX_SQL, sf001)


def test_burnout_by_role_matches_sql(spark, sf001):
    assert_same(survey.group_mean_std(spark, sf001), survey.BURNOUT_BY_ROLE_SQL, sf001)


def test_burnout_by_hand(spark):
    from surveylab.operators.burnout import add_burnout
    rows = [(20, "Good", 1, 5, "Increase"), (60, "Poor", 5, 1, "Decrease"),
            (40, "Average", 3, 3, "No Change"), (20, "Good", 1, 5, "Decrease"),
            (60, "Poor", 5, 1, "Increase"), (40, "Unknown", 3, 3, "No Change")]
    df = spark.createDataFrame(rows, "Hours_Worked_Per_Week long, Sleep_Quality string, "
                                     "Social_Isolation_Rating long, Work_Life_Balance_Rating long, "
                                     "Productivity_Change string")
    out = add_burnout(df).select("Burnout_Score", "Burnout_Category").collect()
    scores = [None if r[0] is None else round(r[0], 6) for r in out]
    assert scores == [0.0, 1.0, 0.5, 0.333333, 0.666667, None]
    assert [r[1] for r in out] == ["Low", "High", "Moderate", "Moderate", "Moderate", None]


def test_ingest_rerun_is_idempotent(spark, sf0001):
    first = survey.survey_ingest(spark, sf0001).count()
    again = survey.survey_ingest(spark, sf0001).count()
    raw = spark.read.parquet(f"{sf0001}/wellbeing_responses.parquet")
    assert first == again == raw.select("response_id").distinct().count()
    assert survey.survey_ingest(spark, sf0001).where(F.col("Job_Role") == "software engineer").count() == 0
