"""Reporting jobs: risk lookups, rollups, dashboards, answer changes, arrival lags, approximate counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylab.functions.times import utc_month
from surveylab.operators import reports
from surveylab.plans import inputs
from surveylab.plans.sqltext import BURNOUT_CTE, CLEAN_WELLBEING_CTE


def role_risk_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored answer with its job role's characteristics, relevant variables and risk type."""
    df = reports.enrich(inputs.burnout(spark, data_dir), inputs.raw(spark, data_dir, "role_risk"), "Job_Role")
    return df.select("response_id", "Job_Role", "Burnout_Score", "characteristics", "variables", "risk")


def industry_risk_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored answer with its industry's characteristics, dominant variables and stress pattern."""
    df = reports.enrich(inputs.burnout(spark, data_dir), inputs.raw(spark, data_dir, "industry_risk"), "Industry")
    return df.select("response_id", "Industry", "Burnout_Score", "characteristics", "variables", "pattern")


def role_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stress and burnout per documented job role next to its risk type."""
    return reports.role_report(inputs.burnout(spark, data_dir), inputs.raw(spark, data_dir, "role_risk"))


def stress_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and mean burnout by role and industry with subtotals and a total."""
    return reports.stress_rollup(inputs.burnout(spark, data_dir))


def org_wellbeing_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-organisation well-being summary over each employee's latest answer."""
    return reports.org_dashboard(reports.latest_answers(inputs.burnout(spark, data_dir)))


def employee_stress_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes in stress and balance between consecutive answers of the same employee."""
    return reports.consecutive_changes(inputs.wellbeing(spark, data_dir))


def arrival_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late answers arrive, per source table and submission day."""
    well = inputs.raw(spark, data_dir, "wellbeing_responses").dropDuplicates(["response_id"])
    remote = inputs.raw(spark, data_dir, "remote_worker_survey").dropDuplicates(["record_id"])
    return (reports.arrival_lags(well, "wellbeing_responses")
            .unionByName(reports.arrival_lags(remote, "remote_worker_survey")))


def approx_distinct_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct responding employees per organisation and month."""
    raw = inputs.raw(spark, data_dir, "wellbeing_responses")
    df = raw.select("org_id", utc_month(F.col("submitted_at")).alias("month"), "Employee_ID")
    return reports.approx_distinct(df, ["org_id", "month"], "Employee_ID").withColumnRenamed(
        "approx_value", "approx_employees")


def approx_burnout_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of the burnout score per organisation."""
    return reports.approx_quantiles(inputs.burnout(spark, data_dir), "org_id", "Burnout_Score",
                                    [0.25, 0.5, 0.75, 0.9])


def request_employee_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of scoring requests per client whose employee was surveyed."""
    req = inputs.raw(spark, data_dir, "scoring_requests").dropDuplicates(["request_id"])
    survey = inputs.raw(spark, data_dir, "remote_worker_survey").dropDuplicates(["record_id"])
    return reports.known_share(req.select("client", "Employee_ID"), survey, "client", "Employee_ID")


# ---------------------------------------------------------------- reference SQL

ROLE_RISK_LOOKUP_SQL = (f"WITH {BURNOUT_CTE} SELECT response_id, s.Job_Role, Burnout_Score, characteristics, variables, "
                        "risk FROM scored s LEFT JOIN role_risk r ON r.Job_Role = s.Job_Role")

INDUSTRY_RISK_LOOKUP_SQL = (f"WITH {BURNOUT_CTE} SELECT response_id, s.Industry, Burnout_Score, characteristics, "
                            "variables, pattern FROM scored s LEFT JOIN industry_risk r ON r.Industry = s.Industry")

ROLE_RISK_REPORT_SQL = (
    f"WITH {BURNOUT_CTE}, st AS (SELECT Job_Role, count(*) AS n, count(Stress_Level) AS ns, "
    "count(*) FILTER (WHERE Stress_Level = 'High') AS nh, avg(Burnout_Score) AS mean_burnout FROM scored "
    "WHERE Job_Role IS NOT NULL GROUP BY 1) "
    "SELECT r.Job_Role, r.risk, CAST(coalesce(n, 0) AS BIGINT) AS n, CASE WHEN ns > 0 THEN nh / ns::DOUBLE END "
    "AS share_high_stress, mean_burnout FROM role_risk r LEFT JOIN st ON st.Job_Role = r.Job_Role")

STRESS_ROLLUP_SQL = (
    f"WITH {BURNOUT_CTE} SELECT CASE grouping(Job_Role, Industry) WHEN 0 THEN 'role_industry' WHEN 1 THEN 'role' "
    "WHEN 2 THEN 'industry' ELSE 'all' END AS level, Job_Role, Industry, CAST(count(*) AS BIGINT) AS n, "
    "CAST(count(*) FILTER (WHERE Stress_Level = 'High') AS BIGINT) AS n_high, "
    "count(*) FILTER (WHERE Stress_Level = 'High') / count(*)::DOUBLE AS share_high, avg(Burnout_Score) AS mean_burnout "
    "FROM scored GROUP BY CUBE (Job_Role, Industry)")


def _share_sql(cond: str, base: str) -> str:
    return f"CASE WHEN count({base}) > 0 THEN count(*) FILTER (WHERE {cond}) / count({base})::DOUBLE END"


ORG_WELLBEING_DASHBOARD_SQL = (
    f"WITH {BURNOUT_CTE}, l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Employee_ID "
    "ORDER BY submitted_at DESC, response_id DESC) AS rn FROM scored) WHERE rn = 1) "
    "SELECT org_id, CAST(count(DISTINCT Employee_ID) AS BIGINT) AS employees, avg(Burnout_Score) AS mean_burnout, "
    f"{_share_sql(chr(39).join(['Burnout_Category = ', 'High', '']), 'Burnout_Score')} AS share_high_burnout, "
    f"{_share_sql(chr(39).join(['Stress_Level = ', 'High', '']), 'Stress_Level')} AS share_high_stress, "
    "avg(Work_Life_Balance_Rating) AS mean_balance, "
    f"{_share_sql(chr(39).join(['Work_Location = ', 'Remote', '']), 'Work_Location')} AS share_remote FROM l GROUP BY org_id")

EMPLOYEE_STRESS_CHANGES_SQL = (
    f"WITH {CLEAN_WELLBEING_CTE}, w AS (SELECT Employee_ID, response_id, submitted_at, Stress_Level, "
    "Work_Life_Balance_Rating, lag(response_id) OVER o AS previous_response_id, lag(submitted_at) OVER o AS prev_at, "
    "lag(Stress_Level) OVER o AS stress_from, lag(Work_Life_Balance_Rating) OVER o AS prev_balance FROM clean "
    "WINDOW o AS (PARTITION BY Employee_ID ORDER BY submitted_at, response_id)) "
    "SELECT Employee_ID, response_id, previous_response_id, "
    "CAST(floor((epoch_us(submitted_at) - epoch_us(prev_at)) / 86400000000.0) AS BIGINT) AS days_between, "
    "stress_from, Stress_Level AS stress_to, Work_Life_Balance_Rating - prev_balance AS balance_change "
    "FROM w WHERE previous_response_id IS NOT NULL")


def _lag_sql(table: str, key: str) -> str:
    return (f"SELECT '{table}' AS source, CAST(submitted_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS n, "
            "CAST(count(*) FILTER (WHERE late) AS BIGINT) AS n_late, quantile_cont(lag::DOUBLE, 0.5) AS median_lag, "
            "quantile_cont(lag::DOUBLE, 0.95) AS p95_lag, CAST(max(lag) AS BIGINT) AS max_lag FROM "
            f"(SELECT submitted_at, epoch(date_trunc('second', received_at))::BIGINT - "
            f"epoch(date_trunc('second', submitted_at))::BIGINT AS lag, "
            f"received_at - submitted_at > INTERVAL 86400 SECOND AS late "
            f"FROM (SELECT DISTINCT ON ({key}) * FROM {table})) GROUP BY 1, 2")


ARRIVAL_LAG_REPORT_SQL = _lag_sql("wellbeing_responses", "response_id") + " UNION ALL " + _lag_sql(
    "remote_worker_survey", "record_id")

APPROX_DISTINCT_EMPLOYEES_SQL = (
    "SELECT org_id, CAST(date_trunc('month', submitted_at) AS DATE) AS month, "
    "CAST(count(DISTINCT Employee_ID) AS BIGINT) AS approx_employees FROM wellbeing_responses GROUP BY 1, 2")

REQUEST_EMPLOYEE_MATCH_SQL = (
    "WITH r AS (SELECT DISTINCT ON (request_id) * FROM scoring_requests), "
    "k AS (SELECT DISTINCT Employee_ID FROM remote_worker_survey) "
    "SELECT client, CAST(count(*) AS BIGINT) AS requests, CAST(count(k.Employee_ID) AS BIGINT) AS known, "
    "CAST(count(*) - count(k.Employee_ID) AS BIGINT) AS unknown, count(k.Employee_ID) / count(*)::DOUBLE AS share_known "
    "FROM r LEFT JOIN k USING (Employee_ID) GROUP BY client")
