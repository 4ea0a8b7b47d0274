import pytest
from pyspark.sql import functions as F

from surveylab.operators.reports import approx_distinct
from surveylab.plans import reports as R
from tests.oracle import assert_same, duck

CASES = [
    (R.role_risk_lookup, R.ROLE_RISK_LOOKUP_SQL), (R.industry_risk_lookup, R.INDUSTRY_RISK_LOOKUP_SQL),
    (R.role_risk_report, R.ROLE_RISK_REPORT_SQL), (R.stress_rollup, R.STRESS_ROLLUP_SQL),
    (R.org_wellbeing_dashboard, R.ORG_WELLBEING_DASHBOARD_SQL),
    (R.employee_stress_changes, R.EMPLOYEE_STRESS_CHANGES_SQL), (R.arrival_lag_report, R.ARRIVAL_LAG_REPORT_SQL),
    (R.approx_distinct_employees, R.APPROX_DISTINCT_EMPLOYEES_SQL),
    (R.request_employee_match, R.REQUEST_EMPLOYEE_MATCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_reports_match_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_reports_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_approx_quantiles_within_rank_error(spark, sf001):
    got = R.approx_burnout_quantiles(spark, sf001).toPandas()
    from surveylab.plans.sqltext import BURNOUT_CTE
    con = duck(sf001)
    scores = con.execute(f"WITH {BURNOUT_CTE} SELECT org_id, Burnout_Score FROM scored "
                         "WHERE Burnout_Score IS NOT NULL").df()
    groups = scores.groupby("org_id")["Burnout_Score"]
    for row in got.itertuples(index=False):
        values = sorted(groups.get_group(row.org_id))
        n = len(values)
        assert row.n == n
        for p, est in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75), (0.9, row.q90)):
            assert est in values
            below = sum(v < est for v in values)
            at_most = sum(v <= est for v in values)
            assert below - 0.01 * n - 1 <= p * n <= at_most + 0.01 * n + 1


def test_distinct_sketch_stays_near_the_exact_count(spark):
    """Groups of 50, 5,000 and 200,000 different values, each value twice."""
    sizes = {0: 50, 1: 5_000, 2: 200_000}
    parts = [spark.range(n).selectExpr(f"{g}L AS g", "concat('v', id) AS v") for g, n in sizes.items()]
    rows = parts[0].union(parts[1]).union(parts[2])
    found = {r.g: r.approx_value for r in approx_distinct(rows.union(rows), ["g"], "v").collect()}
    assert all(abs(found[g] - n) <= 0.03 * n for g, n in sizes.items())
    assert found[0] == 50
