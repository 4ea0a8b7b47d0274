import pytest

from surveylab.plans import profiling as P
from tests.oracle import assert_same

CASES = [
    (P.stress_survey_profile, P.STRESS_SURVEY_PROFILE_SQL),
    (P.duplicate_count, P.DUPLICATE_COUNT_SQL),
    (P.describe_numeric, P.DESCRIBE_NUMERIC_SQL),
    (P.describe_categorical, P.DESCRIBE_CATEGORICAL_SQL),
    (P.value_counts, P.VALUE_COUNTS_SQL),
    (P.class_balance, P.CLASS_BALANCE_SQL),
    (P.quantiles, P.QUANTILES_SQL),
    (P.cross_counts, P.CROSS_COUNTS_SQL),
    (P.correlation_matrix, P.CORRELATION_MATRIX_SQL),
    (P.target_correlation, P.TARGET_CORRELATION_SQL),
    (P.histogram, P.HISTOGRAM_SQL),
    (P.kernel_density, P.KERNEL_DENSITY_SQL),
    (P.box_stats, P.BOX_STATS_SQL),
    (P.grouped_density, P.GROUPED_DENSITY_SQL),
    (P.table_overview, P.TABLE_OVERVIEW_SQL),
    (P.null_counts, P.NULL_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_profiling_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_profiling_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)
