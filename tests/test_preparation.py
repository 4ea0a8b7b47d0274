import pytest

from surveylab.operators import clean, table
from surveylab.plans import preparation as P
from tests.oracle import assert_same

CASES = [
    (P.impute_mode, P.IMPUTE_MODE_SQL), (P.drop_duplicates, P.DROP_DUPLICATES_SQL),
    (P.cap_outliers_iqr, P.CAP_OUTLIERS_IQR_SQL), (P.category_levels, P.CATEGORY_LEVELS_SQL),
    (P.select_by_type, P.SELECT_BY_TYPE_SQL), (P.drop_identifiers, P.DROP_IDENTIFIERS_SQL),
    (P.top_k, P.TOP_K_SQL), (P.ordinal_encode, P.ORDINAL_ENCODE_SQL), (P.one_hot, P.ONE_HOT_SQL),
    (P.label_encode, P.LABEL_ENCODE_SQL), (P.label_from_dummies, P.LABEL_FROM_DUMMIES_SQL),
    (P.interactions, P.INTERACTIONS_SQL), (P.bin_fixed, P.BIN_FIXED_SQL), (P.cast_to_int, P.CAST_TO_INT_SQL),
    (P.align_features, P.ALIGN_FEATURES_SQL), (P.feature_table, P.FEATURE_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_preparation_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_preparation_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_edge_cases(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, 10.0), (5, None)], "id long, x double")
    got = [r.x for r in clean.cap_outliers_iqr(df, "x").orderBy("id").collect()]
    assert got == [1.0, 2.0, 3.0, 9.25, None]
    modes = clean.column_modes(spark.createDataFrame([("b",), ("a",), ("b",), ("a",), ("c",)], "v string"), ["v"])
    assert modes == {"v": "a"}
    with pytest.raises(ValueError):
        table.drop_columns(df, ["X"])
