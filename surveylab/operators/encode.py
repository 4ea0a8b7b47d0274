"""Encoding operators: ordinal codes, one-hot columns, label codes, bins, products, alignment."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylab import schemas
from surveylab.functions.codes import bool_to_int, ordinal, product, right_closed_bin
from surveylab.operators.clean import levels_of

# Fixed bin edges of the remote-worker answers (right-closed bins).
BURNOUT_EDGES = [0, 30, 60, 80, 100]
BALANCE_EDGES = [0, 2, 4, 6, 8, 10]
STRESS_EDGES = [0, 3, 6, 8, 10]


def remote_codes(df: DataFrame) -> DataFrame:
    """Ordinal codes of mental health status, exercise and internet-issue frequency."""
    return df.withColumns({
        "status_code": ordinal(F.col("Mental_Health_Status"), schemas.STATUS_CODES),
        "exercise_code": ordinal(F.col("Exercise_Frequency"), schemas.EXERCISE_CODES),
        "internet_code": ordinal(F.col("Internet_Issues_Frequency"), schemas.INTERNET_CODES),
    })


def remote_interactions(df: DataFrame) -> DataFrame:
    """Products used as engineered features (needs the codes of :func:`remote_codes`)."""
    return df.withColumns({
        "status_burnout": product(F.col("status_code"), F.col("Burnout_Score")),
        "exercise_status": product(F.col("exercise_code"), F.col("status_code")),
        "balance_status": product(F.col("Work_Life_Balance_Rating"), F.col("status_code")),
        "stress_burnout": product(F.col("Stress_Level"), F.col("Burnout_Score")),
    })


def remote_bins(df: DataFrame, include_lowest: bool = False) -> DataFrame:
    """Right-closed fixed bins of burnout score, work-life balance and stress level."""
    return df.withColumns({
        "burnout_bin": right_closed_bin(F.col("Burnout_Score"), BURNOUT_EDGES, include_lowest),
        "balance_bin": right_closed_bin(F.col("Work_Life_Balance_Rating"), BALANCE_EDGES, include_lowest),
        "stress_bin": right_closed_bin(F.col("Stress_Level"), STRESS_EDGES, include_lowest),
    })


def boolean_codes(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Booleans as 1 / 0 / null integers, under new names."""
    return df.withColumns({out: bool_to_int(F.col(src)) for src, out in cols.items()})


def dummy_columns(column: str, levels: list[str], drop_first: bool = True) -> list[tuple[str, str]]:
    """(level, name) of the dummy columns of ``column``: ``<column>_<level>``."""
    kept = levels[1:] if drop_first else levels
    names = [f"{column}_{lv}" for lv in kept]
    lowered = [n.lower() for n in names]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"levels of {column} differ only in case: {kept}")
    return list(zip(kept, names))


def fit_dummies(df: DataFrame, cols: list[str], drop_first: bool = True) -> dict[str, list[tuple[str, str]]]:
    """Freeze the dummy levels of each column from its sorted distinct values."""
    return {c: dummy_columns(c, levels_of(df, c), drop_first) for c in cols}


def one_hot_wide(df: DataFrame, dummies: dict[str, list[tuple[str, str]]]) -> DataFrame:
    """Add one 0/1 integer column per frozen level; null and unseen values give all zeros."""
    exprs = {}
    for c, pairs in dummies.items():
        for level, name in pairs:
            exprs[name] = F.coalesce((F.col(c) == F.lit(level)).cast("int"), F.lit(0))
    return df.withColumns(exprs)


def one_hot_long(df: DataFrame, key: str, dummies: dict[str, list[tuple[str, str]]]) -> DataFrame:
    """(key, column, level, name, value): the dummy matrix in long form."""
    structs = []
    for c, pairs in dummies.items():
        for level, name in pairs:
            structs.append(F.struct(F.lit(c).alias("column"), F.lit(level).alias("level"), F.lit(name).alias("name"),
                                    F.coalesce((F.col(c) == F.lit(level)).cast("int"), F.lit(0)).alias("value")))
    if not structs:
        return df.select(key).limit(0).withColumns({
            "column": F.lit(None).cast("string"), "level": F.lit(None).cast("string"),
            "name": F.lit(None).cast("string"), "value": F.lit(None).cast("int")})
    return df.select(F.col(key), F.inline(F.array(*structs)))


class LevelIndexerModel(Model, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Codes a text column by its position in a frozen level list; null and unseen give null."""

    levels = Param(Params._dummy(), "levels", "frozen levels in code order", typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, levels=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        pairs = []
        for i, lv in enumerate(self.getOrDefault(self.levels)):
            pairs += [F.lit(lv), F.lit(i).cast("long")]
        return df.withColumn(self.getOutputCol(), F.try_element_at(F.create_map(*pairs), F.col(self.getInputCol())))

    def decode(self, code: Column) -> Column:
        """The level name of a code."""
        names = F.array(*[F.lit(lv) for lv in self.getOrDefault(self.levels)])
        return F.try_element_at(names, (code + 1).cast("int"))


class LevelIndexer(Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fit a level list sorted in binary string order (High 0, Low 1, Medium 2 for stress)."""

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> LevelIndexerModel:
        return LevelIndexerModel(inputCol=self.getInputCol(), outputCol=self.getOutputCol(),
                                 levels=levels_of(df, self.getInputCol()))


def label_from_dummies(col: Column, codes: dict[str, int], default: int) -> Column:
    """Code a label from its dummy columns: listed levels get their code, anything else ``default``."""
    expr = None
    for level, code in codes.items():
        cond = col == F.lit(level)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(default)).cast("long")


def align_features(df: DataFrame, source: str, names: list[str]) -> DataFrame:
    """Bring a struct of answers to a fixed feature list.

    Features present in the struct are taken as double (nulls stay null);
    absent ones become 0; other fields are dropped; the order is ``names``.
    """
    present = set(df.schema[source].dataType.names)
    exprs = [F.col(f"{source}.{n}").cast("double").alias(n) if n in present else F.lit(0.0).alias(n) for n in names]
    return df.select(*[c for c in df.columns if c != source], *exprs)
