"""Column scalers written as expressions, with the usual survey conventions.

Unlike Spark's vector scalers, these centre the data, use the population
standard deviation, treat a zero spread as 1 (so a constant column becomes 0)
and keep nulls. They work on named double columns and save with a pipeline.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class _ScalerParams(HasInputCols, HasOutputCols):
    def _outputs(self) -> list[str]:
        if self.isDefined(self.outputCols):
            return self.getOutputCols()
        return self.getInputCols()


class _FittedScaler(Model, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    offsets = Param(Params._dummy(), "offsets", "value subtracted per column",
                    typeConverter=TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "divisor per column",
                   typeConverter=TypeConverters.toListFloat)

    def _transform(self, df: DataFrame) -> DataFrame:
        offsets = self.getOrDefault(self.offsets)
        scales = self.getOrDefault(self.scales)
        exprs = {}
        for src, dst, off, sc in zip(self.getInputCols(), self._outputs(), offsets, scales):
            exprs[dst] = (F.col(src).cast("double") - F.lit(off)) / F.lit(sc)
        return df.withColumns(exprs)


class MinMaxColumnsModel(_FittedScaler):
    """(x - min) / (max - min) with the fitted bounds; new data is not clipped."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, offsets=None, scales=None):
        super().__init__()
        self._set(**self._input_kwargs)


class StandardColumnsModel(_FittedScaler):
    """(x - mean) / population std with the fitted values."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, offsets=None, scales=None):
        super().__init__()
        self._set(**self._input_kwargs)


def _fit_stats(df: DataFrame, cols: list[str], lo_fn, spread_fn) -> tuple[list[float], list[float]]:
    aggs = []
    for i, c in enumerate(cols):
        aggs += [lo_fn(c).alias(f"o{i}"), spread_fn(c).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    offsets, scales = [], []
    for i in range(len(cols)):
        off, spread = row[f"o{i}"], row[f"s{i}"]
        offsets.append(float(off) if off is not None else 0.0)
        scales.append(float(spread) if spread else 1.0)
    return offsets, scales


class MinMaxColumns(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fit min and max per column in one aggregate; a zero range counts as 1."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> MinMaxColumnsModel:
        cols = self.getInputCols()
        offsets, scales = _fit_stats(
            df, cols, lambda c: F.min(F.col(c).cast("double")),
            lambda c: F.max(F.col(c).cast("double")) - F.min(F.col(c).cast("double")))
        return MinMaxColumnsModel(inputCols=cols, outputCols=self._outputs(),
                                  offsets=offsets, scales=scales)


class StandardColumns(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fit mean and population std per column in one aggregate; a zero std counts as 1."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> StandardColumnsModel:
        cols = self.getInputCols()
        offsets, scales = _fit_stats(
            df, cols, lambda c: F.avg(F.col(c).cast("double")),
            lambda c: F.stddev_pop(F.col(c).cast("double")))
        return StandardColumnsModel(inputCols=cols, outputCols=self._outputs(),
                                    offsets=offsets, scales=scales)
