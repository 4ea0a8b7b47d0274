"""Fitted classifiers as arrays: one saved form for every learner of this package."""

from __future__ import annotations

import base64
import importlib
import io
from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylab.models.predict import argmax_lowest


class ArrayClassifier(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``probability`` (one number per class) and ``prediction`` (the largest, ties to the lower class).

    ``scorer`` names a function of this package: it takes the arrays and a
    matrix of features, and returns the probabilities of each row. Rows with a
    null feature get null for both.
    """

    scorer = Param(Params._dummy(), "scorer", "module.function below surveylab.models", typeConverter=TypeConverters.toString)
    arrays = Param(Params._dummy(), "arrays", "named arrays, compressed", typeConverter=TypeConverters.toString)
    featureCols = Param(Params._dummy(), "featureCols", "feature columns in order", typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, scorer=None, arrays=None, featureCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def values(self) -> dict[str, np.ndarray]:
        return dict(np.load(io.BytesIO(base64.b64decode(self.getOrDefault(self.arrays)))))

    @property
    def featureImportances(self) -> list[float]:
        return self.values()["importance"].tolist()

    def scoring(self) -> Callable[[np.ndarray], np.ndarray]:
        """A function that scores matrices of features; it unpacks the arrays once for all of them."""
        module, function = self.getOrDefault(self.scorer).split(".")
        return partial(getattr(importlib.import_module(f"surveylab.models.{module}"), function), self.values())

    def score(self, x: np.ndarray) -> np.ndarray:
        return self.scoring()(x)

    def with_scores(self, df: DataFrame, scorer: str, name: str) -> DataFrame:
        """Add what another function of this package makes of the arrays and features, an array per row, as column ``name``."""
        module, function = scorer.split(".")
        arrays = self.values()

        @F.pandas_udf("array<double>")
        def scores(rows: pd.Series) -> pd.Series:
            score = getattr(importlib.import_module(f"surveylab.models.{module}"), function)
            found: list = [None] * len(rows)
            known = np.flatnonzero(rows.notna())
            if len(known):
                for at, row in zip(known, score(arrays, np.stack(rows.iloc[known].to_numpy()).astype(float))):
                    found[at] = row
            return pd.Series(found)

        columns = F.array(*[F.col(c).cast("double") for c in self.getOrDefault(self.featureCols)])
        return df.withColumn(name, scores(F.when(~F.exists(columns, lambda x: x.isNull()), columns)))

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.with_scores(df, self.getOrDefault(self.scorer), "probability").withColumn("prediction", argmax_lowest(F.col("probability")))


def fitted(scorer: str, features: list[str], **arrays) -> ArrayClassifier:
    packed = io.BytesIO()
    np.savez_compressed(packed, **arrays)
    return ArrayClassifier(scorer=scorer, arrays=base64.b64encode(packed.getvalue()).decode(), featureCols=features)
