"""Spark ML classifiers configured with the survey workflows' settings.

Settings given as an inverse regularisation strength ``C`` (the data term
summed over rows plus half the squared weights over ``C``) become Spark's
``regParam = 1 / (C x n_train)`` without standardisation. ``n_train`` is
only known at fit time, so :class:`CRegularized` converts inside ``fit``;
that keeps the conversion right for every cross-validation fold.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator
from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC, LogisticRegression, NaiveBayes
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

SEED = 42


class CRegularized(Estimator, HasFeaturesCol, HasLabelCol, DefaultParamsReadable, DefaultParamsWritable):
    """Logistic regression or linear SVM parameterised by ``C``; fit returns the Spark model."""

    C = Param(Params._dummy(), "C", "inverse regularisation strength", typeConverter=TypeConverters.toFloat)
    kind = Param(Params._dummy(), "kind", "logistic or svm", typeConverter=TypeConverters.toString)
    maxIter = Param(Params._dummy(), "maxIter", "iteration limit", typeConverter=TypeConverters.toInt)
    elasticNet = Param(Params._dummy(), "elasticNet", "share of L1 in the penalty", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, featuresCol="features", labelCol="label", C=1.0, kind="logistic", maxIter=3000,
                 elasticNet=0.0):
        super().__init__()
        self._setDefault(C=1.0, kind="logistic", maxIter=3000, elasticNet=0.0)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame):
        n = df.count()
        reg = 1.0 / (self.getOrDefault(self.C) * max(n, 1))
        common = dict(featuresCol=self.getFeaturesCol(), labelCol=self.getLabelCol(), regParam=reg,
                      standardization=False, maxIter=self.getOrDefault(self.maxIter))
        if self.getOrDefault(self.kind) == "svm":
            return LinearSVC(tol=1e-8, **common).fit(df)
        return LogisticRegression(elasticNetParam=self.getOrDefault(self.elasticNet), tol=1e-10, **common).fit(df)


def logistic(C: float = 1.0, max_iter: int = 3000, elastic_net: float = 0.0) -> CRegularized:
    return CRegularized(C=C, kind="logistic", maxIter=max_iter, elasticNet=elastic_net)


def gaussian_nb() -> NaiveBayes:
    """Gaussian naive Bayes; variances get 1e-9 x the largest feature variance added."""
    return NaiveBayes(modelType="gaussian")


def decision_tree(max_depth: int = 6, min_leaf: int = 4) -> DecisionTreeClassifier:
    """Gini tree; a leaf keeps at least ``min_leaf`` rows, so a split needs twice that."""
    return DecisionTreeClassifier(maxDepth=max_depth, minInstancesPerNode=min_leaf, impurity="gini", maxBins=256,
                                  seed=SEED)
