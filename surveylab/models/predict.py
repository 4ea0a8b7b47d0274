"""Turn fitted models into prediction tables: key, actual, prediction, probability."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assemble(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    """Pack named double columns into a vector at the model boundary."""
    return VectorAssembler(inputCols=features, outputCol=out, handleInvalid="error").transform(df)


def argmax_lowest(probs) -> F.Column:
    """Index of the largest element, ties to the lowest index."""
    return (F.array_position(probs, F.array_max(probs)) - 1).cast("long")


def prediction_table(scored: DataFrame, key: str, label: str = "label", prob_col: str = "probability") -> DataFrame:
    """(key, actual, prediction, probability) from a model's output; prediction is the largest probability."""
    probs = vector_to_array(F.col(prob_col))
    return scored.select(key, F.col(label).cast("long").alias("actual"), argmax_lowest(probs).alias("prediction"),
                         probs.alias("probability"))
