"""Fit many classifiers on the same rows: each learner takes all of its models through the same passes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylab.models.adaboost import Stumps, fit_stumps
from surveylab.models.bayes import fit_bayes
from surveylab.models.blocks import Blocks, bin_edges, pack
from surveylab.models.boosting import Boosting, fit_boosting
from surveylab.models.descent import Descent, fit_descent
from surveylab.models.fitted import ArrayClassifier
from surveylab.models.forest import Forest, fit_forests

PREDICTIONS = "model string, fold int, key long, actual long, predicted long, score double"


@dataclass(frozen=True)
class Bayes:
    """Gaussian naive Bayes, which has no settings."""

    left_out: int = -1


Settings = Boosting | Forest | Descent | Stumps | Bayes


@dataclass
class TrainingRows:
    """Rows with double features, an integer label and, for cross-validation, a fold number."""

    rows: DataFrame
    features: list[str]
    key: str
    n_classes: int
    fold: str | None = None
    weight: str | None = None

    @cached_property
    def packed(self) -> Blocks:
        return pack(self.rows, self.features, self.key, fold=self.fold, weight=self.weight)

    @cached_property
    def binned(self) -> Blocks:
        return self.packed.binned(bin_edges(self.rows, self.features))


def fit_all(data: TrainingRows, settings: list[Settings]) -> list[ArrayClassifier]:
    """The fitted models in the order of their settings.

    Learners run side by side: one alone leaves the cluster idle between its many short passes.
    """
    learners = {
        Boosting: lambda s: fit_boosting(data.binned, s),
        Forest: lambda s: fit_forests(data.binned, s, data.n_classes),
        Descent: lambda s: fit_descent(data.packed, s, data.n_classes),
        Stumps: lambda s: fit_stumps(data.binned, s, data.n_classes),
        Bayes: lambda s: fit_bayes(data.packed, [one.left_out for one in s], data.n_classes),
    }
    wanted = {kind: [i for i, s in enumerate(settings) if isinstance(s, kind)] for kind in learners}
    wanted = {kind: mine for kind, mine in wanted.items() if mine}
    # Made before the learners start, which share them.
    for kind in wanted:
        (data.binned if kind in (Boosting, Forest, Stumps) else data.packed).held
    with ThreadPoolExecutor(max(1, len(wanted))) as pool:
        running = [(mine, pool.submit(inheritable_thread_target(data.rows.sparkSession)(learners[kind]), [settings[i] for i in mine])) for kind, mine in wanted.items()]
        found = {i: model for mine, fit in running for i, model in zip(mine, fit.result())}
    return [found[i] for i in range(len(settings))]


def with_folds(settings: Settings, folds: int) -> list[Settings]:
    """The settings for all rows, then for the rows outside each fold."""
    return [replace(settings, left_out=fold) for fold in range(-1, folds)]


def held_out_predictions(rows: DataFrame, features: list[str], key: str, models: list[tuple[str, int, ArrayClassifier]]) -> DataFrame:
    """Predictions of every named model for the rows of its ``fold``, see ``PREDICTIONS``; ``score`` is the chance of class 1.

    So each model predicts rows that it hasn't seen: test rows have fold -1.
    All models score the rows in one pass.
    """
    names = [column.split()[0] for column in PREDICTIONS.split(", ")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready: dict[int, Callable] = {}
        for batch in batches:
            keys, label, fold = (batch.column(c).to_numpy(zero_copy_only=False) for c in (0, 1, 2))
            x = batch.column(3).flatten().to_numpy(zero_copy_only=False).reshape(len(keys), -1)
            for k, (name, held, model) in enumerate(models):
                rows = fold == held
                if rows.any():
                    if k not in ready:
                        ready[k] = model.scoring()
                    p = ready[k](x[rows])
                    n = len(p)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * n), pa.array(np.full(n, held, np.int32)), pa.array(keys[rows]), pa.array(label[rows]), pa.array(p.argmax(1).astype(np.int64)), pa.array(p[:, 1])], names=names)

    x = F.array(*[F.col(c).cast("double") for c in features])
    table = rows.select(F.col(key).cast("long"), F.col("label").cast("long"), F.col("fold").cast("int"), x)
    return table.mapInArrow(score, PREDICTIONS)
