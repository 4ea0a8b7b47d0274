"""Gaussian naive Bayes from three passes over the rows, for any number of folds at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from surveylab.models.blocks import Block, Blocks
from surveylab.models.fitted import ArrayClassifier, fitted

#: This share of the largest feature variance is added to all variances.
SMOOTHING = 1e-9


def fit_bayes(blocks: Blocks, left_out: list[int], n_classes: int) -> list[ArrayClassifier]:
    """One model per fold that it doesn't learn from (-1: learns from all rows), on packed rows with labels from 0."""
    places = [(i, fold, k) for i, (fold, k) in enumerate((fold, k) for fold in left_out for k in range(n_classes))]
    overall = {fold: len(places) + i for i, fold in enumerate(left_out)}

    def rows(block: Block, fold: int, k: int | None) -> np.ndarray:
        kept = (block.fold != fold) | (fold < 0)
        return block.x[kept if k is None else kept & (block.label == k)]

    groups = [*places, *((at, fold, None) for fold, at in overall.items())]

    def sums(block: Block) -> Iterator[tuple[int, np.ndarray]]:
        for i, fold, k in groups:
            x = rows(block, fold, k)
            yield i, np.concatenate([[len(x)], x.sum(0)])

    counts = blocks.add_up(sums)
    means = {i: c[1:] / max(c[0], 1) for i, c in counts.items()}

    def squares(block: Block) -> Iterator[tuple[int, np.ndarray]]:
        for i, fold, k in groups:
            yield i, ((rows(block, fold, k) - means[i]) ** 2).sum(0)

    spread = {i: s / max(counts[i][0], 1) for i, s in blocks.add_up(squares).items()}
    out = []
    for fold in left_out:
        mine = [i for i, f, _ in places if f == fold]
        prior = np.array([counts[i][0] for i in mine])
        variance = np.array([spread[i] for i in mine]) + max(SMOOTHING * spread[overall[fold]].max(), 1e-300)
        out.append(fitted("bayes.probabilities", blocks.features, prior=prior / max(prior.sum(), 1), mean=np.array([means[i] for i in mine]), variance=variance))
    return out


def probabilities(model: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        top = np.log(model["prior"]) - 0.5 * np.log(model["variance"]).sum(1)
    top = top - 0.5 * ((x[:, None] - model["mean"]) ** 2 / model["variance"]).sum(2)
    top = np.exp(top - top.max(1, keepdims=True))
    return top / top.sum(1, keepdims=True)
