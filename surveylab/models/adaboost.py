"""Boosted decision stumps for several classes (SAMME, Zhu et al. 2009).

A round is one pass: it adds up the rows' weights per bin and class, which
gives the best stump, its error and its vote. Several models learn side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from surveylab.models.blocks import Block, Blocks
from surveylab.models.fitted import ArrayClassifier, fitted

#: The rows' weights are written anew after so many rounds.
STUMPS_PENDING = 10


@dataclass(frozen=True)
class Stumps:
    """Settings of one model. ``left_out`` is a fold that it doesn't learn from."""

    rounds: int = 100
    rate: float = 0.8
    left_out: int = -1


#: feature, bin of the cut, class below and above, vote
Stump = tuple[int, int, int, int, float]


def best_stump(weights: np.ndarray, first: np.ndarray, rate: float) -> tuple[Stump | None, bool]:
    """The split of least weighted Gini impurity, and whether learning ends with it. ``weights`` is by bin of any feature and class."""
    n_classes = weights.shape[1]
    total = weights[: first[1]].sum(0)
    feature = np.repeat(np.arange(len(first) - 1), np.diff(first))
    below = weights.cumsum(0)
    below = below - np.where(first[feature][:, None] > 0, below[first[feature] - 1], 0)
    above = total - below
    sizes = below.sum(1), above.sum(1)
    least = 1e-12 * total.sum()
    pure = np.where(np.minimum(*sizes) > least, sum((s**2).sum(1) / np.maximum(n, least) for s, n in zip((below, above), sizes)), -1)
    at = int(pure.argmax())
    if pure[at] < 0:
        return None, True
    sides = int(below[at].argmax()), int(above[at].argmax())
    error = 1 - (below[at].max() + above[at].max()) / total.sum()
    split = (int(feature[at]), at - int(first[feature[at]]), *sides)
    if error <= 1e-12:
        return (*split, 1.0), True
    if error >= 1 - 1 / n_classes:
        return None, True
    return (*split, rate * (np.log((1 - error) / error) + np.log(n_classes - 1))), False


def _heavier(codes: np.ndarray, label: np.ndarray, stumps: list[Stump]) -> np.ndarray:
    """What the stumps add to the logarithm of each row's weight: their vote, where they are wrong."""
    out = np.zeros(len(label))
    for feature, cut, low, high, vote in stumps:
        out += vote * (np.where(codes[:, feature] <= cut, low, high) != label)
    return out


def fit_stumps(blocks: Blocks, settings: list[Stumps], n_classes: int) -> list[ArrayClassifier]:
    """Fit all models on binned rows with labels from 0. A model ends early with a perfect stump, or when none beats chance."""
    first = np.cumsum([0, *[len(e) + 1 for e in blocks.edges]])
    blocks = blocks.change(lambda b: replace(b, state=np.zeros((len(b.key), len(settings)))))
    found: list[list[Stump]] = [[] for _ in settings]
    written, ended = [0] * len(settings), [False] * len(settings)
    for number in range(max(s.rounds for s in settings)):
        asked = [(k, s, found[k][written[k] :]) for k, s in enumerate(settings) if number < s.rounds and not ended[k]]
        if not asked:
            break

        def weights(block: Block) -> Iterator[tuple[int, np.ndarray]]:
            bins = block.x + first[:-1]
            for k, s, newer in asked:
                weight = np.exp(block.state[:, k] + _heavier(block.x, block.label, newer))
                if s.left_out >= 0:
                    weight[block.fold == s.left_out] = 0
                at = (bins * n_classes + block.label[:, None]).ravel()
                yield k, np.bincount(at, np.repeat(weight, bins.shape[1]), first[-1] * n_classes)

        for k, sums in blocks.add_up(weights).items():
            stump, ended[k] = best_stump(sums.reshape(-1, n_classes), first, settings[k].rate)
            # A perfect stump decides alone.
            found[k] = [stump] if stump and ended[k] else found[k] + [stump] if stump else found[k]
        if (number + 1) % STUMPS_PENDING == 0:
            newer = [stumps[w:] for stumps, w in zip(found, written)]
            # Weights only count in proportion; each model's are kept from growing without bound.
            sizes = [sum(s[4] for s in stumps) / 2 for stumps in newer]
            blocks.release()
            blocks = blocks.change(lambda b: replace(b, state=b.state + np.column_stack([_heavier(b.x, b.label, n) - size for n, size in zip(newer, sizes)])))
            written = [len(stumps) for stumps in found]
    blocks.release()
    out = []
    for stumps in found:
        feature, cut, low, high, vote = (np.array(v) for v in zip(*stumps)) if stumps else ([], [], [], [], [])
        values = np.array([blocks.edges[f][c] for f, c in zip(feature, cut)])
        out.append(fitted("adaboost.probabilities", blocks.features, feature=np.array(feature, int), cut=values, low=low, high=high, vote=vote, classes=n_classes))
    return out


def probabilities(model: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Each class's share of the votes; without any stump all classes are equally likely."""
    votes = np.zeros((len(x), int(model["classes"])))
    rows = np.arange(len(x))
    for feature, cut, low, high, vote in zip(*(model[n] for n in ("feature", "cut", "low", "high", "vote"))):
        votes[rows, np.where(x[:, feature] <= cut, low, high).astype(int)] += vote
    if not len(model["vote"]):
        votes += 1
    return votes / votes.sum(1, keepdims=True)
