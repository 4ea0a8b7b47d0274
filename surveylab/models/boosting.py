"""Gradient-boosted trees for two classes, from histograms of gradients and second derivatives.

Features are cut into bins once. Each pass over the rows adds up the gradients
per tree node and bin, and the best split of every node follows from these
sums (Chen and Guestrin 2016). Of two sister nodes only the smaller one is added
up; the other is what remains of their parent. Any number of models grow in the
same passes: one tree level of all of them costs one pass.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np

from surveylab.models.blocks import Block, Blocks, looked_up
from surveylab.models.fitted import ArrayClassifier, fitted

#: The rows' scores are written to the checkpoint folder after so many trees.
TREES_PER_WRITE = 10
#: Features whose bins have at most so many combinations are counted together.
BINS_TOGETHER = 400


@dataclass(frozen=True)
class Boosting:
    """Settings of one model. ``left_out`` is a fold that it doesn't learn from."""

    trees: int = 200
    depth: int = 4
    rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    l1: float = 0.0
    l2: float = 1.0
    min_rows: int = 1
    min_hessian: float = 1.0
    #: Grow the leaf with the best gain first, up to so many leaves. None: all leaves of a level.
    leaves: int | None = None
    #: Choose splits by squared gradients per row, as plain gradient boosting does, not per second derivative.
    by_rows: bool = False
    left_out: int = -1
    seed: int = 42


PRESETS = {
    "xgb": Boosting(),
    "lgbm": Boosting(leaves=16, min_rows=20, min_hessian=1e-3),
}
PLAIN = Boosting(feature_share=1.0, l2=0.0, min_hessian=0.0, by_rows=True)


@dataclass
class Tree:
    """A full binary tree by levels: node i has children 2 i + 1 and 2 i + 2. Nodes that don't split send all rows left."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    def places(self, codes: np.ndarray, levels: int) -> np.ndarray:
        """Each row's node after so many levels, counted from the first of its level."""
        if not levels:
            return np.zeros(len(codes), np.int64)
        node, flat = (codes[:, self.feature[0]] > self.cut[0]).astype(np.int64), codes.ravel()
        start = np.arange(len(codes)) * codes.shape[1]
        cut = self.cut.astype(codes.dtype)
        for level in range(1, levels):
            here = slice((1 << level) - 1, (2 << level) - 1)
            node = 2 * node + (looked_up(flat, start + looked_up(self.feature[here], node)) > looked_up(cut[here], node))
        return node

    def values(self, codes: np.ndarray) -> np.ndarray:
        depth = (len(self.value)).bit_length() - 1
        return looked_up(self.value, self.places(codes, depth))


class _Growing:
    """One model while it grows."""

    def __init__(self, settings: Boosting, start: float):
        self.settings, self.start = settings, start
        self.trees: list[Tree] = []
        self.importance = 0.0

    def begin_tree(self, number: int, n_features: int) -> None:
        s = self.settings
        nodes = (1 << s.depth) - 1
        draw = np.random.default_rng([s.seed, number])
        kept = draw.permutation(n_features)[: max(1, round(s.feature_share * n_features))]
        self.allowed = np.isin(np.arange(n_features), kept)
        self.tree = Tree(np.zeros(nodes, np.int64), np.full(nodes, 255), np.zeros(nodes + 1))
        self.gains = np.zeros(nodes)
        self.sums = np.zeros((2 * nodes + 1, 2))
        #: The smaller child of each node of the level above: 0 left, 1 right.
        self.counted: np.ndarray | None = None

    def split(self, level: int, sums: np.ndarray, first: np.ndarray) -> None:
        """Choose the splits of a level.

        ``sums`` is by kind (gradient, second derivative, rows), node and bin of
        any feature. Below the root, it has the ``counted`` child of each parent.
        """
        s, base = self.settings, (1 << level) - 1
        if level:
            pairs = np.stack([sums, self.above - sums], axis=2)
            pairs[:, self.counted == 1] = pairs[:, self.counted == 1, ::-1]
            sums = pairs.reshape(3, 1 << level, -1)
        self.above = sums
        total = sums[:, :, : first[1]].sum(2)
        below = sums.cumsum(2)
        feature = np.repeat(np.arange(len(first) - 1), np.diff(first))
        below -= np.where(first[feature] > 0, below[:, :, first[feature] - 1], 0)
        above = total[:, :, None] - below
        weight = 2 if s.by_rows else 1
        gain = _worth(below[0], below[weight], s) + _worth(above[0], above[weight], s) - _worth(total[0], total[weight], s)[:, None]
        fits = np.minimum(below[2], above[2]) >= max(1, s.min_rows)
        fits &= np.minimum(below[1], above[1]) >= s.min_hessian
        gain = np.where(fits & self.allowed[feature], gain, 0)
        # Gains that differ by less than rounding count as equal; the first feature wins.
        best = (gain >= gain.max(1, keepdims=True) * (1 - 1e-9)).argmax(1)
        nodes = np.arange(len(best))
        good = gain[nodes, best] > 1e-12
        at = base + nodes
        self.tree.feature[at] = np.where(good, feature[best], 0)
        self.tree.cut[at] = np.where(good, best - first[feature[best]], 255)
        self.gains[at] = np.where(good, gain[nodes, best], 0)
        self.counted = np.where(good, above[2, nodes, best] < below[2, nodes, best], 1).astype(np.int64)
        self.sums[at] = total[:2].T
        self.sums[2 * at + 1] = np.where(good, below[:2, nodes, best], total[:2]).T
        self.sums[2 * at + 2] = np.where(good, above[:2, nodes, best], 0).T

    def end_tree(self) -> None:
        s, nodes = self.settings, len(self.gains)
        if s.leaves is not None:
            self._keep_best_splits(s.leaves)
        # A leaf above the last level hands its sums down to where its rows arrive.
        for at in range(nodes):
            if self.gains[at] == 0:
                self.tree.feature[at], self.tree.cut[at] = 0, 255
                self.sums[2 * at + 1], self.sums[2 * at + 2] = self.sums[at], 0
        g, h = self.sums[nodes:].T
        self.tree.value[:] = s.rate * _shrunk(g, s.l1) / np.maximum(h + s.l2, 1e-12)
        self.importance = self.importance + np.bincount(self.tree.feature, self.gains, len(self.allowed))
        self.trees.append(self.tree)

    def _keep_best_splits(self, leaves: int) -> None:
        kept, open_nodes = np.zeros(len(self.gains), bool), [(-self.gains[0], 0)]
        while open_nodes and kept.sum() < leaves - 1:
            gain, at = heapq.heappop(open_nodes)
            if gain == 0:
                break
            kept[at] = True
            for child in (2 * at + 1, 2 * at + 2):
                if child < len(kept):
                    heapq.heappush(open_nodes, (-self.gains[child], child))
        self.gains[~kept] = 0


def _shrunk(g: np.ndarray, l1: float) -> np.ndarray:
    return np.sign(g) * np.maximum(np.abs(g) - l1, 0)


def _worth(g: np.ndarray, weight: np.ndarray, s: Boosting) -> np.ndarray:
    return _shrunk(g, s.l1) ** 2 / np.maximum(weight + s.l2, 1e-12)


def _chances(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-scores))


def fit_boosting(blocks: Blocks, settings: list[Boosting]) -> list[ArrayClassifier]:
    """Grow all models side by side on binned rows with labels 0 and 1.

    Row and feature samples depend on seeds and keys alone. Models with fewer
    trees or levels leave the later passes to the others.
    """
    first = np.cumsum([0, *[len(e) + 1 for e in blocks.edges]])
    folds = {s.left_out for s in settings}

    def shares(block: Block) -> Iterator[tuple[int, np.ndarray]]:
        for fold in folds:
            yield fold, np.bincount(block.label[block.fold != fold] if fold >= 0 else block.label, minlength=2)[:2]

    counts = blocks.add_up(shares)
    models = [_Growing(s, float(np.log(max(counts[s.left_out][1], 0.5) / max(counts[s.left_out][0], 0.5)))) for s in settings]
    starts, groups = np.array([m.start for m in models]), _together(np.diff(first))
    before, blocks = None, blocks.updated(lambda b: replace(b, state=np.tile(starts, (len(b.key), 1))))
    for number in range(max(s.trees for s in settings)):
        growing = [(k, m) for k, m in enumerate(models) if number < m.settings.trees]
        for _, model in growing:
            model.begin_tree(number, len(blocks.edges))
        for level in range(max(m.settings.depth for _, m in growing)):
            here = [(k, m.settings, m.tree, m.counted) for k, m in growing if level < m.settings.depth]
            for k, sums in blocks.add_up(lambda b: _histograms(b, here, first, groups, number, level)).items():
                models[k].split(level, sums.reshape(3, -1, first[-1]), first)
            if before:
                before.release()
                before = None
        for _, model in growing:
            model.end_tree()
        newer = [(k, m.tree) for k, m in growing]
        before, blocks = blocks, blocks.updated(lambda b: replace(b, state=_scores(b, newer)), (number + 1) % TREES_PER_WRITE == 0)
    for held in (before, blocks):
        held.release()
    return [_fitted(m, blocks) for m in models]


def _scores(block: Block, newer: list[tuple[int, Tree]]) -> np.ndarray:
    scores = block.state.copy()
    for k, tree in newer:
        scores[:, k] += tree.values(block.x)
    return scores


def _together(sizes: np.ndarray) -> list[list[int]]:
    """Groups of features with at most ``BINS_TOGETHER`` combinations of bins, if one feature alone doesn't exceed that."""
    groups: list[list[int]] = []
    for feature in np.argsort(-sizes, kind="stable").tolist():
        fits = [g for g in groups if sizes[g].prod() * sizes[feature] <= BINS_TOGETHER]
        if fits:
            max(fits, key=lambda g: sizes[g].prod()).append(feature)
        else:
            groups.append([feature])
    return groups


@cache
def _bins_of(shape: tuple[int, ...]) -> np.ndarray:
    """Which combinations of bins hold each bin of each feature: sums by combination times this are sums by bin."""
    places = np.indices(shape).reshape(len(shape), -1)
    return np.hstack([place[:, None] == np.arange(size) for place, size in zip(places, shape)]).astype(float)


def _combined(codes: np.ndarray, groups: list[list[int]], shapes: list[tuple[int, ...]]) -> list[np.ndarray]:
    """Each row's combination of bins, for every group of features."""
    # Small integers are added and multiplied much faster.
    columns, out = np.ascontiguousarray(codes.T).astype(np.uint16), []
    for group, shape in zip(groups, shapes):
        combined = columns[group[0]]
        for feature, size in zip(group[1:], shape[1:]):
            combined = combined * np.uint16(size) + columns[feature]
        out.append(combined.astype(np.int64))
    return out


def _histograms(block: Block, models: list, first: np.ndarray, groups: list[list[int]], number: int, level: int) -> Iterator[tuple[int, np.ndarray]]:
    """Gradient, second derivative and rows per bin and counted node of the level, for each model."""
    sizes = np.diff(first)
    shapes = [tuple(sizes[g].tolist()) for g in groups]
    combined = _combined(block.x, groups, shapes)
    bins = [np.concatenate([np.arange(first[f], first[f + 1]) for f in group]) for group in groups]
    drawn = {seed: block.uniform(seed, number) for seed in {s.seed for _, s, *_ in models}}
    nodes = max(1, 1 << level >> 1)
    for k, s, tree, counted in models:
        learned = drawn[s.seed] < s.row_share
        if s.left_out >= 0:
            learned &= block.fold != s.left_out
        node = tree.places(block.x, level)
        if level:
            learned &= looked_up(counted, node >> 1) == (node & 1)
        rows = np.flatnonzero(learned)
        node, p = node[rows] >> 1, _chances(block.state[rows, k])
        weights = (block.label[rows] - p, p * (1 - p), None)
        sums = np.empty((3, nodes, first[-1]))
        for here, shape, column in zip(bins, shapes, combined):
            cells = int(np.prod(shape))
            at = node * cells + column[rows]
            counts = np.array([np.bincount(at, w, nodes * cells) for w in weights])
            sums[:, :, here] = (counts.reshape(-1, cells) @ _bins_of(shape)).reshape(3, nodes, -1)
        yield k, sums.ravel()


def probabilities(model: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    trees = zip(model["feature"], model["cut"], model["value"])
    p = _chances(model["start"] + sum(Tree(*tree).values(x) for tree in trees))
    return np.column_stack([1 - p, p])


def _fitted(model: _Growing, blocks: Blocks) -> ArrayClassifier:
    """Cuts become feature values, so that the model reads plain features; ``importance`` is each feature's share in the gain of all splits."""
    cuts = [[blocks.edges[f][c] if c < len(blocks.edges[f]) else np.inf for f, c in zip(t.feature, t.cut)] for t in model.trees]
    return fitted("boosting.probabilities", blocks.features, start=model.start, feature=np.array([t.feature for t in model.trees]), cut=np.array(cuts),
                  value=np.array([t.value for t in model.trees]), importance=model.importance / max(np.sum(model.importance), 1e-300))
