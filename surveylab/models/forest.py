"""Forests of classification trees, grown level by level from class counts per bin.

One pass over the rows adds up, for every large node of every tree, the classes
per bin of the features drawn for that node; small nodes grow to the end in a
task of their own. Random forests take the best cut,
extremely randomized trees (Geurts et al. 2006) a random one per feature. Trees
of several forests grow in the same passes, so cross-validation folds cost
arithmetic but no further passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from surveylab.models.blocks import ROWS_PER_TASK, Block, Blocks, bin_edges, looked_up, pack, unpacked
from surveylab.models.fitted import ArrayClassifier, fitted

#: Counts that a task holds in one pass. Levels with more open nodes take several passes.
COUNTS_AT_ONCE = 16_000_000
#: Nodes of at most so many rows leave the passes: their rows meet in one task, which grows them to the end.
ROWS_OF_SMALL_NODE = ROWS_PER_TASK
#: Rows that are sent to such nodes at once, counted for every tree; more trees take turns.
ROWS_SENT_AT_ONCE = 400_000_000
#: Nodes that such a task cuts at once.
NODES_AT_ONCE = 500
#: Finished forests that are packed side by side.
PACKED_AT_ONCE = 4

GROWN = "tree long, node long, feature binary, cut binary, left binary, classes binary, importance binary"


@dataclass(frozen=True)
class Forest:
    """Settings of one forest. ``left_out`` is a fold that it doesn't learn from."""

    trees: int = 100
    depth: int = 8
    min_leaf: int = 1
    #: Features drawn per node: sqrt, log2, all, or a share.
    features: str | float = "sqrt"
    #: Rows are drawn with replacement: each counts a Poisson(1) number of times.
    bootstrap: bool = True
    random_cuts: bool = False
    left_out: int = -1
    seed: int = 42

    def drawn(self, n_features: int) -> int:
        rule = {"sqrt": n_features**0.5, "log2": np.log2(n_features), "all": n_features}
        return max(1, int(rule[self.features] if self.features in rule else float(self.features) * n_features))


#: Deep trees on all classes, or 200 trees of depth 8 with leaves of 4 rows.
FOREST_PRESETS = {"a": Forest(trees=100, depth=15), "b": Forest(trees=200, depth=8, min_leaf=4)}
EXTRA_TREES = Forest(trees=200, depth=8, min_leaf=4, bootstrap=False, random_cuts=True)


@dataclass
class Nodes:
    """Nodes of one tree by level. A node splits if ``left`` is above 0; its right child follows the left one."""

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray

    def depth(self) -> int:
        levels, nodes = 0, self.left[:1]
        while (nodes := nodes[nodes > 0]).size:
            levels, nodes = levels + 1, np.concatenate([self.left[nodes], self.left[nodes + 1]])
        return levels

    def places(self, codes: np.ndarray) -> np.ndarray:
        """The node where each row ends. Rows that have arrived stay there, since nothing exceeds their node's cut."""
        inner = self.left > 0
        after = np.where(inner, self.left, np.arange(len(inner)))
        cut = np.where(inner, self.cut, np.inf if codes.dtype.kind == "f" else np.iinfo(codes.dtype).max).astype(codes.dtype)
        node, flat, start = np.zeros(len(codes), np.int64), codes.ravel(), np.arange(len(codes)) * codes.shape[1]
        for _ in range(self.depth()):
            node = looked_up(after, node) + (looked_up(flat, start + looked_up(self.feature, node)) > looked_up(cut, node))
        return node


class _Tree:
    """One tree while it grows: nodes so far, and which of them are open with which features."""

    def __init__(self, settings: Forest, number: int, n_features: int, classes: np.ndarray, small: int = 0, node: int = 0):
        self.settings, self.number, self.n_features, self.small_rows = settings, number, n_features, small
        self.draw = np.random.default_rng([settings.seed, number, node] if node else [settings.seed, number])
        self.small: list[tuple[int, int]] = []
        self.level = 0
        self.nodes = Nodes(np.zeros(1, np.int64), np.zeros(1), np.zeros(1, np.int64))
        self.classes = classes[None].astype(float)
        self.importance = np.zeros(n_features)
        self._open(np.array([0]))

    def _open(self, nodes: np.ndarray) -> None:
        n = self.classes[nodes].sum(1)
        divisible = (n >= 2 * self.settings.min_leaf) & (self.classes[nodes].max(1) < n) & (self.level < self.settings.depth)
        self.open = nodes[divisible & (n > self.small_rows)]
        few = nodes[divisible & (n <= self.small_rows)]
        self.small += zip(few.tolist(), [self.level] * len(few))
        kept = self.settings.drawn(self.n_features)
        self.features = self.draw.random((len(self.open), self.n_features)).argsort(1)[:, :kept]

    def split(self, found: np.ndarray) -> None:
        """Take the cuts of ``best_cuts`` and open the new nodes."""
        good = np.flatnonzero(found[:, 0] >= 0)
        slot, cut, gain = found[good, 0].astype(int), found[good, 1], found[good, 2]
        at, feature, first = self.open[good], self.features[good, slot], len(self.nodes.left)
        self.nodes.feature[at], self.nodes.cut[at], self.nodes.left[at] = feature, cut, first + 2 * np.arange(len(at))
        np.add.at(self.importance, feature, gain)
        children = found[good, 3:].reshape(2 * len(good), self.classes.shape[1])
        for name in ("feature", "cut", "left"):
            old = getattr(self.nodes, name)
            setattr(self.nodes, name, np.concatenate([old, np.zeros(len(children), old.dtype)]))
        self.classes = np.concatenate([self.classes, children])
        self.level += 1
        self._open(np.arange(first, first + len(children)))

    def graft(self, grown: list[dict]) -> None:
        """Put trees that were grown apart in the place of their nodes."""
        parts, first = {name: [getattr(self.nodes, name)] for name in ("feature", "cut", "left")} | {"classes": [self.classes]}, len(self.nodes.left)
        for one in grown:
            left = np.frombuffer(one["left"], np.int64)
            found = {"feature": np.frombuffer(one["feature"], np.int64), "cut": np.frombuffer(one["cut"]), "left": np.where(left > 0, left + first - 1, 0),
                     "classes": np.frombuffer(one["classes"]).reshape(len(left), -1)}
            for name, values in found.items():
                parts[name][0][one["node"]] = values[0]
                parts[name].append(values[1:])
            first += len(left) - 1
            self.importance = self.importance + np.frombuffer(one["importance"])
        self.nodes = Nodes(*(np.concatenate(parts[name]) for name in ("feature", "cut", "left")))
        self.classes = np.concatenate(parts["classes"])


def best_cuts(counts: np.ndarray, features: np.ndarray, s: Forest, edges: list[np.ndarray], draw: np.random.Generator) -> np.ndarray:
    """Per open node: place of the feature among those drawn (-1: no cut), bin, gain, and the classes below and above.

    ``counts`` is by class, node, drawn feature and bin.
    """
    below = counts.cumsum(3)
    total = below[:, :, :, -1:]
    above = total - below
    # Sums over the few classes are quickest class by class.
    n_below, n_above = reduce(np.add, below), reduce(np.add, above)
    # Weighted Gini impurity is the rows less this sum, so the largest is best.
    pure = sum(reduce(np.add, (one * one for one in side)) / np.maximum(n, 1) for side, n in ((below, n_below), (above, n_above)))
    least = max(1, s.min_leaf)
    fits = (n_below >= least) & (n_above >= least)
    if s.random_cuts:
        fits &= _random_cuts(reduce(np.add, counts) > 0, features, edges, draw)
    pure = np.where(fits, pure, -1).reshape(len(features), -1)
    best, nodes = pure.argmax(1), np.arange(len(features))
    slot, cut = np.divmod(best, counts.shape[3])
    whole = total[:, :, 0, 0].T
    gain = pure[nodes, best] - (whole**2).sum(1) / np.maximum(whole.sum(1), 1)
    slots = np.where(pure[nodes, best] >= 0, slot, -1)
    return np.column_stack([slots, cut, gain, below[:, nodes, slot, cut].T, above[:, nodes, slot, cut].T])


def _random_cuts(held: np.ndarray, features: np.ndarray, edges: list[np.ndarray], draw: np.random.Generator) -> np.ndarray:
    """Marks one bin per node and feature: where a uniform value between the node's smallest and largest value falls."""
    low, high = held.argmax(2), held.shape[2] - 1 - held[:, :, ::-1].argmax(2)
    ends = np.full((len(edges), held.shape[2]), np.inf)
    for f, e in enumerate(edges):
        ends[f, : len(e)] = e
    ends = ends[features]
    # A cut at the largest value would send all rows left.
    last = np.maximum(high - 1, low)
    varies = high > low
    start, stop = (np.where(varies, np.take_along_axis(ends, b[:, :, None], 2)[:, :, 0], 0) for b in (low, last))
    value = start + draw.random(start.shape) * (stop - start)
    cut = np.clip((ends < value[:, :, None]).sum(2), low, last)
    return (np.arange(held.shape[2]) == cut[:, :, None]) & varies[:, :, None]


def _classes_by_bin(codes: np.ndarray, rows: np.ndarray, place: np.ndarray, label: np.ndarray, weight: np.ndarray, features: np.ndarray, bins: int, n_classes: int) -> np.ndarray:
    """Weights of ``rows`` by class, node, drawn feature and bin. ``place`` is each row's node among those of ``features``."""
    nodes, drawn = features.shape
    counts = np.empty((n_classes, nodes, drawn, bins))
    flat, start, cell = codes.ravel(), rows * codes.shape[1], (label * nodes + place) * bins
    drawn_there = np.ascontiguousarray(features.T)
    for j in range(drawn):
        at = cell + looked_up(flat, start + looked_up(drawn_there[j], place))
        counts[:, :, j] = np.bincount(at, weight, n_classes * nodes * bins).reshape(n_classes, nodes, bins)
    return counts


def _counts(block: Block, trees: list, bins: int, n_classes: int) -> Iterator[tuple[int, np.ndarray]]:
    label = block.label.astype(np.int64)
    for k, s, number, nodes, open_nodes, features in trees:
        weight = _drawn(block, s, number)
        slot = np.full(len(nodes.left), -1)
        slot[open_nodes] = np.arange(len(open_nodes))
        slot = looked_up(slot, nodes.places(block.x))
        rows = np.flatnonzero((slot >= 0) & (weight > 0))
        yield k, _classes_by_bin(block.x, rows, slot[rows], label[rows], weight[rows].astype(float), features, bins, n_classes)


def _drawn(block: Block, s: Forest, number: int) -> np.ndarray:
    """How often each row counts for a tree."""
    weight = np.ones(len(block.key), np.int64)
    if s.bootstrap:
        chance = block.uniform(s.seed, number)
        weight = reduce(np.add, (chance >= least for least in POISSON), np.zeros(len(chance), np.uint8)).astype(np.int64)
    return weight * (block.fold != s.left_out) if s.left_out >= 0 else weight


def grow_apart(rows: np.ndarray, tree: _Tree, edges: list[np.ndarray], bins: int, n_classes: int) -> _Tree:
    """Grow a tree to the end from rows of bin numbers, label and weight."""
    codes, label, weight = np.ascontiguousarray(rows[:, :-2]), rows[:, -2].astype(np.int64), rows[:, -1].astype(float)
    flat = codes.ravel()
    # Rows in open nodes, and their nodes.
    here, node = np.arange(len(rows)), np.zeros(len(rows), np.int64)
    while len(tree.open):
        slot = np.full(len(tree.nodes.left), -1)
        slot[tree.open] = np.arange(len(tree.open))
        slot = looked_up(slot, node)
        here, node, slot = here[slot >= 0], node[slot >= 0], slot[slot >= 0]
        found = []
        for at in range(0, len(tree.open), NODES_AT_ONCE):
            features = tree.features[at : at + NODES_AT_ONCE]
            some = (slot >= at) & (slot < at + len(features))
            mine = here[some]
            counts = _classes_by_bin(codes, mine, slot[some] - at, label[mine], weight[mine], features, bins, n_classes)
            found.append(best_cuts(counts, features, tree.settings, edges, tree.draw))
        tree.split(np.concatenate(found))
        left = looked_up(tree.nodes.left, node)
        here, node, left = here[left > 0], node[left > 0], left[left > 0]
        node = left + (looked_up(flat, here * codes.shape[1] + looked_up(tree.nodes.feature, node)) > looked_up(tree.nodes.cut, node))
    return tree


def _grow_small_nodes(blocks: Blocks, trees: dict[int, _Tree], bins: int, n_classes: int) -> None:
    """Send the rows of every small node to one task and take over what grows there."""
    edges, d = blocks.edges, len(blocks.edges)
    asked = {k: (t.settings, t.number, t.nodes, dict(t.small)) for k, t in trees.items()}

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in unpacked(batches, "uint8"):
            plain = np.zeros((len(block.key), d + 2), np.uint8)
            plain[:, :d], plain[:, d] = block.x, block.label
            for k, (s, number, nodes, small) in asked.items():
                weight, wanted = _drawn(block, s, number), np.array(sorted(small))
                # Small integers sort much faster.
                place = np.zeros(len(nodes.left), np.min_scalar_type(len(wanted)))
                place[wanted] = np.arange(1, len(wanted) + 1)
                place = looked_up(place, nodes.places(block.x))
                rows = np.flatnonzero((weight > 0) & (place > 0))
                rows = rows[np.argsort(place[rows], kind="stable")]
                table = plain.take(rows, 0)
                table[:, -1] = weight[rows]
                found, starts = np.unique(place[rows], return_index=True)
                kinds = wanted[found.astype(np.int64) - 1]
                packed = [part.tobytes() for part in np.split(table, starts[1:])] if len(kinds) else []
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(kinds), k)), pa.array(kinds), pa.array(packed, pa.binary())], names=["tree", "node", "rows"])

    def grow(table: pa.Table) -> pa.Table:
        k, node = table["tree"][0].as_py(), table["node"][0].as_py()
        rows = np.concatenate([np.frombuffer(r.as_py(), np.uint8).reshape(-1, d + 2) for r in table["rows"]])
        s, number, _, small = asked[k]
        classes = np.bincount(rows[:, -2], rows[:, -1], n_classes)
        tree = grow_apart(rows, _Tree(replace(s, depth=s.depth - small[node]), number, d, classes, node=node + 1), edges, bins, n_classes)
        arrays = [tree.nodes.feature.astype(np.int64), tree.nodes.cut.astype(float), tree.nodes.left.astype(np.int64), tree.classes.astype(float), tree.importance]
        return pa.table([pa.array([k]), pa.array([node]), *(pa.array([a.tobytes()], pa.binary()) for a in arrays)], names=[column.split()[0] for column in GROWN.split(", ")])

    grown: dict[int, list[dict]] = {}
    for row in blocks.frame.mapInArrow(send, "tree long, node long, rows binary").groupBy("tree", "node").applyInArrow(grow, GROWN).toArrow().to_pylist():
        grown.setdefault(row["tree"], []).append(row)
    for k, found in grown.items():
        trees[k].graft(sorted(found, key=lambda one: one["node"]))


#: Chances of at most 0, 1, 2 ... for a Poisson variable of mean 1.
POISSON = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))


def fit_forests(blocks: Blocks, forests: list[Forest], n_classes: int) -> list[ArrayClassifier]:
    """Grow all forests side by side on binned rows with labels from 0. Samples depend on seeds and keys alone."""
    todo = [(s, number) for s in forests for number in range(s.trees)]

    def classes(block: Block) -> Iterator[tuple[int, np.ndarray]]:
        for k, (s, number) in enumerate(todo):
            yield k, np.bincount(block.label, _drawn(block, s, number), n_classes)

    roots = blocks.add_up(classes)
    trees = [_Tree(s, number, len(blocks.edges), roots.get(k, np.zeros(n_classes)), ROWS_OF_SMALL_NODE) for k, (s, number) in enumerate(todo)]
    edges = blocks.edges
    bins = max(len(e) + 1 for e in edges)
    for level in range(max(s.depth for s in forests)):
        growing = [k for k, t in enumerate(trees) if level < t.settings.depth and len(t.open)]
        while growing:
            size, now = 0, []
            while growing and (not now or size + trees[growing[0]].features.size * bins * n_classes <= COUNTS_AT_ONCE):
                now.append(growing.pop(0))
                size += trees[now[-1]].features.size * bins * n_classes
            asked = [(k, trees[k].settings, trees[k].number, trees[k].nodes, trees[k].open, trees[k].features) for k in now]
            open_nodes = {k: (s, number, features) for k, s, number, _, _, features in asked}

            def cuts(k: int, counts: np.ndarray) -> np.ndarray:
                s, number, features = open_nodes[k]
                draw = np.random.default_rng([s.seed, number, level])
                return best_cuts(counts.reshape(n_classes, *features.shape, bins), features, s, edges, draw).ravel()

            for k, found in blocks.add_up(lambda b: _counts(b, asked, bins, n_classes), finish=cuts).items():
                trees[k].split(found.reshape(len(trees[k].open), -1))
    waiting = [k for k, t in enumerate(trees) if t.small]
    while waiting:
        sent, now = 0, {}
        while waiting and (not now or sent + roots[waiting[0]].sum() <= ROWS_SENT_AT_ONCE):
            now[waiting[0]] = trees[waiting[0]]
            sent += roots[waiting.pop(0)].sum()
        _grow_small_nodes(blocks, now, bins, n_classes)
    ends = np.cumsum([0, *[s.trees for s in forests]]).tolist()
    with ThreadPoolExecutor(PACKED_AT_ONCE) as pool:
        return list(pool.map(lambda a, b: _fitted(trees[a:b], blocks), ends, ends[1:]))


def _fitted(trees: list[_Tree], blocks: Blocks) -> ArrayClassifier:
    """Deep forests have millions of nodes: they are kept in small types, and only leaves have class shares."""
    ends = np.full((len(blocks.edges), 256), np.inf)
    for f, e in enumerate(blocks.edges):
        ends[f, : len(e)] = e
    cuts = [np.where(t.nodes.left > 0, ends[t.nodes.feature, t.nodes.cut.astype(int)], 0) for t in trees]
    shares = [np.where(t.nodes.left[:, None] > 0, 0, t.classes / np.maximum(t.classes.sum(1, keepdims=True), 1)) for t in trees]
    each = np.array([t.importance / max(t.importance.sum(), 1e-300) for t in trees]).mean(0)
    return fitted("forest.probabilities", blocks.features, sizes=[len(c) for c in cuts], cut=np.concatenate(cuts), shares=np.concatenate(shares),
                  feature=np.concatenate([t.nodes.feature for t in trees]).astype(np.int32), left=np.concatenate([t.nodes.left for t in trees]).astype(np.int32), importance=each / max(each.sum(), 1e-300))


def probabilities(model: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """The mean over all trees of the class shares in each row's leaf."""
    ends = np.cumsum([0, *model["sizes"]])
    total = 0
    for a, b in zip(ends, ends[1:]):
        total = total + model["shares"][a:b][Nodes(*(model[n][a:b] for n in ("feature", "cut", "left"))).places(x)]
    return total / len(model["sizes"])


def fit_forest(rows: DataFrame, features: list[str], key: str, forest: Forest, n_classes: int, label: str = "label") -> ArrayClassifier:
    """One forest on named columns of a table."""
    return fit_forests(pack(rows, features, key, label).binned(bin_edges(rows, features)), [forest], n_classes)[0]
