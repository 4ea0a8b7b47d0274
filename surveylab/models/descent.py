"""Models found by minimising a loss: logistic regression, support vector machines and feed-forward networks.

Each pass over the rows returns the loss and its gradient for all models that
still learn, and each model then takes its own next step (limited-memory BFGS).
A search over settings or folds so needs about as many passes as its slowest
model.
"""

from __future__ import annotations

import warnings
from collections import deque
from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass, field, replace
from functools import reduce

import numpy as np

from surveylab.models.blocks import Block, Blocks
from surveylab.models.fitted import ArrayClassifier, fitted

#: Steps that the curvature is estimated from.
MEMORY = 10
#: The hinge's corner is rounded within this distance, so that its slope has no jump.
CORNER = 0.1
#: |w| is replaced by a curve that differs from it by at most this much.
L1_CORNER = 1e-4
#: Rows whose inputs a task makes at once, so that they stay in the processor's cache.
ROWS_AT_ONCE = 250


@dataclass(frozen=True)
class Kernel:
    """(gamma x.z)^degree or exp(-gamma |x - z|^2). ``gamma`` is a number, ``scale`` or ``auto`` (1 / features)."""

    kind: str = "rbf"
    gamma: float | str = "scale"
    degree: int = 3

    def between(self, x: np.ndarray, z: np.ndarray, gamma: float, times: Callable = np.matmul) -> np.ndarray:
        if self.kind == "poly":
            products = gamma * times(x, z.T)
            return reduce(np.multiply, [products] * self.degree)  # much faster than a power
        far = times(x, z.T)
        far *= -2
        far += (x**2).sum(1)[:, None]
        far += (z**2).sum(1)
        np.maximum(far, 0, out=far)
        far *= -gamma
        return np.exp(far, out=far)


@dataclass(frozen=True)
class Descent:
    """Settings of one model. ``left_out`` is a fold that it doesn't learn from.

    ``C`` weighs the summed loss against half the squared weights, as usual for
    logistic regression and support vector machines. ``l1`` is the share of the
    penalty that goes by absolute weights. Networks have ``hidden`` layers and
    the penalty ``l2`` times half the squared weights, per row, beside the mean loss.
    """

    loss: str = "logistic"
    C: float = 1.0
    l1: float = 0.0
    hidden: tuple[int, ...] = ()
    l2: float | None = None
    kernel: Kernel | None = None
    scaling: str = "standard"
    most_passes: int = 2000
    #: Learning ends where the slope is this small, or after ten steps that each gain less than ``gain`` of the loss.
    tolerance: float = 1e-5
    gain: float = 1e-6
    left_out: int = -1
    seed: int = 42


LINEAR_SVM = Descent(loss="hinge")
RBF_SVM = Descent(loss="hinge", C=2.0, kernel=Kernel())
NETWORK = Descent(hidden=(100, 50), l2=0.01, scaling="minmax", gain=1e-3)


@dataclass
class _View:
    """How a row's inputs are made: from scaled features alone, or as a kernel's values at some rows. Many models can share one."""

    offset: np.ndarray
    scale: np.ndarray
    kernel: Kernel | None = None
    gamma: float = 0.0
    landmarks: np.ndarray | None = None

    def inputs(self, x: np.ndarray) -> np.ndarray:
        x = (x - self.offset) / self.scale
        return x if self.kernel is None else self.kernel.between(x, self.landmarks, self.gamma)


@dataclass
class _Learning:
    """One model while it learns. ``view`` is the place of its inputs among all; tasks get its weights on them.

    Steps are measured along the inputs' principal directions, where they are
    about equally curved: ``turn`` and ``stretch`` lead from there to the
    parameters, and ``mean`` centres the inputs. That saves most passes.
    """

    settings: Descent
    offset: np.ndarray
    scale: np.ndarray
    n_rows: float
    n_classes: int
    positive: int | None = None
    #: A kernel machine's parameters apply to whitened kernel values.
    whiten: np.ndarray | None = None
    view: int = 0
    shapes: list[tuple[int, int]] = field(default_factory=list)
    turn: np.ndarray | None = None
    stretch: np.ndarray | None = None
    mean: np.ndarray | None = None

    def layers(self, params: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        out, at = [], 0
        for a, b in self.shapes:
            out.append((params[at : at + a * b].reshape(a, b), params[at + a * b : at + a * b + b]))
            at += (a + 1) * b
        return out

    def weights(self, params: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """The layers as they apply to the inputs."""
        layers = self.layers(params)
        if self.whiten is not None:
            layers[0] = self.whiten @ layers[0][0], layers[0][1]
        return layers

    def start(self) -> np.ndarray:
        if len(self.shapes) == 1:
            return np.zeros((self.shapes[0][0] + 1) * self.shapes[0][1])
        draw = np.random.default_rng(self.settings.seed)
        parts = [np.concatenate([draw.uniform(-1, 1, a * b) * (6 / (a + b)) ** 0.5, np.zeros(b)]) for a, b in self.shapes]
        return np.concatenate(parts)

    def params(self, point: np.ndarray) -> np.ndarray:
        """The parameters at a point of the search."""
        if self.turn is None:
            return point
        (w, b), = self.layers(point)
        w = self.turn @ (self.stretch[:, None] * w)
        return np.concatenate([w.ravel(), b - self.mean @ w])

    def terms(self, x: np.ndarray, label: np.ndarray, params: np.ndarray, weight: np.ndarray | None = None) -> np.ndarray:
        """A network's summed loss, then its gradient. ``weight`` counts each row."""
        weight = np.ones(len(label)) if weight is None else weight
        layers, outs = self.layers(params), [x]
        for w, b in layers[:-1]:
            outs.append(np.maximum(outs[-1] @ w + b, 0))
        loss, slope = _log_loss(outs[-1] @ layers[-1][0] + layers[-1][1], label)
        slope *= weight[:, None]
        parts = []
        for i in reversed(range(len(layers))):
            parts.append(np.concatenate([(outs[i].T @ slope).ravel(), slope.sum(0)]))
            if i:
                slope = (slope @ layers[i][0].T) * (outs[i] > 0)
        return np.concatenate([[loss @ weight], *parts[::-1]])

    def value_and_slope(self, sums: np.ndarray, params: np.ndarray) -> tuple[float, np.ndarray]:
        """What the search asks for, from the summed loss and its gradient by the weights on the inputs."""
        if self.whiten is not None:
            outs = self.shapes[0][1]
            sums = np.concatenate([sums[:1], (self.whiten.T @ sums[1:-outs].reshape(-1, outs)).ravel(), sums[-outs:]])
        value, slope = self.penalised(sums, params)
        if self.turn is not None:
            (w, b), = self.layers(slope)
            slope = np.concatenate([(self.stretch[:, None] * (self.turn.T @ (w - np.outer(self.mean, b)))).ravel(), b])
        return value, slope

    def penalised(self, terms: np.ndarray, params: np.ndarray) -> tuple[float, np.ndarray]:
        """Mean loss per row with the penalty on weights, not on offsets."""
        s = self.settings
        terms = terms / self.n_rows
        loss, slope = terms[0], terms[1:].copy()
        at = 0
        for a, b in self.shapes:
            w = params[at : at + a * b]
            bent = np.sqrt(w**2 + L1_CORNER**2)
            loss += self.penalty * ((1 - s.l1) * (w**2).sum() / 2 + s.l1 * bent.sum())
            slope[at : at + a * b] += self.penalty * ((1 - s.l1) * w + s.l1 * w / bent)
            at += (a + 1) * b
        return loss, slope

    @property
    def penalty(self) -> float:
        s = self.settings
        return s.l2 / self.n_rows if s.l2 is not None else 1 / (s.C * self.n_rows)


def _log_loss(top: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Loss and slope of log-odds whose last axis is by class."""
    top = top - top.max(-1, keepdims=True)
    p = np.exp(top)
    total = p.sum(-1, keepdims=True)
    rows = np.arange(len(label))
    loss = np.log(total[..., 0]) - top[rows, ..., label]
    slope = p / total
    slope[rows, ..., label] -= 1
    return loss, slope


def _hinge(top: np.ndarray, positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Loss and slope of margins; ``positive`` marks those that should be above 1."""
    side = np.where(positive, 1.0, -1.0)
    short = 1 - side * top
    near = np.clip(short + CORNER, 0, 2 * CORNER)
    return np.where(short > CORNER, short, near**2 / (4 * CORNER)), -side * near / (2 * CORNER)


@dataclass
class _Asked:
    """Models without hidden layers that share their inputs: one product with all their weights serves them together."""

    models: list[int]
    hinge: bool
    left_out: np.ndarray
    positive: np.ndarray
    w: np.ndarray
    b: np.ndarray

    def terms(self, x: np.ndarray, label: np.ndarray, fold: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """A column per output: summed loss (a model's own stands at each of its outputs), slopes by weight, slope by offset."""
        counted = weight[:, None] * ((self.left_out < 0) | (fold[:, None] != self.left_out))
        if not self.hinge and self.w.shape[1] == 2 * len(self.models):
            return self._two_classes(x, label, counted)
        top = x @ self.w + self.b
        if self.hinge:
            loss, slope = _hinge(top, label[:, None] == self.positive)
            slope *= counted
        else:
            loss, slope = _log_loss(top.reshape(len(x), len(self.models), -1), label)
            slope = (slope * counted[:, :, None]).reshape(top.shape)
        loss = np.repeat((loss * counted).sum(0), top.shape[1] // len(self.models))
        return np.vstack([loss, x.T @ slope, slope.sum(0)])

    def _two_classes(self, x: np.ndarray, label: np.ndarray, counted: np.ndarray) -> np.ndarray:
        """Logistic loss needs the difference of the two outputs alone, and their slopes are opposite."""
        side = np.where(label == 1, -1.0, 1.0)[:, None]
        wrong = side * (x @ (self.w[:, 1::2] - self.w[:, ::2]) + self.b[1::2] - self.b[::2])
        small = np.exp(-np.abs(wrong))
        loss = ((np.log1p(small) + np.maximum(wrong, 0)) * counted).sum(0)
        slope = side * np.where(wrong > 0, 1.0, small) / (1 + small) * counted
        slopes = np.vstack([x.T @ slope, slope.sum(0)])
        return np.vstack([np.repeat(loss, 2), np.stack([-slopes, slopes], axis=2).reshape(len(slopes), -1)])


def minimise(x: np.ndarray, tolerance: float, gain: float, most: int) -> Generator[np.ndarray, tuple[float, np.ndarray], tuple[np.ndarray, bool]]:
    """Limited-memory BFGS. Yields a point and is sent its value and slope; returns the lowest point and whether the search ended by itself."""
    value, slope = yield x
    steps: deque = deque(maxlen=MEMORY)
    used, still = 1, 0
    while used < most:
        if np.abs(slope).max() < tolerance or still >= 10:
            return x, True
        way = -slope
        held = []
        for s, y, r in reversed(steps):
            a = r * (s @ way)
            way = way - a * y
            held.append(a)
        if steps:
            s, y, _ = steps[-1]
            way = way * ((s @ y) / (y @ y))
        for (s, y, r), a in zip(steps, reversed(held)):
            way = way + s * (a - r * (y @ way))
        if way @ slope >= 0:
            steps.clear()
            way = -slope
        step, low, high = 1.0 if steps else min(1.0, 1 / np.abs(slope).sum()), 0.0, np.inf
        for _ in range(25):
            new_value, new_slope = yield x + step * way
            used += 1
            if not new_value <= value + 1e-4 * step * (way @ slope):
                high = step
            elif new_slope @ way < 0.9 * (slope @ way):
                low = step
            else:
                break
            if used >= most:
                break
            step = (low + high) / 2 if np.isfinite(high) else 2 * low
        if not new_value < value:
            return x, used < most
        still = still + 1 if value - new_value < gain * abs(value) else 0
        moved, turned = step * way, new_slope - slope
        if moved @ turned > 1e-12:
            steps.append((moved, turned, 1 / (moved @ turned)))
        x, value, slope = x + moved, new_value, new_slope
    return x, False


#: Rows that stand for all others in a kernel machine, drawn evenly by key.
LANDMARKS = 200


def _scalings(blocks: Blocks, folds: list[int], n_classes: int) -> dict[int, dict[str, np.ndarray]]:
    """Rows, means, deviations, smallest and largest values of the rows outside each fold."""
    d = len(blocks.features)

    def sums(block: Block) -> Iterator[tuple[int, np.ndarray]]:
        for fold in folds:
            weight = block.weight * (block.fold != fold) if fold >= 0 else block.weight
            yield fold, np.concatenate([[weight.sum()], weight @ block.x])

    counts = blocks.add_up(sums)
    means = {fold: c[1:] / max(c[0], 1) for fold, c in counts.items()}

    def squares(block: Block) -> Iterator[tuple[int, np.ndarray]]:
        for fold in folds:
            weight = block.weight * (block.fold != fold) if fold >= 0 else block.weight
            yield fold, weight @ (block.x - means[fold]) ** 2

    spread = blocks.add_up(squares)

    def ends(block: Block) -> Iterator[tuple[int, np.ndarray]]:
        for fold in folds:
            x = block.x[block.fold != fold] if fold >= 0 else block.x
            yield fold, np.concatenate([x.min(0, initial=np.inf), (-x).min(0, initial=np.inf)])

    least = blocks.add_up(ends, np.minimum)
    out = {}
    for fold in folds:
        low, high = least[fold][:d], -least[fold][d:]
        deviation = np.sqrt(spread[fold] / max(counts[fold][0], 1))
        one = lambda v: np.where(v > 0, v, 1.0)
        out[fold] = {"rows": counts[fold][0], "standard": (means[fold], one(deviation)), "minmax": (low, one(high - low)), "none": (np.zeros(d), np.ones(d))}
    return out


def _landmarks(blocks: Blocks, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """``LANDMARKS`` x 2 rows of smallest hash, with their folds; some fall away for models that leave a fold out."""
    d, kept = len(blocks.features), 2 * LANDMARKS

    def least(rows: np.ndarray) -> np.ndarray:
        return rows[np.lexsort(rows.T[::-1])][:kept]

    def work(block: Block) -> Iterator[tuple[int, np.ndarray]]:
        rows = least(np.column_stack([block.uniform(seed), block.fold, block.x]))
        yield 0, np.vstack([rows, np.full((kept - len(rows), d + 2), np.inf)]).ravel()

    def both(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return least(np.vstack([a.reshape(-1, d + 2), b.reshape(-1, d + 2)])).ravel()

    rows = blocks.add_up(work, both)[0].reshape(-1, d + 2)
    rows = rows[np.isfinite(rows[:, 0])]
    return rows[:, 2:], rows[:, 1]


def fit_descent(blocks: Blocks, models: list[Descent], n_classes: int) -> list[ArrayClassifier]:
    """Fit all models side by side on packed rows with labels from 0.

    Support vector machines of more than two classes learn each class against
    the rest. A kernel machine works on the kernel's values at some training
    rows (Nystroem's approximation), so it grows with the rows and not with
    their square. A model that reaches its limit of passes is used as it is,
    with a warning.
    """
    scalings = _scalings(blocks, sorted({m.left_out for m in models}), n_classes)
    marks, folds = _landmarks(blocks, 42) if any(m.kernel for m in models) else (None, None)
    # Every model finds its landmarks among these, so models that leave out different folds can share a kernel's values.
    used = max((np.flatnonzero((folds != m.left_out) | (m.left_out < 0))[:LANDMARKS].max(initial=0) + 1 for m in models if m.kernel), default=0)
    views: list[_View] = []
    places: dict[tuple, int] = {}
    kernels: dict[tuple, tuple[int, np.ndarray, np.ndarray]] = {}
    learning: list[_Learning] = []
    owner: list[int] = []

    def view(*parts) -> int:
        key = tuple(p.tobytes() if isinstance(p, np.ndarray) else p for p in parts)
        if key not in places:
            places[key] = len(views)
            views.append(_View(*parts))
        return places[key]

    for k, s in enumerate(models):
        known = scalings[s.left_out]
        offset, scale = known[s.scaling]
        width, whiten = len(blocks.features), None
        if s.kernel:
            same = (s.left_out, s.scaling, s.kernel)
            if same not in kernels:
                mine = np.flatnonzero((folds != s.left_out) | (s.left_out < 0))[:LANDMARKS]
                points = (marks[mine] - offset) / scale
                spread = points.var() if s.kernel.gamma == "scale" else 1.0
                gamma = 1 / (width * max(spread, 1e-12)) if isinstance(s.kernel.gamma, str) else float(s.kernel.gamma)
                size, turn = np.linalg.eigh(s.kernel.between(points, points, gamma))
                sound = size > 1e-8 * size.max()
                whiten = np.zeros((used, sound.sum()))
                whiten[mine] = turn[:, sound] / np.sqrt(size[sound])
                shape = replace(s.kernel, gamma=gamma)
                kernels[same] = view(offset, scale, shape, gamma, (marks[:used] - offset) / scale), mine, whiten
            at, _, whiten = kernels[same]
            width = whiten.shape[1]
        else:
            at = view(offset, scale)
        margins = [None] if s.loss != "hinge" else [1] if n_classes == 2 else list(range(n_classes))
        for positive in margins:
            sizes = [width, *s.hidden, 1 if positive is not None else n_classes]
            learning.append(_Learning(s, offset, scale, max(known["rows"], 1), n_classes, positive, whiten, at, list(zip(sizes, sizes[1:]))))
            owner.append(k)
    _straighten(blocks, views, learning)
    found = _descend(blocks, views, learning)
    out = []
    for k, s in enumerate(models):
        mine = [i for i, o in enumerate(owner) if o == k]
        first = learning[mine[0]]
        arrays = {"offset": first.offset, "scale": first.scale, "hinge": s.loss == "hinge", "layers": len(first.shapes)}
        for i, layer in enumerate(zip(*(learning[m].weights(found[m]) for m in mine))):
            arrays |= {f"w{i}": np.hstack([w for w, _ in layer]), f"b{i}": np.concatenate([b for _, b in layer])}
        if s.kernel:
            rows, seen = kernels[s.left_out, s.scaling, s.kernel][1], views[first.view]
            arrays |= {"w0": arrays["w0"][rows], "landmarks": seen.landmarks[rows], "gamma": seen.gamma, "poly": s.kernel.degree if s.kernel.kind == "poly" else 0}
        out.append(fitted("descent.probabilities", blocks.features, **arrays))
    return out


def _straighten(blocks: Blocks, views: list[_View], learning: list[_Learning]) -> None:
    """Find the principal directions of the inputs, in one pass, for all models without hidden layers."""
    plain = [one for one in learning if len(one.shapes) == 1]
    wanted = sorted({one.view for one in plain})
    numbers = 1 << 20  # more than there are folds

    def moments(block: Block) -> Iterator[tuple[int, np.ndarray]]:
        for v in wanted:
            for fold in np.unique(block.fold):
                rows = block.fold == fold
                x, weight = views[v].inputs(block.x[rows]), block.weight[rows]
                x = np.column_stack([np.ones(len(x)), x])
                yield v * numbers + int(fold) + 1, (x.T @ (x * weight[:, None])).ravel()

    found = blocks.add_up(moments, finish=lambda what, total: total) if plain else {}
    known: dict[tuple, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
    for one in plain:
        left_out = one.settings.left_out
        same = one.view, left_out, id(one.whiten)
        if same not in known:
            width = len(one.whiten) if one.whiten is not None else one.shapes[0][0]
            total = sum((t for what, t in found.items() if what // numbers == one.view and (left_out < 0 or what % numbers != left_out + 1)), np.zeros((width + 1) ** 2))
            total = total.reshape(width + 1, -1) / max(total[0], 1)
            mean, spread = total[0, 1:], total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:])
            if one.whiten is not None:
                mean, spread = mean @ one.whiten, one.whiten.T @ spread @ one.whiten
            known[same] = mean, *np.linalg.eigh(spread)
        one.mean, size, one.turn = known[same]
        one.stretch = 1 / np.sqrt(np.maximum(size, 0) + one.penalty)


def _descend(blocks: Blocks, views: list[_View], learning: list[_Learning]) -> list[np.ndarray]:
    """The parameters of every model."""
    searches = [minimise(one.start(), one.settings.tolerance, one.settings.gain, one.settings.most_passes) for one in learning]
    points = {i: one.params(next(search)) for i, (one, search) in enumerate(zip(learning, searches))}
    found: dict[int, np.ndarray] = {}
    while points:
        together: dict[tuple[int, bool], list[int]] = {}
        networks = []
        for i, point in points.items():
            one = learning[i]
            if len(one.shapes) == 1:
                together.setdefault((one.view, one.positive is not None), []).append(i)
            else:
                networks.append((i, views[one.view], one, point))
        asked = []
        for (v, hinge), mine in together.items():
            layers = [learning[i].weights(points[i])[0] for i in mine]
            left_out, positive = (np.array([value(learning[i]) for i in mine]) for value in (lambda one: one.settings.left_out, lambda one: one.positive if hinge else -1))
            asked.append((views[v], _Asked(mine, hinge, left_out, positive, np.hstack([w for w, _ in layers]), np.concatenate([b for _, b in layers]))))

        def terms(block: Block) -> Iterator[tuple[int, np.ndarray]]:
            weight = block.weight
            for k, (view, group) in enumerate(asked):
                for at in range(0, len(weight), ROWS_AT_ONCE):
                    some = slice(at, at + ROWS_AT_ONCE)
                    yield -1 - k, group.terms(view.inputs(block.x[some]), block.label[some], block.fold[some], weight[some]).ravel()
            for i, view, one, point in networks:
                left_out = one.settings.left_out
                rows = block.fold != left_out if left_out >= 0 else slice(None)
                yield i, one.terms(view.inputs(block.x[rows]), block.label[rows], point, weight[rows])

        sums: dict[int, np.ndarray] = {}
        for what, total in blocks.add_up(terms).items():
            if what >= 0:
                sums[what] = total
                continue
            group = asked[-1 - what][1]
            columns = np.split(total.reshape(-1, group.w.shape[1]), len(group.models), axis=1)
            sums |= {i: np.concatenate([column[0, :1], column[1:].ravel()]) for i, column in zip(group.models, columns)}
        for i, total in sums.items():
            try:
                points[i] = learning[i].params(searches[i].send(learning[i].value_and_slope(total, points[i])))
            except StopIteration as end:
                point, settled = end.value
                found[i] = learning[i].params(point)
                del points[i]
                if not settled:
                    warnings.warn(f"{learning[i].settings} reached its limit of passes")
    return [found[i] for i in range(len(learning))]


def row_by_row(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    """The matrix product, rounded alike for a row whatever other rows are in the batch."""
    out = np.zeros((len(x), w.shape[1]))
    for column, weights in zip(x.T, w):
        out += column[:, None] * weights
    return out


def outputs(model: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """The last layer's values: margins of a support vector machine, else log-odds up to a constant per row."""
    x = (x - model["offset"]) / model["scale"]
    if "landmarks" in model:
        kernel = Kernel("poly" if model["poly"] else "rbf", degree=int(model["poly"]))
        x = kernel.between(x, model["landmarks"], float(model["gamma"]), row_by_row)
        if "whiten" in model:  # models saved with weights that apply to whitened values
            x = row_by_row(x, model["whiten"])
    last = int(model["layers"]) - 1
    for i in range(last):
        x = np.maximum(row_by_row(x, model[f"w{i}"]) + model[f"b{i}"], 0)
    return row_by_row(x, model[f"w{last}"]) + model[f"b{last}"]


def probabilities(model: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Class probabilities. Margins pass a logistic curve, which :mod:`surveylab.models.calibration` fits; by itself it keeps their order."""
    top = outputs(model, x)
    if model["hinge"]:
        slope, start = model.get("calibration", np.tile([[-1.0], [0.0]], top.shape[1]))
        p = 1 / (1 + np.exp(slope * top + start))
        return np.column_stack([1 - p, p]) if p.shape[1] == 1 else p / p.sum(1, keepdims=True)
    top = np.exp(top - top.max(1, keepdims=True))
    return top / top.sum(1, keepdims=True)
