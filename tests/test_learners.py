"""Learners against direct computations on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from surveylab.models import blocks, boosting, descent, forest
from surveylab.models.adaboost import Stumps
from surveylab.models.together import Bayes, TrainingRows, fit_all

FEATURES = ["a", "b", "c"]


def _made_up(n: int, n_classes: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(seed)
    x = np.column_stack([draw.integers(0, 9, n), draw.normal(size=n).round(1), draw.integers(0, 2, n)]).astype(float)
    return x, np.clip((x[:, 0] / 9 * n_classes + x[:, 1] * 0.4).astype(int), 0, n_classes - 1)


@pytest.fixture(scope="module")
def rows(spark):
    def table(n_classes: int):
        x, y = _made_up(400, n_classes)
        made = [(k, *map(float, v), int(c), k % 4) for k, (v, c) in enumerate(zip(x, y))]
        return TrainingRows(spark.createDataFrame(made, "id long, a double, b double, c double, label long, fold int"), FEATURES, "id", n_classes, "fold"), x, y

    return {k: table(k) for k in (2, 3)}


def test_first_boosted_split_is_the_best_of_all(rows):
    data, x, y = rows[2]
    model = fit_all(data, [boosting.Boosting(trees=1, depth=1, rate=1.0, row_share=1.0, feature_share=1.0)])[0].values()
    p = y.mean()
    g, h = y - p, np.full(len(y), p * (1 - p))

    def gain(side):
        return sum(g[s].sum() ** 2 / (h[s].sum() + 1) for s in (side, ~side))

    splits = {(f, v): gain(x[:, f] <= v) for f in range(3) for v in np.unique(x[:, f])[:-1]}
    found = int(model["feature"][0, 0]), float(model["cut"][0, 0])
    assert splits[found] == pytest.approx(max(splits.values()))
    low = x[:, found[0]] <= found[1]
    assert model["value"][0] == pytest.approx([g[s].sum() / (h[s].sum() + 1) for s in (low, ~low)])
    assert model["start"] == pytest.approx(np.log(p / (1 - p)))


def test_leaf_wise_trees_keep_to_their_leaves(rows):
    few, all_leaves = fit_all(rows[2][0], [boosting.Boosting(trees=3, leaves=4), boosting.Boosting(trees=3)])
    for tree in few.values()["cut"]:
        assert np.isfinite(tree).sum() == 3
    assert np.isfinite(all_leaves.values()["cut"]).sum() > 9


def test_stumps_equal_reweighting_all_rows(rows):
    data, x, y = rows[3]
    model = fit_all(data, [Stumps(rounds=13)])[0].values()
    weight, votes = np.ones(len(y)), []
    for f, cut, low, high, vote in zip(*(model[n] for n in ("feature", "cut", "low", "high", "vote"))):
        def impurity(feature, value):
            sides = [x[:, feature] <= value, x[:, feature] > value]
            return -sum((np.bincount(y[s], weight[s], 3) ** 2).sum() / weight[s].sum() for s in sides if s.any())

        best = min(impurity(k, v) for k in range(3) for v in np.unique(x[:, k])[:-1])
        assert impurity(f, cut) == pytest.approx(best)
        wrong = np.where(x[:, f] <= cut, low, high) != y
        error = weight[wrong].sum() / weight.sum()
        assert vote == pytest.approx(0.8 * (np.log((1 - error) / error) + np.log(2)))
        weight = weight * np.exp(vote * wrong)
        votes.append(vote)
    assert len(votes) == 13


def test_forests_separate_a_clean_split(spark):
    made = [(k, k / 200, float(k * 37 % 11), int(k > 100)) for k in range(200)]
    table = spark.createDataFrame(made, "id long, a double, b double, label long")
    settings = [forest.Forest(trees=30, features="all", random_cuts=r, bootstrap=not r) for r in (True, False)]
    for model in fit_all(TrainingRows(table, ["a", "b"], "id", 2), settings):
        right = model.transform(table).where("prediction = label").count()
        assert right >= 196 and model.featureImportances[0] > 0.8
        assert sum(model.featureImportances) == pytest.approx(1)


def test_small_nodes_grow_apart_as_they_would_in_passes(rows, monkeypatch):
    data, x, y = rows[3]
    passes, add_up = [], blocks.Blocks.add_up
    monkeypatch.setattr(blocks.Blocks, "add_up", lambda *a, **k: passes.append(1) or add_up(*a, **k))
    deep = forest.Forest(trees=1, depth=15, min_leaf=20, features="all", bootstrap=False)
    found = [fit_all(data, [deep])[0]]
    assert len(passes) == 1
    for small in (0, 150):
        monkeypatch.setattr(forest, "ROWS_OF_SMALL_NODE", small)
        found.append(fit_all(data, [deep])[0])
    for other in found[1:]:
        assert np.allclose(found[0].score(x), other.score(x)) and found[0].featureImportances == pytest.approx(other.featureImportances)


def test_trees_of_one_tasks_rows_take_no_further_passes(monkeypatch):
    draw, passes = np.random.default_rng(3), []
    x = draw.integers(0, 60, (60_000, 4)).astype(np.uint8)
    label = (x[:, 0] > 30).astype(np.int32)
    block = blocks.Block(x, np.arange(60_000), label, np.full(60_000, -1, np.int32), np.zeros((60_000, 0)))

    class Held(blocks.Blocks):
        def add_up(self, work, finish=None):
            passes.append(1)
            return {what: finish(what, value.ravel()) if finish else value for what, value in work(block)}

    monkeypatch.setattr(forest, "_grow_small_nodes", lambda *asked: None)
    edges = [np.arange(59.0)] * 4
    forest.fit_forests(Held(None, 1, list("abcd"), edges), [forest.Forest(trees=2, depth=6)], 2)
    assert len(passes) == 1


def test_descent_finds_the_lowest_point(rows):
    data, x, y = rows[3]
    model = fit_all(data, [descent.Descent(C=0.5, tolerance=1e-7, gain=0.0)])[0].values()
    z = (x - x.mean(0)) / x.std(0)
    top = np.exp(z @ model["w0"] + model["b0"])
    miss = top / top.sum(1, keepdims=True) - np.eye(3)[y]
    assert np.abs(z.T @ miss + model["w0"] / 0.5).max() < 1e-3 and np.abs(miss.sum(0)).max() < 1e-3


def passes_of(settings, n_classes=2):
    """Passes over 3,000 rows that a fit takes."""
    draw, passes = np.random.default_rng(6), []
    x = draw.normal(size=(3000, 5))
    label = (x[:, 0] + x[:, 1] ** 2 + draw.normal(size=3000) > 1).astype(np.int32)
    block = blocks.Block(x, np.arange(3000), label, np.arange(3000, dtype=np.int32) % 5, np.zeros((3000, 0)))

    class Held(blocks.Blocks):
        def add_up(self, work, both=np.add, finish=None):
            passes.append(1)
            out = {}
            for what, value in work(block):
                out[what] = both(out[what], value) if what in out else np.asarray(value, float)
            return out

    descent.fit_descent(Held(None, 1, list("abcde")), settings, n_classes)
    return len(passes)


def test_kernel_machines_settle_in_few_passes():
    kinds = [descent.Kernel(), descent.Kernel("poly")]
    assert passes_of([descent.Descent(loss="hinge", C=10.0, kernel=kind, left_out=fold) for kind in kinds for fold in (-1, 2)]) < 60


def test_network_slopes_equal_differences():
    draw = np.random.default_rng(2)
    one = descent._Learning(descent.Descent(hidden=(4, 3), l2=0.1, l1=0.3), np.zeros(3), np.ones(3), 50.0, 3, shapes=[(3, 4), (4, 3), (3, 3)])
    x, y, point = draw.normal(size=(50, 3)), draw.integers(0, 3, 50), one.start() + 0.1
    value, slope = one.penalised(one.terms(x, y, point), point)
    for k in range(0, len(point), 5):
        moved = point + 1e-6 * (np.arange(len(point)) == k)
        assert (one.penalised(one.terms(x, y, moved), moved)[0] - value) / 1e-6 == pytest.approx(slope[k], abs=1e-4)


def test_folds_are_left_out(rows):
    data, x, y = rows[2]
    kept = TrainingRows(data.rows.where("fold <> 2"), FEATURES, "id", 2, "fold")
    for one, alone in zip(fit_all(data, [Bayes(2), descent.Descent(left_out=2)]), fit_all(kept, [Bayes(), descent.Descent()])):
        assert np.allclose(one.score(x), alone.score(x), atol=1e-4)


def test_sums_meet_in_tasks_when_there_are_many(rows, monkeypatch):
    monkeypatch.setattr(blocks, "SUMS_AT_ONCE", 2)
    packed = rows[2][0].packed
    packed.frame, packed.tasks = packed.frame.repartition(7), 7
    assert packed.add_up(lambda b: iter([(3, b.label.sum())]))[3][0] == rows[2][2].sum()


def test_passes_over_many_rows_take_full_waves_of_tasks():
    assert [blocks.tasks_for(n, 20, 8) for n in (0, 3_000, 400_000, 4_000_000, 8_000_001)] == [1, 3, 8, 8, 16]
    assert blocks.tasks_for(28_000_000, 20, 12) == 36 and blocks.tasks_for(1_000_000, 300, 8) == 16


def test_scores_updated_in_memory_equal_the_written_ones(rows):
    data, x, y = rows[2]
    more = lambda b: blocks.replace(b, state=np.column_stack([b.state, b.label + 0.5]))
    total = lambda b: iter([(0, b.state.sum(0))])
    once = data.packed.updated(more)
    assert once.frame is None and once.add_up(total)[0] == pytest.approx([y.sum() + 200])
    twice = once.updated(more, write=True)
    assert twice.add_up(total)[0] == pytest.approx([y.sum() + 200] * 2) and twice.held.isCheckpointed()
    once.release()
    assert twice.add_up(total)[0] == pytest.approx(data.packed.change(more).change(more).add_up(total)[0])


def test_counted_sisters_and_combined_features_give_all_sums(monkeypatch):
    draw = np.random.default_rng(3)
    x, label = draw.integers(0, [3, 9, 2, 5], (600, 4)).astype(np.uint8), draw.integers(0, 2, 600).astype(np.int32)
    block = blocks.Block(x, np.arange(600), label, np.full(600, -1, np.int32), draw.normal(size=(600, 1)))
    settings, first = boosting.Boosting(depth=3, row_share=1.0, feature_share=1.0), np.cumsum([0, 3, 9, 2, 5])
    p = 1 / (1 + np.exp(-block.state[:, 0]))
    for together in (1, 60):
        monkeypatch.setattr(boosting, "BINS_TOGETHER", together)
        groups = boosting._together(np.diff(first))
        assert sorted(f for g in groups for f in g) == [0, 1, 2, 3] and len(groups) == (4 if together == 1 else 2)
        model = boosting._Growing(settings, 0.0)
        model.begin_tree(0, 4)
        for level in range(3):
            (_, sums), = boosting._histograms(block, [(0, settings, model.tree, model.counted)], first, groups, 0, level)
            model.split(level, sums.reshape(3, -1, first[-1]), first)
            node = model.tree.places(x, level)
            for f in range(4):
                at = node * (first[f + 1] - first[f]) + x[:, f]
                for kind, weight in enumerate((label - p, p * (1 - p), np.ones(600))):
                    want = np.bincount(at, weight, (first[f + 1] - first[f]) << level)
                    assert np.allclose(model.above[kind][:, first[f] : first[f + 1]].ravel(), want)


def test_rows_find_their_leaves_among_codes_and_values():
    draw = np.random.default_rng(5)
    codes, edges = draw.integers(0, 9, (300, 3)).astype(np.uint8), np.arange(8) + 0.5
    tree = boosting.Tree(draw.integers(0, 3, 7), np.array([4, 2, 255, 5, 1, 255, 7]), np.arange(8.0))
    node = np.zeros(300, int)
    for _ in range(3):
        node = 2 * node + 1 + (codes[np.arange(300), tree.feature[node]] > tree.cut[node])
    assert (tree.values(codes) == node - 7).all() and (tree.places(codes, 0) == 0).all()
    plain = boosting.Tree(tree.feature, np.append(edges, np.inf)[np.minimum(tree.cut, 8)], tree.value)
    assert (plain.values(codes.astype(float)) == node - 7).all()


def test_two_class_loss_equals_the_general_one():
    draw = np.random.default_rng(5)
    x, label, fold = draw.normal(size=(40, 3)), draw.integers(0, 2, 40), np.arange(40) % 3
    w, b, weight = draw.normal(size=(3, 4)), draw.normal(size=4), draw.integers(1, 4, 40).astype(float)
    found = descent._Asked([0, 1], False, np.array([-1, 2]), np.array([-1, -1]), w, b).terms(x, label, fold, weight)
    for k, used in enumerate((weight, weight * (fold != 2))):
        loss, slope = descent._log_loss(x @ w[:, 2 * k : 2 * k + 2] + b[2 * k : 2 * k + 2], label)
        slope = slope * used[:, None]
        assert np.allclose(found[:, 2 * k : 2 * k + 2], np.vstack([np.repeat(loss @ used, 2), x.T @ slope, slope.sum(0)]))
