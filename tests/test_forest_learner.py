"""The grouped forest learner against a brute-force regression tree."""

import numpy as np
import pytest

from seriescast.operators.treegrow import grow_forest, grow_trees, stable_seed


def brute_tree(X, y, w):
    """Exhaustive weighted CART: best SSE split, first feature then smallest threshold on ties."""
    def build(idx):
        W = w[idx].sum()
        S = (w[idx] * y[idx]).sum()
        Q = (w[idx] * y[idx] ** 2).sum()
        node = {"value": S / W}
        if Q - S * S / W <= 1e-12 * max(Q, 1.0):
            return node
        best = None
        for j in range(X.shape[1]):
            vals = np.unique(X[idx, j])
            for a, b in zip(vals[:-1], vals[1:]):
                left = idx[X[idx, j] <= a]
                right = idx[X[idx, j] > a]
                lw, rw = w[left].sum(), w[right].sum()
                gain = (w[left] * y[left]).sum() ** 2 / lw + (w[right] * y[right]).sum() ** 2 / rw
                if best is None or gain > best[0] + 1e-12 * max(Q, 1.0):
                    best = (gain, j, (a + b) / 2.0, left, right)
        if best is None:
            return node
        _, j, thr, left, right = best
        node.update(feature=j, threshold=thr, left=build(left), right=build(right))
        return node

    return build(np.flatnonzero(w > 0))


def brute_predict(node, x):
    while "feature" in node:
        node = node["left"] if x[node["feature"]] <= node["threshold"] else node["right"]
    return node["value"]


@pytest.mark.parametrize("seed", range(6))
def test_tree_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    n, p = 40, 3
    X = np.column_stack([rng.integers(0, 6, n), rng.integers(0, 4, n), rng.normal(size=n).round(1)]).astype(float)
    y = rng.normal(size=n).round(2)
    mult = rng.integers(0, 3, size=(1, n))
    forest = grow_trees(X, y, mult)
    tree = brute_tree(X, y, mult[0].astype(float))
    grid = np.column_stack([rng.integers(-1, 7, 200), rng.integers(-1, 5, 200), rng.normal(size=200)]).astype(float)
    got = forest.predict(grid)
    want = np.array([brute_predict(tree, x) for x in grid])
    assert np.allclose(got, want, atol=1e-9)


def test_full_tree_reproduces_distinct_training_rows():
    rng = np.random.default_rng(1)
    X = rng.permutation(50).reshape(-1, 1).astype(float)
    y = rng.normal(size=50)
    forest = grow_trees(X, y, np.ones((1, 50), dtype=int))
    assert np.allclose(forest.predict(X), y)


def test_forest_is_seeded_and_within_label_range():
    rng = np.random.default_rng(2)
    X = rng.integers(0, 10, size=(80, 2)).astype(float)
    y = rng.normal(size=80)
    a = grow_forest(X, y, 30, stable_seed(0, "QKR")).predict(X)
    b = grow_forest(X, y, 30, stable_seed(0, "QKR")).predict(X)
    c = grow_forest(X, y, 30, stable_seed(0, "QAM")).predict(X)
    assert np.array_equal(a, b) and not np.array_equal(a, c)
    assert a.min() >= y.min() - 1e-12 and a.max() <= y.max() + 1e-12


def test_constant_labels_give_a_single_leaf():
    X = np.arange(10, dtype=float).reshape(-1, 1)
    forest = grow_forest(X, np.full(10, 3.0), 5, 0)
    assert np.allclose(forest.predict(X), 3.0) and (forest.feature == -1).all()



def test_one_unbootstrapped_tree_predicts_group_means():
    rng = np.random.default_rng(5)
    weekday = rng.integers(0, 7, 120).astype(float)
    y = rng.integers(-30, 30, 120).astype(float)
    forest = grow_trees(weekday.reshape(-1, 1), y, np.ones((1, 120), dtype=int))
    for d in range(7):
        assert np.isclose(forest.predict(np.array([[d]]))[0], y[weekday == d].mean())


def test_forests_grown_together_equal_forests_grown_alone():
    from seriescast.operators.treegrow import grow_forests

    rng = np.random.default_rng(4)
    n = 60
    X = np.column_stack([rng.integers(1, 13, n), rng.integers(1, 32, n), rng.integers(0, 7, n),
                         rng.integers(0, 300, n)]).astype(float)
    y = rng.integers(-40, 40, n).astype(float)
    lists = [[0], [2, 1], [1, 2], [3, 0, 2], [0, 1, 2, 3]]
    seeds = [stable_seed(0, "QKR", k) for k in range(len(lists))]
    together = grow_forests(X, y, 12, seeds, lists).predict_groups(X, len(lists))
    for k, cols in enumerate(lists):
        alone = grow_forest(X[:, cols], y, 12, seeds[k]).predict(X[:, cols])
        assert np.array_equal(together[k], alone)


def test_rows_are_sorted_once_for_each_feature(monkeypatch):
    sorts = []
    argsort = np.argsort
    monkeypatch.setattr(np, "argsort", lambda *args, **options: sorts.append(1) or argsort(*args, **options))
    days = np.arange(60)
    forest = grow_forest(np.c_[days % 7, days % 30], days * 7 % 11, 50, 0)
    assert len(sorts) == 2 and len(forest.value) > 1000
