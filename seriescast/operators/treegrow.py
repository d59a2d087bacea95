"""A compact regression forest for many small series, run inside Spark tasks.

Spark's MLlib forest is built for one large training set; here the job fits
thousands of forests on a few hundred rows each (one per series and feature
candidate).  Each such fit runs inside one grouped ``applyInPandas`` call.

The learner follows Breiman's random forest for regression: every tree is
grown on a bootstrap sample to full depth (nodes split until pure or
unsplittable), every feature is tried at every node, and a split is placed
halfway between two neighbouring distinct values.  Splits are exact: each
feature is coded by the rank of its distinct training values, so the best
split of a node is found from cumulative sums over its rows in that order.  All trees of
a forest grow together, level by level, as whole-array NumPy operations.
Ties between equally good splits go to the feature listed first, then to the
smaller threshold.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np


def stable_seed(*parts) -> int:
    """A 63-bit seed from the text of ``parts``; identical on every machine."""
    digest = hashlib.sha256("|".join(map(str, parts)).encode("utf-8")).digest()
    return int.from_bytes(digest[:8], "little") & ((1 << 63) - 1)


@dataclass
class Forest:
    """Trees in flat arrays; nodes ``0 .. n_trees-1`` are the roots.

    ``feature`` is -1 on leaves; a row goes left when its value is <= threshold.
    """

    features: list
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    n_trees: int

    def predict(self, X: np.ndarray) -> np.ndarray:
        """Mean of the trees' leaf values for each row of ``X`` (columns in ``features`` order)."""
        X = np.asarray(X, dtype=float)
        if X.shape[0] == 0:
            return np.zeros(0)
        return self.leaf_values(X).mean(axis=0)

    def predict_groups(self, X: np.ndarray, groups: int) -> np.ndarray:
        """Per group of consecutive trees (one forest each), the mean leaf value: groups x rows."""
        X = np.asarray(X, dtype=float)
        if X.shape[0] == 0:
            return np.zeros((groups, 0))
        leaves = self.leaf_values(X)
        return leaves.reshape(groups, self.n_trees // groups, X.shape[0]).mean(axis=1)

    def leaf_values(self, X: np.ndarray) -> np.ndarray:
        """Leaf value reached by each row in each tree: trees x rows."""
        m = X.shape[0]
        cur = np.repeat(np.arange(self.n_trees)[:, None], m, axis=1)
        rows = np.broadcast_to(np.arange(m), cur.shape)
        while True:
            f = self.feature[cur]
            inner = f >= 0
            if not inner.any():
                break
            x = X[rows, np.where(inner, f, 0)]
            nxt = np.where(x <= self.threshold[cur], self.left[cur], self.right[cur])
            cur = np.where(inner, nxt, cur)
        return self.value[cur]


def bootstrap(n: int, n_trees: int, seed: int) -> np.ndarray:
    """Multiplicities of n draws with replacement from n rows, per tree: trees x n."""
    rng = np.random.default_rng(seed)
    draws = rng.integers(0, n, size=(n_trees, n)) + (np.arange(n_trees) * n)[:, None]
    return np.bincount(draws.ravel(), minlength=n_trees * n).reshape(n_trees, n)


def grow_forests(X: np.ndarray, y: np.ndarray, n_trees: int, seeds, column_lists, features=None) -> Forest:
    """Grow one forest per (seed, column list) in a single pass over the rows.

    Forest k is trees ``k * n_trees .. (k + 1) * n_trees - 1``; it splits only
    on the columns of ``column_lists[k]`` and prefers the earlier of them on
    ties, as ``grow_forest`` on those columns in that order does.  Growing
    many small forests together shares the per-level array work.
    """
    X = np.asarray(X, dtype=float)
    n, p = X.shape
    if n == 0:
        raise ValueError("cannot fit a forest on no rows")
    mult = np.concatenate([bootstrap(n, n_trees, seed) for seed in seeds])
    priority = np.full((len(seeds) * n_trees, p), p, dtype=np.int64)
    for k, cols in enumerate(column_lists):
        for rank, c in enumerate(cols):
            priority[k * n_trees:(k + 1) * n_trees, c] = rank
    return grow_trees(X, y, mult, features, priority=priority)


def grow_forest(X: np.ndarray, y: np.ndarray, n_trees: int, seed: int, features=None) -> Forest:
    """Fit a bootstrap regression forest of ``n_trees`` fully grown trees."""
    X = np.asarray(X, dtype=float)
    n = X.shape[0]
    if n == 0:
        raise ValueError("cannot fit a forest on no rows")
    return grow_trees(X, y, bootstrap(n, n_trees, seed), features)


def grow_trees(X: np.ndarray, y: np.ndarray, mult: np.ndarray, features=None,
               priority: np.ndarray | None = None) -> Forest:
    """Grow one full-depth tree per row of ``mult`` (row weights of that tree).

    Among equally good splits the column listed first wins, then the smaller
    threshold.  ``priority`` (trees x columns) instead ranks the columns per
    tree, the column count marking a column the tree may not use.
    """
    X = np.asarray(X, dtype=float)
    y = np.asarray(y, dtype=float)
    n, p = X.shape
    n_trees = mult.shape[0]

    # Rank codes of each feature's distinct values; splits fall between codes.
    uniq, codes = [], np.empty((n, p), dtype=np.int64)
    for j in range(p):
        u, inv = np.unique(X[:, j], return_inverse=True)
        uniq.append(u)
        codes[:, j] = inv
    n_codes = np.array([len(u) for u in uniq], dtype=np.int64)
    flat_uniq = np.concatenate(uniq) if p else np.zeros(0)
    offset = np.r_[0, np.cumsum(n_codes)[:-1]] if p else np.zeros(0, dtype=np.int64)

    # Only rows with a positive weight take part in a tree.
    s_tree, s_row = np.nonzero(mult)
    w = mult[s_tree, s_row].astype(float)
    wy = w * y[s_row]
    wyy = wy * y[s_row]
    drawn_codes = np.ascontiguousarray(codes[s_row].T)
    # The drawn rows by node and, within it, by each feature's code.  Splits keep this order, so rows are sorted once.
    orders = [np.argsort(s_tree * n_codes[j] + drawn_codes[j], kind="stable") for j in range(p)]
    sizes = np.bincount(s_tree, minlength=n_trees)
    goes_left = np.zeros(s_tree.size, dtype=bool)

    cap = n_trees * (2 * n - 1)
    feature = np.full(cap, -1, dtype=np.int64)
    threshold = np.zeros(cap)
    left = np.full(cap, -1, dtype=np.int64)
    right = np.full(cap, -1, dtype=np.int64)
    value = np.zeros(cap)
    n_nodes = n_trees
    active = tree = np.arange(n_trees)

    while active.size:
        rows = orders[0] if p else np.arange(s_tree.size)
        start = np.cumsum(sizes) - sizes
        Wn, Sn, Qn = (np.add.reduceat(v[rows], start) for v in (w, wy, wyy))
        value[active] = Sn / Wn
        scale = np.maximum(Qn, 1.0)
        impure = (Qn - Sn * Sn / Wn > 1e-12 * scale) & (sizes > 1)
        if not p or not impure.any():
            break
        kept = np.repeat(impure, sizes)
        orders = [order[kept] for order in orders]
        active, tree, sizes, Wn, Sn, scale = (v[impure] for v in (active, tree, sizes, Wn, Sn, scale))

        A = active.size
        loc = np.repeat(np.arange(A), sizes)
        best_gain = np.full(A, -np.inf)
        best_feat = np.full(A, -1, dtype=np.int64)
        best_code = np.zeros(A, dtype=np.int64)
        best_next = np.zeros(A, dtype=np.int64)
        best_rank = np.full(A, p + 1, dtype=np.int64)
        for j in range(p):
            c_loc, c_gain, c_code, c_next = _best_cuts(loc, drawn_codes[j][orders[j]], w[orders[j]], wy[orders[j]],
                                                       Wn, Sn, scale)
            rank = np.full(c_loc.size, j) if priority is None else priority[tree[c_loc], j]
            tol = 1e-12 * scale[c_loc]
            better = (rank < p) & ((c_gain > best_gain[c_loc] + tol) | (
                (c_gain >= best_gain[c_loc] - tol) & (rank < best_rank[c_loc])))
            upd = c_loc[better]
            best_rank[upd] = rank[better]
            best_gain[upd] = c_gain[better]
            best_feat[upd] = j
            best_code[upd] = c_code[better]
            best_next[upd] = c_next[better]

        split = best_feat >= 0
        if not split.any():
            break
        if not split.all():
            kept = split[loc]
            orders = [order[kept] for order in orders]
            active, tree, sizes, best_feat, best_code, best_next = (
                v[split] for v in (active, tree, sizes, best_feat, best_code, best_next))
            loc = np.repeat(np.arange(active.size), sizes)
        k = active.size
        lo_ids = n_nodes + 2 * np.arange(k)
        n_nodes += 2 * k
        lo_val = flat_uniq[offset[best_feat] + best_code]
        hi_val = flat_uniq[offset[best_feat] + best_next]
        mid = (lo_val + hi_val) / 2.0
        mid = np.where(mid >= hi_val, lo_val, mid)
        feature[active] = best_feat
        threshold[active] = mid
        left[active] = lo_ids
        right[active] = lo_ids + 1

        # Rows move to their node's left or right child, in the order they have.
        rows = orders[0]
        lower = drawn_codes[best_feat[loc], rows] <= best_code[loc]
        goes_left[rows] = lower
        n_left = np.bincount(loc[lower], minlength=k)
        before = np.cumsum(n_left) - n_left
        to_left = (np.cumsum(sizes) - sizes - before - 1)[loc]
        to_right = (n_left + before)[loc] + np.arange(loc.size)
        for j, order in enumerate(orders):
            lower = goes_left[order]
            done = np.cumsum(lower)
            orders[j] = np.empty_like(order)
            orders[j][np.where(lower, to_left + done, to_right - done)] = order
        sizes = np.column_stack([n_left, sizes - n_left]).ravel()
        active = np.arange(n_nodes - 2 * k, n_nodes)
        tree = np.repeat(tree, 2)

    return Forest(
        features=list(features) if features is not None else list(range(p)),
        feature=feature[:n_nodes], threshold=threshold[:n_nodes], left=left[:n_nodes],
        right=right[:n_nodes], value=value[:n_nodes], n_trees=n_trees,
    )


def _best_cuts(loc, code, w, wy, Wn, Sn, scale):
    """Best split of each node between two codes, for rows ordered by node and code.

    Returns, for nodes that have a valid split: node index, gain (the part of the
    SSE that the split removes plus a constant), the code the split follows (the
    smallest reaching the best gain) and the next code present in the node.
    """
    cut = np.flatnonzero((code[1:] != code[:-1]) & (loc[1:] == loc[:-1]))
    if not cut.size:
        return cut, np.zeros(0), cut, cut
    node = loc[cut]
    Lw = np.cumsum(w)[cut] - (np.cumsum(Wn) - Wn)[node]
    Ls = np.cumsum(wy)[cut] - (np.cumsum(Sn) - Sn)[node]
    Rs = Sn[node] - Ls
    gain = Ls * Ls / Lw + Rs * Rs / (Wn[node] - Lw)
    first = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
    least = np.maximum.reduceat(gain, first) - 1e-12 * scale[node[first]]
    hits = np.flatnonzero(gain >= np.repeat(least, np.diff(first, append=cut.size)))
    chosen = hits[np.r_[True, node[hits[1:]] != node[hits[:-1]]]]
    at = cut[chosen]
    return node[chosen], gain[chosen], code[at], code[at + 1]
