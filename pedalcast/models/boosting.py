"""Gradient-boosted trees with Poisson loss (second-order boosting).

Per row with current log prediction F and count y the gradient is
exp(F) - y and the hessian exp(F + max_delta); a leaf's value is
-G / (H + lambda), clipped to +-max_delta before the learning rate (Chen and
Guestrin, 2016). Features are cut into quantile bins, and a split sends
rows with value < threshold left. A split needs at least
``min_child_weight`` hessian on each side. Node covers (hessian sums) are
kept, so the trees can be explained with TreeSHAP.

Two shapes share the split finder:

* ``fit_pooled``: one model over a large table. Each tree level is one Spark
  job that adds up gradients and hessians per (node, feature, bin) in every
  task; only these histograms (nodes x features x bins) reach the driver.
* ``fit_arrays``: the same algorithm in NumPy for one task, used for marts and
  to run many independent fits (settings x folds) of a mart in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.models.gam import summed
from pedalcast.models.trees import Tree, TreeEnsemble
from pedalcast.session import ensure_checkpoint_dir, ship_code_by_value

ship_code_by_value()


@dataclass(frozen=True)
class BoostParams:
    max_depth: int = 3
    n_trees: int = 100
    learning_rate: float = 0.1
    min_child_weight: float = 1.0
    reg_lambda: float = 1.0
    max_delta: float = 0.7
    n_bins: int = 64


# Boosted-tree search grid: depth, trees, learning rate, minimum child weight.
SEARCH_DEPTHS = (3, 5, 7)
SEARCH_TREES = (100, 200, 300)
SEARCH_RATES = (0.03, 0.05, 0.1)
SEARCH_MIN_CHILD = (1, 3, 5, 7)


def best_split(G: np.ndarray, H: np.ndarray, p: BoostParams):
    """Best (gain, feature, bin) of one node from its per-feature bin histograms.

    ``G`` and ``H`` have shape (features, bins). Splitting at bin b sends
    bins <= b left. Returns None when no split has positive gain.
    """
    gl = np.cumsum(G, axis=1)[:, :-1]
    hl = np.cumsum(H, axis=1)[:, :-1]
    gt, ht = G.sum(axis=1, keepdims=True), H.sum(axis=1, keepdims=True)
    gr, hr = gt - gl, ht - hl
    lam = p.reg_lambda
    gain = gl**2 / (hl + lam) + gr**2 / (hr + lam) - gt**2 / (ht + lam)
    ok = (hl >= p.min_child_weight) & (hr >= p.min_child_weight)
    gain = np.where(ok, gain, -np.inf)
    if gain.size == 0:
        return None
    f, b = np.unravel_index(int(np.argmax(gain)), gain.shape)
    if not np.isfinite(gain[f, b]) or gain[f, b] <= 1e-12:
        return None
    return float(gain[f, b]), int(f), int(b)


def leaf_value(g: float, h: float, p: BoostParams) -> float:
    raw = -g / (h + p.reg_lambda)
    return float(np.clip(raw, -p.max_delta, p.max_delta) * p.learning_rate)


class _TreeBuilder:
    def __init__(self):
        self.feature, self.threshold, self.left, self.right, self.cover, self.value = [], [], [], [], [], []

    def add(self, cover: float) -> int:
        for lst, v in ((self.feature, -1), (self.threshold, 0.0), (self.left, -1), (self.right, -1), (self.cover, cover), (self.value, 0.0)):
            lst.append(v)
        return len(self.feature) - 1

    def tree(self) -> Tree:
        return Tree(tuple(self.feature), tuple(self.threshold), tuple(self.left), tuple(self.right), tuple(self.cover), tuple(self.value))


def quantile_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    qs = np.quantile(values, np.linspace(0, 1, n_bins + 1)[1:-1]) if len(values) else np.array([])
    return np.unique(qs)


def fit_arrays(X: np.ndarray, y: np.ndarray, features: Sequence[str], p: BoostParams, edges: list[np.ndarray] | None = None) -> TreeEnsemble:
    """Fit on in-memory arrays (one task): histogram boosting with Poisson loss."""
    n, m = X.shape
    edges = edges or [quantile_edges(X[:, j], p.n_bins) for j in range(m)]
    bins = np.stack([np.searchsorted(edges[j], X[:, j], side="right") for j in range(m)], axis=1) if m else np.zeros((n, 0), int)
    nb = max((len(e) + 1 for e in edges), default=1)
    cells = bins + np.arange(m) * nb
    base = math.log(max(float(np.mean(y)), 1e-9))
    Fx = np.full(n, base)
    trees = []
    for _ in range(p.n_trees):
        g = np.exp(Fx) - y
        h = np.exp(Fx + p.max_delta)
        tb = _TreeBuilder()
        root = tb.add(float(h.sum()))
        frontier = [(root, np.arange(n))]
        for _depth in range(p.max_depth):
            nxt = []
            for node, idx in frontier:
                mine = cells[idx].ravel()
                G, H = (np.bincount(mine, weights=np.repeat(v[idx], m), minlength=m * nb).reshape(m, nb) for v in (g, h))
                s = best_split(G, H, p)
                if s is None or s[2] >= len(edges[s[1]]):
                    continue
                _, f, b = s
                go_left = bins[idx, f] <= b
                li, ri = idx[go_left], idx[~go_left]
                l = tb.add(float(h[li].sum())); r = tb.add(float(h[ri].sum()))
                tb.feature[node], tb.threshold[node], tb.left[node], tb.right[node] = f, float(edges[f][b]), l, r
                nxt += [(l, li), (r, ri)]
            frontier = nxt
            if not frontier:
                break
        update = np.zeros(n)
        leaf_rows = _route(tb, X)
        for leaf, idx in leaf_rows.items():
            v = leaf_value(float(g[idx].sum()), float(h[idx].sum()), p)
            tb.value[leaf] = v
            update[idx] = v
        Fx = Fx + update
        trees.append(tb.tree())
    return TreeEnsemble(tuple(features), tuple(trees), base)


def _route(tb: _TreeBuilder, X: np.ndarray) -> dict[int, np.ndarray]:
    out: dict[int, np.ndarray] = {}
    stack = [(0, np.arange(X.shape[0]))]
    while stack:
        node, idx = stack.pop()
        if tb.left[node] < 0:
            out[node] = idx
            continue
        go = X[idx, tb.feature[node]] < tb.threshold[node]
        stack += [(tb.left[node], idx[go]), (tb.right[node], idx[~go])]
    return out


def tree_outputs(t: Tree, X: np.ndarray) -> np.ndarray:
    """Leaf value reached by each row of X."""
    out = np.empty(X.shape[0])
    stack = [(0, np.arange(X.shape[0]))]
    while stack:
        node, idx = stack.pop()
        if t.left[node] < 0:
            out[idx] = t.value[node]
            continue
        go = X[idx, t.feature[node]] < t.threshold[node]
        stack += [(t.left[node], idx[go]), (t.right[node], idx[~go])]
    return out


def staged_log_outputs(ens: TreeEnsemble, X: np.ndarray, sizes: Sequence[int]) -> dict[int, np.ndarray]:
    """Log outputs of the ensembles made of the first k trees, for each k in ``sizes``."""
    acc = np.full(X.shape[0], ens.base)
    out = {}
    for i, t in enumerate(ens.trees, 1):
        acc = acc + tree_outputs(t, X)
        if i in sizes:
            out[i] = acc.copy()
    return out


# ----------------------------------------------------------------- pooled ---


#: Trees that tasks replay on their rows before the rows' scores are stored again.
TREES_PER_CHECKPOINT = 10


@dataclass(frozen=True)
class BinTree:
    """A tree over bins: rows whose bin of ``feature`` is at most ``cut`` go left; leaves lead to themselves."""

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def nodes(self, bins: np.ndarray) -> np.ndarray:
        """The node that each row ends in."""
        at, rows = np.zeros(len(bins), np.int64), np.arange(len(bins))
        while True:
            below = np.where(bins[rows, self.feature[at]] <= self.cut[at], self.left[at], self.right[at])
            if (below == at).all():
                return at
            at = below


def bin_tree(tb: _TreeBuilder, cuts: dict[int, int]) -> BinTree:
    own = np.arange(len(tb.feature))
    left, right = (np.where(np.array(side) < 0, own, side) for side in (tb.left, tb.right))
    return BinTree(np.maximum(tb.feature, 0), np.array([cuts.get(i, 0) for i in own]), left, right, np.array(tb.value))


def unpacked(pdf: pd.DataFrame, trees: Sequence[BinTree]) -> tuple[np.ndarray, np.ndarray]:
    """The bins (row, feature) of a batch, and its scores after these trees."""
    bins = np.frombuffer(b"".join(pdf["bins"]), np.uint16).reshape(len(pdf), -1)
    return bins, pdf["score"].to_numpy(float) + sum(t.value[t.nodes(bins)] for t in trees)


def binned(rows: DataFrame, features: Sequence[str], label: str, edges: Sequence[np.ndarray], score: float) -> DataFrame:
    """Per row the bin of each feature (how many edges are no larger), packed, the label y and a first score."""
    feats = list(features)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            bins = np.stack([np.searchsorted(e, pdf[f].to_numpy(float), side="right") for e, f in zip(edges, feats)], axis=1)
            yield pd.DataFrame({"bins": [row.tobytes() for row in bins.astype(np.uint16)], "y": pdf["_label"].to_numpy(float), "score": score})

    values = rows.select(*[F.col(f).cast("double").alias(f) for f in feats], F.col(label).cast("double").alias("_label"))
    return values.mapInPandas(run, "bins binary, y double, score double")


def histograms(state: DataFrame, recent: Sequence[BinTree], growing: BinTree, wanted: Sequence[int], shape: tuple[int, int], p: BoostParams) -> np.ndarray:
    """Sums of gradients and hessians, (2, wanted node, feature, bin): one array a task, added up in Spark."""
    slots = np.full(len(growing.feature), -1)
    slots[list(wanted)] = np.arange(len(wanted))
    features, bins_each = shape
    cells = len(wanted) * features * bins_each

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, cells))
        for pdf in batches:
            bins, score = unpacked(pdf, recent)
            slot = slots[growing.nodes(bins)]
            asked = slot >= 0
            at = ((slot[asked, None] * features + np.arange(features)) * bins_each + bins[asked]).ravel()
            for sums, each in zip(total, (np.exp(score) - pdf["y"].to_numpy(float), np.exp(score + p.max_delta))):
                sums += np.bincount(at, weights=np.repeat(each[asked], features), minlength=cells)
        yield pd.DataFrame({"k": [0, 1], "v": list(total)})

    return summed(state.mapInPandas(run, "k int, v array<double>"), 2, cells).reshape(2, len(wanted), features, bins_each)


def fit_pooled(rows: DataFrame, features: Sequence[str], label: str, p: BoostParams) -> TreeEnsemble:
    """Fit one ensemble over a table of any size, with one Spark job for each level of a tree.

    Bin edges come from approximate quantiles. Below the root only the sums of
    left children are counted; those of right ones are what is left of their
    parent's. The rows' scores are stored in the shared folder after every few
    trees, so a lost executor never replays more than these.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    feats = list(features)
    qs = [i / p.n_bins for i in range(1, p.n_bins)]
    first = rows.agg(
        F.avg(F.col(label).cast("double")).alias("mean"),
        *[F.percentile_approx(F.col(f).cast("double"), qs, 10000).alias(f"e{j}") for j, f in enumerate(feats)],
    ).first()
    edges = [np.unique(np.array(first[f"e{j}"] or [], dtype=float)) for j in range(len(feats))]
    shape = len(feats), max((len(e) + 1 for e in edges), default=1)
    base = math.log(max(float(first["mean"] or 0), 1e-9))
    state = binned(rows, feats, label, edges, base).checkpoint()
    trees, recent = [], []
    for number in range(p.n_trees):
        tb, cuts = _TreeBuilder(), {}
        sums = {tb.add(0.0): histograms(state, recent, BinTree(*(np.zeros(1, int) for _ in range(5))), [0], shape, p)[:, 0]}
        tb.cover[0] = float(sums[0][1, 0].sum())
        tb.value[0] = leaf_value(float(sums[0][0, 0].sum()), tb.cover[0], p)
        for depth in range(p.max_depth):
            pairs = []
            for node, (G, H) in sums.items():
                s = best_split(G, H, p)
                if s is None or s[2] >= len(edges[s[1]]):
                    continue
                _, f, b = s
                sides = []
                for part in (slice(None, b + 1), slice(b + 1, None)):
                    sides.append(tb.add(float(H[f, part].sum())))
                    tb.value[sides[-1]] = leaf_value(float(G[f, part].sum()), tb.cover[sides[-1]], p)
                tb.feature[node], tb.threshold[node], tb.value[node], cuts[node] = f, float(edges[f][b]), 0.0, b
                tb.left[node], tb.right[node] = sides
                pairs.append((node, *sides))
            if not pairs or depth == p.max_depth - 1:
                break
            counted = histograms(state, recent, bin_tree(tb, cuts), [left for _, left, _ in pairs], shape, p)
            sums = {side: x for i, (node, left, right) in enumerate(pairs) for side, x in ((left, counted[:, i]), (right, sums[node] - counted[:, i]))}
        trees.append(tb.tree())
        recent.append(bin_tree(tb, cuts))
        if len(recent) == TREES_PER_CHECKPOINT and number < p.n_trees - 1:
            state, recent = rescored(state, recent).checkpoint(), []
    return TreeEnsemble(tuple(feats), tuple(trees), base)


def rescored(state: DataFrame, trees: Sequence[BinTree]) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf.assign(score=unpacked(pdf, trees)[1])

    return state.mapInPandas(run, state.schema)


def fit_in_task(rows: DataFrame, features: Sequence[str], label: str, p: BoostParams) -> TreeEnsemble:
    """Fit one ensemble in a single task, for tables as small as a mart of vehicle types; ``fit_pooled`` takes larger ones."""
    feats = list(features)
    parts = [field.name for field in fields(Tree)]
    kinds = {"feature": "int", "left": "int", "right": "int"}

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        ens = fit_arrays(pdf[feats].to_numpy(float), pdf["_label"].to_numpy(float), feats, p)
        return pd.DataFrame([(i, ens.base, *(list(getattr(t, part)) for part in parts)) for i, t in enumerate(ens.trees)], columns=["tree", "base", *parts])

    values = rows.select(*[F.col(f).cast("double").alias(f) for f in feats], F.col(label).cast("double").alias("_label"))
    schema = ", ".join(["tree int, base double", *(f"`{part}` array<{kinds.get(part, 'double')}>" for part in parts)])
    trees = sorted(values.groupBy().applyInPandas(run, schema).collect(), key=lambda r: r.tree)
    if not trees:
        raise ValueError("boosted trees need training rows")
    return TreeEnsemble(tuple(feats), tuple(Tree(*(tuple(r[part]) for part in parts)) for r in trees), trees[0].base)


def score_settings(rows: DataFrame, features: Sequence[str], label: str, settings: Sequence[tuple[int, float, float]], sizes: Sequence[int]) -> DataFrame:
    """Fit each (depth, rate, least child weight) on every fold of ``rows`` and score its first k trees, k in ``sizes``.

    ``rows`` has fold and role (train or test) beside features and label, and
    must be small enough for one task per fold, as a mart is: its rows are
    bounded by periods and vehicle types. Every fit is a group of its own. r2
    and rmse are null if a fold lacks a side; r2 also if its test labels are all equal.
    """
    feats = list(features)
    grid = F.array(*[F.struct(F.lit(d).alias("max_depth"), F.lit(float(r)).alias("learning_rate"), F.lit(float(w)).alias("min_child_weight")) for d, r, w in settings])
    keys = ["max_depth", "learning_rate", "min_child_weight", "fold"]
    values = [F.col(f).cast("double").alias(f) for f in feats]
    spread = rows.select("fold", "role", *values, F.col(label).cast("double").alias("_label"), F.explode(grid).alias("s")).select("*", "s.*").drop("s")

    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        X, y, train = pdf[feats].to_numpy(float), pdf["_label"].to_numpy(float), (pdf["role"] == "train").to_numpy()
        r2, rmse = dict.fromkeys(sizes), dict.fromkeys(sizes)
        if train.any() and not train.all():
            ens = fit_arrays(X[train], y[train], feats, BoostParams(max_depth=int(key[0]), n_trees=max(sizes), learning_rate=key[1], min_child_weight=key[2]))
            for k, log_mean in staged_log_outputs(ens, X[~train], sizes).items():
                mse = float(np.mean((y[~train] - np.exp(log_mean)) ** 2))
                rmse[k], spread_of_y = mse**0.5, float(np.var(y[~train]))
                r2[k] = 1 - mse / spread_of_y if spread_of_y > 0 else None
        return pd.DataFrame([(*key, k, r2[k], rmse[k]) for k in sizes], columns=[*keys, "n_trees", "r2", "rmse"])

    # A fixed count: adaptive execution would merge the small groups into few tasks.
    spread = spread.repartition(3 * len(settings), *keys)
    return spread.groupBy(*keys).applyInPandas(run, "max_depth int, learning_rate double, min_child_weight double, fold int, n_trees int, r2 double, rmse double")


def node_table(ens: TreeEnsemble) -> list[tuple]:
    """The ensemble as rows (tree, node, feature, threshold, left, right, cover, value)."""
    out = []
    for ti, t in enumerate(ens.trees):
        for i in range(len(t.feature)):
            leaf = t.left[i] < 0
            out.append((ti, i, None if leaf else ens.features[t.feature[i]], None if leaf else t.threshold[i],
                        None if leaf else t.left[i], None if leaf else t.right[i], t.cover[i], t.value[i] if leaf else None))
    return out


NODE_SCHEMA = "tree int, node int, feature string, threshold double, left int, right int, cover double, value double"
