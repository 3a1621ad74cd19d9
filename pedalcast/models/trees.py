"""Tree ensembles: scoring as Spark expressions and exact TreeSHAP attributions.

An ensemble is a base value plus trees; each tree is a node table with, per
node, the split feature, the threshold (a row with value < threshold goes
left), the two children, the training cover and, at leaves, the value. The
log-scale output of a row is base + sum of the leaves it reaches.

Scoring compiles every tree into nested CASE expressions, so it runs in
generated JVM code and can serve as the scorer of recursive forecasts.
Attributions use path-dependent TreeSHAP (Lundberg et al., 2020): for each
row and feature, the exact Shapley value of the set function "expected
output when the features in S are fixed and the others follow the tree's
cover-weighted branches". They run in ``mapInPandas`` over row batches with
the ensemble shipped to every task; the ensemble is small (trees x nodes).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcast.session import ship_code_by_value

ship_code_by_value()


@dataclass(frozen=True)
class Tree:
    """Node arrays; ``left[i] == -1`` marks a leaf."""

    feature: tuple[int, ...]
    threshold: tuple[float, ...]
    left: tuple[int, ...]
    right: tuple[int, ...]
    cover: tuple[float, ...]
    value: tuple[float, ...]

    def is_leaf(self, i: int) -> bool:
        return self.left[i] < 0

    def expected_value(self) -> float:
        """Cover-weighted mean of the leaves, the tree's output with nothing known."""

        def ev(i: int) -> float:
            if self.is_leaf(i):
                return self.value[i]
            l, r = self.left[i], self.right[i]
            return (self.cover[l] * ev(l) + self.cover[r] * ev(r)) / self.cover[i]

        return ev(0)

    def leaf_of(self, x: Sequence[float]) -> int:
        i = 0
        while not self.is_leaf(i):
            i = self.left[i] if x[self.feature[i]] < self.threshold[i] else self.right[i]
        return i


@dataclass(frozen=True)
class TreeEnsemble:
    features: tuple[str, ...]
    trees: tuple[Tree, ...]
    base: float = 0.0

    def log_mean(self, get: Callable[[str], Column]) -> Column:
        """The ensemble's log-scale output as a column expression."""
        cols = [get(f).cast("double") for f in self.features]

        def node(t: Tree, i: int) -> Column:
            if t.is_leaf(i):
                return F.lit(float(t.value[i]))
            return F.when(cols[t.feature[i]] < F.lit(float(t.threshold[i])), node(t, t.left[i])).otherwise(node(t, t.right[i]))

        out = F.lit(float(self.base))
        for t in self.trees:
            out = out + node(t, 0)
        return out

    def log_output(self, x: Sequence[float]) -> float:
        return self.base + sum(t.value[t.leaf_of(x)] for t in self.trees)

    def expected_value(self) -> float:
        return self.base + sum(t.expected_value() for t in self.trees)


    def scorer(self) -> Callable[[np.ndarray], np.ndarray]:
        """Log-scale outputs for an array of rows: all trees go down one level at a time."""
        starts = np.cumsum([0, *(len(t.feature) for t in self.trees)])
        joined = lambda part: np.concatenate([np.asarray(getattr(t, part)) for t in self.trees] or [np.empty(0)])
        feature, threshold, value = joined("feature").astype(int), joined("threshold"), joined("value")
        offset, own = np.repeat(starts[:-1], np.diff(starts)), np.arange(starts[-1])
        left, right = (np.where(joined(side) < 0, own, joined(side) + offset).astype(int) for side in ("left", "right"))

        def log_means(X: np.ndarray) -> np.ndarray:
            at = np.tile(starts[:-1], (len(X), 1))
            while True:
                below = np.where(np.take_along_axis(X, np.maximum(feature[at], 0), axis=1) < threshold[at], left[at], right[at])
                if (below == at).all():
                    return self.base + value[at].sum(axis=1)
                at = below

        return log_means


# ------------------------------------------------------------- TreeSHAP ---

ROWS_PER_STEP = 256


@dataclass(frozen=True)
class Leaves:
    """What each leaf of a tree asks of the features on its path; arrays are (leaf, position), a repeated feature takes one position.

    A row meets the condition of a position if low <= x < high. ``share`` is
    the part of the cover that meets it when the feature is unknown. Unused
    positions have feature -1 and hold for every row.
    """

    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray
    value: np.ndarray


def leaves_of(tree: Tree) -> Leaves:
    paths, open_nodes = [], [(0, {})]
    while open_nodes:
        node, asked = open_nodes.pop()
        if tree.is_leaf(node):
            paths.append((tree.value[node], asked))
            continue
        f, cut = tree.feature[node], tree.threshold[node]
        low, high, share = asked.get(f, (-np.inf, np.inf, 1.0))
        for child, bounds in ((tree.left[node], (low, min(high, cut))), (tree.right[node], (max(low, cut), high))):
            open_nodes.append((child, asked | {f: (*bounds, share * tree.cover[child] / tree.cover[node])}))
    width = max(1, *(len(asked) for _, asked in paths))
    table = np.tile([-1.0, -np.inf, np.inf, 1.0], (len(paths), width, 1))
    for row, (_, asked) in zip(table, paths):
        for place, (f, condition) in zip(row, asked.items()):
            place[:] = f, *condition
    return Leaves(table[..., 0].astype(int), *(table[..., i] for i in (1, 2, 3)), np.array([value for value, _ in paths]))


def tree_shap(tree: Tree, X: np.ndarray) -> np.ndarray:
    """Exact path-dependent Shapley values of one tree, (row, feature), for all rows at once.

    With known features S a leaf adds its value times a product over its path:
    1 or 0 for a known feature, its share for an unknown one. The Shapley value
    of a feature averages over all orders in which features become known. That
    average equals an integral over the chance t that each other feature is
    known. The integrand is a polynomial in t, so a Gauss rule gives it exactly.
    """
    leaves, out = leaves_of(tree), np.zeros(X.shape)
    width = leaves.feature.shape[1]
    points, weights = np.polynomial.legendre.leggauss(width // 2 + 1)
    for start in range(0, len(X), ROWS_PER_STEP):
        x = X[start : start + ROWS_PER_STEP][:, np.maximum(leaves.feature, 0)]
        # A missing value never lies below a threshold, so it goes right.
        met = ((leaves.feature < 0) | (~(x < leaves.low) & ((x < leaves.high) | np.isinf(leaves.high)))).astype(float)
        others = np.zeros(met.shape)
        for t, weight in zip((points + 1) / 2, weights / 2):
            factor = t * met + (1 - t) * leaves.share
            before, after = np.ones(met.shape), np.ones(met.shape)
            np.cumprod(factor[..., :-1], axis=-1, out=before[..., 1:])
            np.cumprod(factor[..., :0:-1], axis=-1, out=after[..., -2::-1])
            others += weight * before * after
        part = others * (met - leaves.share) * leaves.value[:, None]
        for f in range(X.shape[1]):
            out[start : start + ROWS_PER_STEP, f] += part[:, leaves.feature == f].sum(axis=1)
    return out


def ensemble_shap(ens: TreeEnsemble, X: np.ndarray) -> np.ndarray:
    """Shapley values of all trees, (row, feature)."""
    return sum((tree_shap(t, X) for t in ens.trees), np.zeros(X.shape))


def attributions(rows: DataFrame, ens: TreeEnsemble, keys: Sequence[str]) -> DataFrame:
    """Per row and feature: (keys..., feature, value, base_value).

    Per row, base_value + sum of values equals the log-scale output.
    """
    feats = list(ens.features)
    base = float(ens.expected_value())
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.select(*keys).schema.fields)
    schema = f"{key_schema}, feature string, value double, base_value double"

    key_cols = [f"_k{i}" for i in range(len(keys))]
    feat_cols = [f"_f{j}" for j in range(len(feats))]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            x = pdf[feat_cols].to_numpy(dtype=float)
            phi = ensemble_shap(ens, x)
            out = {k: np.repeat(pdf[c].to_numpy(), len(feats)) for k, c in zip(keys, key_cols)}
            out["feature"] = np.tile(np.array(feats, dtype=object), len(pdf))
            out["value"] = phi.reshape(-1)
            out["base_value"] = np.full(len(pdf) * len(feats), base)
            yield pd.DataFrame(out)

    projected = rows.select(
        *[F.col(k).alias(c) for k, c in zip(keys, key_cols)],
        *[F.col(f).cast("double").alias(c) for f, c in zip(feats, feat_cols)],
    )
    return projected.mapInPandas(run, schema)


def importance(attr: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean absolute attribution per feature over the explained rows, ranked."""
    from pyspark.sql import Window

    imp = attr.groupBy("feature").agg(F.avg(F.abs("value")).alias("importance"))
    # One row per feature: ordering them in one partition is bounded.
    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    return imp.withColumn("rank", F.row_number().over(w).cast("int"))
