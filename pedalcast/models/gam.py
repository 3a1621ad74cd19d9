"""Penalised Poisson additive models with P-splines.

Terms: 'f' factor (one indicator per level, ridge-penalised), 's' spline
(cubic B-splines on equally spaced knots over the training range, second
difference penalty, linear beyond the range) and 'cp' cyclic spline (a
periodic cubic B-spline basis whose penalty wraps around) (Eilers and Marx,
1996). Each term has mean 0 over the training rows. One smoothing weight,
shared by all terms, is chosen by UBRE over log-spaced values.

Fitting is pooled IRLS: each pass over the rows serves all smoothing weights.
It computes X'WX, X'Wz and the deviance per partition in ``mapInPandas`` and
sums them in Spark, so only parameter-sized matrices reach the driver, where
the small penalised systems are solved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.session import ensure_checkpoint_dir, ship_code_by_value

ship_code_by_value()

N_SPLINES = 20
DEGREE = 3
LAMBDAS = tuple(float(v) for v in np.logspace(-3, 3, 11))


@dataclass
class Term:
    feature: str
    kind: str
    lo: float = 0.0
    hi: float = 1.0
    levels: tuple[float, ...] = ()
    middle: float = 0.0

    @property
    def size(self) -> int:
        return len(self.levels) if self.kind == "f" else N_SPLINES


@dataclass
class GamSpec:
    terms: list[Term]
    means: np.ndarray | None = None
    coef: np.ndarray | None = None
    cov: np.ndarray | None = None
    lam: float | None = None
    info: dict = field(default_factory=dict)

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(t.feature for t in self.terms)

    def scorer(self) -> Callable[[np.ndarray], np.ndarray]:
        """Logs of the expected counts of an array of rows."""
        return lambda X: design(self, X) @ self.coef

    @property
    def n_coef(self) -> int:
        return 1 + sum(t.size for t in self.terms)


def _bspline(x: np.ndarray, knots: np.ndarray, k: int, n_basis: int) -> np.ndarray:
    """B-spline basis of degree k (Cox-de Boor) at x for the given knot vector."""
    x = np.asarray(x, dtype=float)
    B = np.zeros((len(x), len(knots) - 1))
    for i in range(len(knots) - 1):
        B[:, i] = (x >= knots[i]) & (x < knots[i + 1])
    for d in range(1, k + 1):
        nb = len(knots) - 1 - d
        Bn = np.zeros((len(x), nb))
        for i in range(nb):
            den1 = knots[i + d] - knots[i]
            den2 = knots[i + d + 1] - knots[i + 1]
            a = (x - knots[i]) / den1 * B[:, i] if den1 > 0 else 0.0
            b = (knots[i + d + 1] - x) / den2 * B[:, i + 1] if den2 > 0 else 0.0
            Bn[:, i] = a + b
        B = Bn
    return B[:, :n_basis]


def basis(term: Term, x: np.ndarray) -> np.ndarray:
    """Columns of one term for the values x."""
    x = np.asarray(x, dtype=float)
    if term.kind == "f":
        return np.stack([(x == lv).astype(float) for lv in term.levels], axis=1)
    span = term.hi - term.lo if term.hi > term.lo else 1.0
    if term.kind == "cp":
        # Periodic basis: N_SPLINES equally spaced knots over one period, wrapped.
        period = span
        h = period / N_SPLINES
        u = term.lo + np.mod(x - term.lo, period)
        knots = term.lo + h * np.arange(-DEGREE, N_SPLINES + DEGREE + 1)
        B = _bspline(u, knots, DEGREE, N_SPLINES + DEGREE)
        out = B[:, :N_SPLINES].copy()
        out[:, :DEGREE] += B[:, N_SPLINES:N_SPLINES + DEGREE]
        return out
    n_inner = N_SPLINES - DEGREE
    h = span / n_inner
    knots = term.lo + h * np.arange(-DEGREE, n_inner + DEGREE + 1)
    xc = np.clip(x, term.lo, term.hi - 1e-9 * span)
    B = _bspline(xc, knots, DEGREE, N_SPLINES)
    # Beyond the training range the spline continues linearly.
    out_lo, out_hi = x < term.lo, x > term.hi
    if out_lo.any() or out_hi.any():
        eps = 1e-6 * span
        d_lo = (_bspline(np.array([term.lo + eps]), knots, DEGREE, N_SPLINES) - _bspline(np.array([term.lo]), knots, DEGREE, N_SPLINES)) / eps
        d_hi = (_bspline(np.array([term.hi - eps * 2]), knots, DEGREE, N_SPLINES) - _bspline(np.array([term.hi - eps * 3]), knots, DEGREE, N_SPLINES)) / eps
        B[out_lo] += (x[out_lo] - term.lo)[:, None] * d_lo
        B[out_hi] += (x[out_hi] - term.hi)[:, None] * d_hi
    return B


def design(spec: GamSpec, X: np.ndarray) -> np.ndarray:
    """The intercept and every term's columns, less their training means once those are known."""
    full = np.hstack([np.ones((X.shape[0], 1)), *(basis(t, X[:, j]) for j, t in enumerate(spec.terms))])
    return full if spec.means is None else full - spec.means


def term_columns(spec: GamSpec) -> list[slice]:
    """Which columns of the design belong to each term."""
    ends = 1 + np.cumsum([t.size for t in spec.terms])
    return [slice(int(end) - t.size, int(end)) for end, t in zip(ends, spec.terms)]


def ranges(rows: DataFrame, terms: Sequence[tuple[str, str]]) -> list[Term]:
    """Terms with the range and middle value of their feature in ``rows``, factors with their (few) levels."""
    number = lambda f: F.col(f).cast("double")
    found = rows.agg(*[
        F.struct(F.min(number(f)).alias("lo"), F.max(number(f)).alias("hi"), F.percentile_approx(number(f), 0.5).alias("middle"),
                 (F.array_sort(F.collect_set(number(f))) if kind == "f" else F.array().cast("array<double>")).alias("levels")).alias(f)
        for f, kind in terms
    ]).first()
    if any(found[f].lo is None for f, _ in terms):
        raise ValueError("an additive model needs training rows")
    return [Term(f, kind, found[f].lo, found[f].hi, tuple(found[f].levels), found[f].middle) for f, kind in terms]


def penalty(spec: GamSpec) -> np.ndarray:
    """Block-diagonal penalty: second differences (wrapping for cyclic), ridge for factors."""
    S = np.zeros((spec.n_coef, spec.n_coef))
    i = 1
    for t in spec.terms:
        n = t.size
        if t.kind == "f":
            S[i : i + n, i : i + n] = np.eye(n)
        else:
            D = np.diff(np.eye(n), 2, axis=0)
            if t.kind == "cp":
                wrap = np.zeros((2, n))
                wrap[0, [n - 2, n - 1, 0]] = [1, -2, 1]
                wrap[1, [n - 1, 0, 1]] = [1, -2, 1]
                D = np.vstack([D, wrap])
            S[i : i + n, i : i + n] = D.T @ D
        i += n
    return S


def summed(parts: DataFrame, count: int, size: int) -> np.ndarray:
    """The sum of each of ``count`` vectors over rows (k, v), added up in Spark."""
    cells = parts.select("k", F.posexplode("v").alias("i", "x")).groupBy("k", "i").agg(F.sum("x").alias("x")).toPandas()
    out = np.zeros((count, size))
    out[cells["k"], cells["i"]] = cells["x"]
    return out


def column_means(rows: DataFrame, spec: GamSpec, features: Sequence[str]) -> np.ndarray:
    """Mean of every term column over the rows; 0 for the intercept."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({"k": [0], "v": [design(spec, pdf[list(features)].to_numpy(dtype=float)).sum(axis=0)]})

    sums = summed(rows.select(*features).mapInPandas(run, "k int, v array<double>"), 1, spec.n_coef)[0]
    means = sums / sums[0]
    means[0] = 0.0
    return means


def weighted_sums(rows: DataFrame, spec: GamSpec, betas: Sequence[np.ndarray | None], features: Sequence[str], label: str) -> list[tuple[np.ndarray, np.ndarray, float, float]]:
    """For each coefficient vector X'WX, X'Wz, the deviance and the row count. None starts from the counts themselves."""
    p = spec.n_coef
    upper = np.triu_indices(p)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((len(betas), len(upper[0]) + p + 2))
        for pdf in batches:
            X = design(spec, pdf[list(features)].to_numpy(dtype=float))
            y = pdf[label].to_numpy(dtype=float)
            for total, beta in zip(totals, betas):
                eta = np.log(y + 0.1) if beta is None else np.clip(X @ beta, -30, 30)
                mu = np.exp(eta)
                deviance = 2 * np.sum(y * np.log(np.where(y > 0, y, 1.0) / mu) * (y > 0) - (y - mu))
                total += np.concatenate([(X.T @ (X * mu[:, None]))[upper], X.T @ (mu * eta + y - mu), [deviance, len(y)]])
        yield pd.DataFrame({"k": range(len(betas)), "v": list(totals)})

    parts = rows.select(*features, label).mapInPandas(run, "k int, v array<double>")
    out = []
    for total in summed(parts, len(betas), len(upper[0]) + p + 2):
        half = np.zeros((p, p))
        half[upper] = total[: len(upper[0])]
        out.append((half + half.T - np.diag(np.diag(half)), total[len(upper[0]) : -2], total[-2], total[-1]))
    return out


def inverse(M: np.ndarray, spec: GamSpec, smoothing: np.ndarray) -> np.ndarray:
    """Inverse of the penalised system. Adding a constant to a term's coefficients changes nothing, so each term's are made to sum to 0."""
    A = M + smoothing
    for columns in term_columns(spec):
        A[columns, columns] += np.mean(np.diag(M))
    scale = 1 / np.sqrt(np.maximum(np.diag(A), 1e-300))
    return np.linalg.pinv(A * np.outer(scale, scale), rcond=1e-13, hermitian=True) * np.outer(scale, scale)


def fit_pooled(rows: DataFrame, terms: Sequence[tuple[str, str]], label: str, lambdas: Sequence[float] = LAMBDAS, max_iter: int = 50, tol: float = 1e-8) -> GamSpec:
    """Fit a penalised Poisson GAM by IRLS, choosing the smoothing weight by UBRE.

    The training rows are checkpointed once, so the passes read a small
    table instead of recomputing its lineage. Only fits whose deviance
    settles within ``max_iter`` passes are candidates; if none does, the job fails.
    """
    feats = [f for f, _ in terms]
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.select(*[F.col(f).cast("double").alias(f) for f in feats], F.col(label).cast("double").alias(label)).checkpoint()
    spec = GamSpec(ranges(rows, terms))
    spec.means = column_means(rows, spec, feats)
    S = penalty(spec)
    M, V, _, _ = weighted_sums(rows, spec, [None], feats, label)[0]
    betas = {lam: inverse(M, spec, lam * S) @ V for lam in lambdas}
    deviances: dict[float, float] = {}
    best = None
    for _ in range(max_iter):
        for lam, (M, V, deviance, n) in zip(list(betas), weighted_sums(rows, spec, list(betas.values()), feats, label)):
            A_inv = inverse(M, spec, lam * S)
            if abs(deviance - deviances.get(lam, np.inf)) > tol * (deviance + 1):
                betas[lam], deviances[lam] = A_inv @ V, deviance
                continue
            edf = float(np.trace(A_inv @ M))
            ubre = deviance / n + 2 * edf / n - 1
            if best is None or ubre < best["ubre"]:
                best = {"ubre": ubre, "edf": edf, "deviance": deviance, "n": n}
                spec.coef, spec.cov, spec.lam, spec.info = betas[lam], A_inv, lam, best
            del betas[lam]
        if not betas:
            break
    if best is None:
        raise ArithmeticError(f"no smoothing weight converged in {max_iter} passes")
    best["unconverged"] = len(betas)
    return spec


KINDS = {"f": "factor", "s": "spline", "cp": "cyclic"}
EFFECT_SCHEMA = "feature string, kind string, x double, effect double, lower double, upper double"


def term_grid(term: Term, points: int = 100) -> np.ndarray:
    """Every level of a factor, else evenly spaced values over the training range."""
    if term.kind == "f":
        return np.array(term.levels)
    return np.linspace(term.lo, term.hi, points) if term.hi > term.lo else np.array([term.lo])


def term_effects(spec: GamSpec, at_medians: bool = False) -> list[tuple]:
    """Each term over its grid with a 95% band: feature, kind, x, effect, lower, upper.

    The effect is the term's part of the log mean, or with ``at_medians`` the
    expected count while all other features are at their median.
    """
    out = []
    middles = np.array([t.middle for t in spec.terms])
    for j, (term, columns) in enumerate(zip(spec.terms, term_columns(spec))):
        xs = term_grid(term)
        X = np.tile(middles, (len(xs), 1))
        X[:, j] = xs
        D = design(spec, X)
        if not at_medians:
            D[:, : columns.start] = 0.0
            D[:, columns.stop :] = 0.0
        effect = D @ spec.coef
        margin = 1.959964 * np.sqrt(np.maximum(np.einsum("ij,jk,ik->i", D, spec.cov, D), 0))
        values = [effect, effect - margin, effect + margin]
        if at_medians:
            values = [np.exp(v) for v in values]
        out += [(term.feature, KINDS[term.kind], *map(float, row)) for row in zip(xs, *values)]
    return out
