"""Seasonal ARIMA per series: Kalman likelihood, fitting, forecasting, order search.

Each series is sequential, so scale comes from many series (and many
candidate orders) fitted in parallel: series are packed into one row each
(their length is bounded by the calendar span), candidate orders are
exploded beside them, and each task fits its series of one order side by side
with NumPy. No covariates, no trend, no constant.

The model is put in state-space form: the AR polynomial
phi(B) Phi(B^s) (1-B)^d (1-B^s)^D and the MA polynomial theta(B) Theta(B^s)
are expanded, and a Kalman filter with a large initial variance (an
approximate diffuse start) evaluates the Gaussian likelihood, skipping
missing points (Durbin and Koopman, 2012). Stationarity and invertibility
are not enforced. Parameters are fitted by maximising the likelihood with
Nelder-Mead from zero; a fit that fails is reported as a status.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.functions import calendar as cal
from pedalcast.session import ship_code_by_value

ship_code_by_value()

DIFFUSE = 1e6
#: Likelihood evaluations after which a fit is given up as unconverged.
MAX_EVALS = 2000
DEFAULT_ORDER = (1, 1, 1)
DEFAULT_SEASONAL = (1, 0, 1)


@dataclass(frozen=True)
class Order:
    p: int
    d: int
    q: int
    P: int
    D: int
    Q: int
    s: int

    @property
    def n_params(self) -> int:
        return self.p + self.q + self.P + self.Q

    def label(self) -> str:
        return f"({self.p},{self.d},{self.q})({self.P},{self.D},{self.Q},{self.s})"


def search_grid(s: int) -> list[Order]:
    """The 60 candidate orders: every p, d, q, P, D, Q in {0, 1} except p = q = P = Q = 0."""
    out = []
    for p, d, q, P, D, Q in itertools.product((0, 1), repeat=6):
        if p == q == P == Q == 0:
            continue
        out.append(Order(p, d, q, P, D, Q, s))
    return out


def _product(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Product of polynomials, given by their coefficients from the lowest power up."""
    out = np.zeros((len(x) + len(y) - 1, *x.shape[1:]))
    for i in range(len(x)):
        out[i : i + len(y)] += x[i] * y
    return out


def _polys(order: Order, params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """AR and MA polynomials; ``params`` may have a column for each of many series."""
    o = order
    phi, theta, sphi, stheta = np.split(params, np.cumsum([o.p, o.q, o.P]))

    def poly(coefs: np.ndarray, step: int) -> np.ndarray:
        out = np.zeros((step * len(coefs) + 1, *params.shape[1:]))
        out[0], out[step::step] = 1.0, coefs
        return out

    full_ar = _product(poly(-phi, 1), poly(-sphi, o.s))
    minus_one = -np.ones((1, *params.shape[1:]))
    for step in [1] * o.d + [o.s] * o.D:
        full_ar = _product(poly(minus_one, step), full_ar)
    return full_ar, _product(poly(theta, 1), poly(stheta, o.s))


def _state_sizes(order: Order, params: np.ndarray) -> np.ndarray:
    """Elements of the state: as many as the highest lags with a coefficient other than zero need."""
    highest = [np.max(np.arange(len(c)).reshape(-1, *[1] * (c.ndim - 1)) * (c != 0), axis=0) for c in _polys(order, params)]
    return np.maximum(np.maximum(highest[0], highest[1] + 1), 1)


def _first_columns(order: Order, params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First column of the transition matrix, and how a shock enters the state."""
    k = int(np.max(_state_sizes(order, params)))
    ar, ma = _polys(order, params)
    fill = lambda x: np.concatenate([x[:k], np.zeros((max(k - len(x), 0), *x.shape[1:]))])
    return fill(-ar[1:]), fill(ma)


def _state_space(order: Order, params: np.ndarray):
    a, R = _first_columns(order, params)
    T = np.eye(len(a), k=1)
    T[:, 0] = a
    return T, R


def kalman(order: Order, params: np.ndarray, z: np.ndarray):
    """Filter z (NaN = missing). Returns (sum v^2/F, sum log F, n used, final predicted state, P)."""
    T, R = _state_space(order, params)
    k = T.shape[0]
    a = np.zeros(k)
    P = np.eye(k) * DIFFUSE
    RR = np.outer(R, R)
    ssq = 0.0
    logdet = 0.0
    n = 0
    for y in z:
        if not np.isnan(y):
            v = y - a[0]
            f = P[0, 0]
            if f <= 0 or not np.isfinite(f):
                raise FloatingPointError("non-positive prediction variance")
            K = P[:, 0] / f
            a = a + K * v
            P = P - np.outer(K, P[0, :])
            if f < DIFFUSE / 100:
                ssq += v * v / f
                logdet += math.log(f)
                n += 1
        a = T @ a
        P = T @ P @ T.T + RR
    return ssq, logdet, n, a, P


#: Bytes that the covariance matrices of a block of series take: few enough for a core's cache.
BLOCK_BYTES = 2**19
#: Fewer series than this are filtered one by one, which is faster unless their states are large.
FEW, LARGE_STATE = 4, 30


def kalman_many(order: Order, params: np.ndarray, z: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``kalman`` for many series at once: (sum v^2/F, sum log F, n used) of each; where that would raise, the first is NaN.

    ``params`` has a row per series, ``z`` a column per series, which all end at
    the last row; ``starts`` is each one's first row. All need states of the same
    size. The transition matrix only
    shifts the state and adds its first element at the model's lags, so
    products with it are done as shifts, with the same roundings.
    """
    ar, ma = _first_columns(order, params.T)
    k, m = ar.shape
    ar_lags, ma_lags = np.flatnonzero(ar.any(axis=1)), np.flatnonzero(ma.any(axis=1))
    noise = [(i, ma[i] * ma) for i in ma_lags]
    a, P, start = np.zeros((k + 1, m)), np.zeros((k, k, m)), np.eye(k)[:, :, None] * DIFFUSE
    buffers = np.zeros((2, k + 1, k + 1, m))
    known, begins = ~np.isnan(z), set(starts.tolist())
    complete, y = known.all(axis=1).tolist(), np.where(known, z, 0.0)
    v, f = np.zeros(z.shape), np.ones(z.shape)
    with np.errstate(all="ignore"):
        for t in range(min(begins), len(z)):
            if t in begins:
                a[:, starts == t], P[:, :, starts == t] = 0.0, start
            f[t] = P[0, 0]
            v[t] = y[t] - a[0]
            K = P[:, 0] / f[t]
            if not complete[t]:
                K[:, ~known[t]] = 0.0
            a[:k] += K * v[t]
            a[:k] = ar * a[0] + a[1:]
            # One row and column more than the state has: zeros that move in.
            moved = buffers[t % 2]
            np.multiply(K[:, None], P[0], out=moved[:k, :k])
            np.subtract(P, moved[:k, :k], out=moved[:k, :k])
            moved[k], moved[:, k] = 0.0, 0.0
            if not complete[t]:  # else the first row is zero
                for i in ar_lags:
                    moved[i + 1] += ar[i] * moved[0]
            P = moved[1:, 1:]
            for j in ar_lags:
                P[:, j] += moved[1:, 0] * ar[j]
            for i, added in noise:
                P[i] += added
        used = known & (np.arange(len(z))[:, None] >= starts)
        bad = (used & ~((f > 0) & np.isfinite(f))).any(axis=0)
        used &= f < DIFFUSE / 100
        total = lambda x: np.cumsum(np.vstack([np.zeros(m), np.where(used, x, 0.0)]), axis=0)[-1]
        return np.where(bad, np.nan, total(v * v / f)), total(np.log(f)), used.sum(axis=0)


def sums_of(order: Order, params: np.ndarray, z: np.ndarray) -> tuple[float, float, int]:
    """What ``kalman_many`` returns, of one series."""
    try:
        return kalman(order, params, z)[:3]
    except FloatingPointError:
        return math.nan, 0.0, 0


def neg_logliks(ssq: np.ndarray, logdet: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Negative log-likelihoods from the filter's sums, infinite where it failed."""
    with np.errstate(all="ignore"):
        out = 0.5 * (n * np.log(2 * math.pi * (ssq / n)) + logdet + n)
        return np.where((n > 0) & np.isfinite(ssq) & (ssq > 0), out, np.inf)


def nelder_mead(f, x0: np.ndarray, max_evals: int = MAX_EVALS, tol: float = 1e-8) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimise many functions side by side, each with a Nelder-Mead simplex of its own.

    ``x0`` has a row per function; ``f(which, places)`` evaluates the functions
    numbered ``which``, one place each. Returns their best places, the values
    there, and whether each search settled within ``max_evals`` evaluations.
    """
    m, n = x0.shape
    everyone = np.arange(m)
    if n == 0:
        return x0, f(everyone, x0), np.ones(m, dtype=bool)
    pts = np.stack([x0, *(x0 + step for step in np.eye(n) * 0.1)], axis=1)
    vals = np.stack([f(everyone, pts[:, i]) for i in range(n + 1)], axis=1)
    evals, settled = np.full(m, n + 1), np.zeros(m, dtype=bool)
    while len(at := np.flatnonzero(~settled & (evals < max_evals))):
        order = np.argsort(vals[at], axis=1)
        p, v = np.take_along_axis(pts[at], order[:, :, None], axis=1), np.take_along_axis(vals[at], order, axis=1)
        pts[at], vals[at] = p, v
        with np.errstate(invalid="ignore"):
            near = (np.abs(v[:, -1] - v[:, 0]) <= tol * (np.abs(v[:, 0]) + tol)) & np.isfinite(v[:, 0])
        settled[at[near]] = True
        at, p, v = at[~near], p[~near], v[~near]
        if not len(at):
            continue
        centroid, worst = p[:, :-1].mean(axis=1), p[:, -1]
        place = centroid + (centroid - worst)
        value = f(at, place)
        evals[at] += 1
        better, poor = value < v[:, 0], ~(value < v[:, -2])
        again = np.flatnonzero(better | poor)
        farther = np.where(better[:, None], centroid + 2 * (centroid - worst), centroid + 0.5 * (worst - centroid))[again]
        found = f(at[again], farther)
        evals[at[again]] += 1
        taken = found < np.where(better, value, v[:, -1])[again]
        place[again[taken]], value[again[taken]] = farther[taken], found[taken]
        shrunk = again[~taken & ~better[again]]
        moved = np.setdiff1d(np.arange(len(at)), shrunk)
        pts[at[moved], -1], vals[at[moved], -1] = place[moved], value[moved]
        if len(shrunk):
            who, best = at[shrunk], p[shrunk, :1]
            pts[who, 1:] = best + 0.5 * (p[shrunk, 1:] - best)
            for i in range(1, n + 1):
                vals[who, i] = f(who, pts[who, i])
            evals[who] += n
    best = np.argmin(vals, axis=1)
    return pts[everyone, best], vals[everyone, best], settled


def fit_many(order: Order, series: Sequence[np.ndarray], max_evals: int = MAX_EVALS) -> list[dict]:
    """Maximum-likelihood fits of one order on many log-scale series; status is ok, unconverged or failed."""
    lengths = np.array([len(one) for one in series])
    z = np.zeros((lengths.max(), len(series)))
    for i, one in enumerate(series):
        z[len(z) - len(one) :, i] = one
    starts = len(z) - lengths

    def filtered(which: np.ndarray, params: np.ndarray) -> np.ndarray:
        sums, sizes = np.zeros((3, len(which))), _state_sizes(order, params.T)
        for k in np.unique(sizes):
            alike, block = np.flatnonzero(sizes == k), max(1, BLOCK_BYTES // (8 * k * k))
            for some in np.split(alike, range(block, len(alike), block)):
                if len(some) < FEW and k < LARGE_STATE:
                    sums[:, some] = np.transpose([sums_of(order, params[i], z[starts[which[i]] :, which[i]]) for i in some])
                else:
                    sums[:, some] = kalman_many(order, params[some], z[:, which[some]], starts[which[some]])
        return sums

    x, nll, settled = nelder_mead(lambda which, params: neg_logliks(*filtered(which, params)), np.zeros((len(series), order.n_params)), max_evals)
    ssq, _, n = filtered(np.arange(len(series)), x)
    return [
        {"status": "ok" if settled[i] else "unconverged", "params": x[i].tolist(), "sigma2": float(ssq[i] / n[i]), "loglik": float(-nll[i])}
        if np.isfinite(nll[i])
        else {"status": "failed", "params": [], "sigma2": None, "loglik": None}
        for i in range(len(series))
    ]


def fit(order: Order, z: np.ndarray, max_evals: int = MAX_EVALS) -> dict:
    """``fit_many`` for a single series."""
    return fit_many(order, [z], max_evals)[0]


def forecast_mean(order: Order, params: np.ndarray, z: np.ndarray, steps: int) -> np.ndarray:
    """Conditional means of z for the ``steps`` periods after the last point."""
    T, _ = _state_space(order, np.asarray(params, dtype=float))
    _, _, _, a, _ = kalman(order, np.asarray(params, dtype=float), z)
    out = np.empty(steps)
    for h in range(steps):
        out[h] = a[0]
        a = T @ a
    return out


def to_rides(mean: np.ndarray) -> np.ndarray:
    """Back to the ride scale: exp(mean) - 1 floored at 0; a missing mean stays missing."""
    r = np.expm1(mean)
    return np.where(np.isnan(r), np.nan, np.maximum(r, 0.0))


# ------------------------------------------------------------ Spark side ---


def pack_series(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per series: ordered periods and log1p values (NaN for gaps).

    A series holds one value per period of the calendar span, so its array
    is bounded by the span, not by the data volume.
    """
    z = F.when(F.col("y").isNull(), F.lit(float("nan"))).otherwise(F.log1p(F.col("y").cast("double")))
    return series.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("period", z.alias("z")))).alias("_pts")).select(
        *keys, F.col("_pts.period").alias("periods"), F.col("_pts.z").alias("z")
    )


ORDER_FIELDS = "p int, d int, q int, sp int, sd int, sq int, s int"


def explode_orders(packed: DataFrame, orders: Sequence[Order]) -> DataFrame:
    """Every packed series beside every candidate order (a fixed, small list)."""
    names = ("p", "d", "q", "sp", "sd", "sq", "s")
    grid = F.array(*[F.struct(*[F.lit(v).alias(n) for v, n in zip((o.p, o.d, o.q, o.P, o.D, o.Q, o.s), names)]) for o in orders])
    return packed.select("*", F.posexplode(grid).alias("config_id", "o")).select("*", "o.*").drop("o")


def fit_packed(packed: DataFrame, keys: Sequence[str], orders: Sequence[Order], holdout: int = 0, max_evals: int = MAX_EVALS) -> DataFrame:
    """Fit every order on every packed series; with ``holdout`` > 0, score the holdout too."""
    return fit_rows(explode_orders(packed, orders), keys, holdout, max_evals)


def fit_rows(rows: DataFrame, keys: Sequence[str], holdout: int = 0, max_evals: int = MAX_EVALS) -> DataFrame:
    """Fit the order on each (series, order) row: keys, periods, z, config_id and order fields.

    Rows are spread by (series, config) so the fits of one series run on
    many tasks. With ``holdout`` > 0 the newest points are held out and the
    fit is scored on the observed ones, on the ride scale.
    """
    # A fixed count: the rows are few and small, and adaptive execution would merge them into one task.
    rows = rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys, "config_id")
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.select(*keys).schema.fields)
    schema = (
        f"{key_schema}, config_id int, {ORDER_FIELDS}, status string, params array<double>, sigma2 double,"
        " loglik double, n_holdout int, rmse double, mae double, wmape double"
    )
    cols = [*keys, "config_id", "p", "d", "q", "sp", "sd", "sq", "s", "status", "params", "sigma2", "loglik", "n_holdout", "rmse", "mae", "wmape"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            series = [np.asarray(z, dtype=float) for z in pdf["z"]]
            trains = [z[: len(z) - holdout] if holdout else z for z in series]
            fits = {}
            for fields, places in pdf.groupby(["p", "d", "q", "sp", "sd", "sq", "s"]).indices.items():
                fits |= zip(places, fit_many(Order(*map(int, fields)), [trains[i] for i in places], max_evals))
            out = []
            for i, (_, r) in enumerate(pdf.iterrows()):
                o = Order(int(r.p), int(r.d), int(r.q), int(r.sp), int(r.sd), int(r.sq), int(r.s))
                z, train, res = series[i], trains[i], fits[i]
                metrics = (0, None, None, None)
                try:
                    if res["status"] == "ok" and holdout:
                        pred = to_rides(forecast_mean(o, np.array(res["params"]), train, holdout))
                        actual = np.expm1(z[len(z) - holdout :])
                        ok = ~np.isnan(actual) & ~np.isnan(pred)
                        if ok.any():
                            e = actual[ok] - pred[ok]
                            denom = np.abs(actual[ok]).sum()
                            metrics = (int(ok.sum()), float(np.sqrt(np.mean(e * e))), float(np.mean(np.abs(e))),
                                       float(np.abs(e).sum() / denom) if denom else None)
                        else:
                            res["status"] = "no_holdout"
                except (FloatingPointError, np.linalg.LinAlgError, ValueError, OverflowError):
                    res = {"status": "failed", "params": [], "sigma2": None, "loglik": None}
                out.append({**{k: r[k] for k in keys}, "config_id": int(r.config_id), "p": o.p, "d": o.d, "q": o.q,
                            "sp": o.P, "sd": o.D, "sq": o.Q, "s": o.s, **res,
                            "n_holdout": metrics[0], "rmse": metrics[1], "mae": metrics[2], "wmape": metrics[3]})
            yield pd.DataFrame(out, columns=cols)

    return rows.select(*keys, "periods", "z", "config_id", "p", "d", "q", "sp", "sd", "sq", "s").mapInPandas(run, schema)


def forecast_packed(models: DataFrame, keys: Sequence[str], steps: int, grain: str) -> DataFrame:
    """Forecast each series with its fitted model; rows (keys, step, period, rides_hat).

    ``models`` holds the packed series columns (periods, z), the order
    fields and ``params``.
    """
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in models.select(*keys).schema.fields)
    last = models.select(*keys, F.element_at("periods", -1).alias("_last"), "z", "p", "d", "q", "sp", "sd", "sq", "s", "params")
    schema = f"{key_schema}, _last {last.schema['_last'].dataType.simpleString()}, step int, rides_hat double"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for _, r in pdf.iterrows():
                o = Order(int(r.p), int(r.d), int(r.q), int(r.sp), int(r.sd), int(r.sq), int(r.s))
                try:
                    rides = to_rides(forecast_mean(o, np.asarray(r.params, dtype=float), np.asarray(r.z, dtype=float), steps))
                except (FloatingPointError, np.linalg.LinAlgError, ValueError):
                    rides = np.full(steps, np.nan)
                for h in range(steps):
                    v = rides[h]
                    out.append({**{k: r[k] for k in [*keys, "_last"]}, "step": h + 1, "rides_hat": None if np.isnan(v) else float(v)})
            yield pd.DataFrame(out, columns=[*keys, "_last", "step", "rides_hat"])

    return last.mapInPandas(run, schema).select(
        *keys, "step", cal.period_add("_last", F.col("step"), grain).alias("period"), "rides_hat"
    )


def order_of(row) -> Order:
    return Order(row.p, row.d, row.q, row.sp, row.sd, row.sq, row.s)
