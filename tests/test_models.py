"""Model code on small inputs built here: TreeSHAP against brute force, SARIMA recovery, boosting."""

import itertools
import math
import random

import numpy as np

from pedalcast.models import boosting as BO
from pedalcast.models import gam as GA
from pedalcast.models import sarima as SA
from pedalcast.models.trees import Tree, TreeEnsemble, ensemble_shap


def _rand_tree(rng, nf, depth):
    feat, thr, left, right, cover, value = [], [], [], [], [], []

    def build(d, c):
        i = len(feat)
        feat.append(-1); thr.append(0.0); left.append(-1); right.append(-1); cover.append(c); value.append(0.0)
        if d == 0 or rng.random() < 0.2:
            value[i] = rng.uniform(-1, 1)
            return i
        feat[i] = rng.randrange(nf); thr[i] = rng.uniform(0, 1)
        cl = c * rng.uniform(0.1, 0.9)
        left[i] = build(d - 1, cl); right[i] = build(d - 1, c - cl)
        return i

    build(depth, 100.0)
    return Tree(tuple(feat), tuple(thr), tuple(left), tuple(right), tuple(cover), tuple(value))


def _cond(t, x, S, i=0):
    if t.is_leaf(i):
        return t.value[i]
    f = t.feature[i]
    if f in S:
        return _cond(t, x, S, t.left[i] if x[f] < t.threshold[i] else t.right[i])
    l, r = t.left[i], t.right[i]
    return (t.cover[l] * _cond(t, x, S, l) + t.cover[r] * _cond(t, x, S, r)) / t.cover[i]


def test_tree_shap_equals_brute_force_shapley():
    rng = random.Random(3)
    nf = 4
    for _ in range(10):
        ens = TreeEnsemble(tuple(f"f{i}" for i in range(nf)), tuple(_rand_tree(rng, nf, 4) for _ in range(2)), 0.5)
        x = [rng.uniform(0, 1) for _ in range(nf)]
        v = lambda S: sum(_cond(t, x, S) for t in ens.trees)
        want = []
        for j in range(nf):
            others = [k for k in range(nf) if k != j]
            tot = 0.0
            for size in range(nf):
                for S in itertools.combinations(others, size):
                    w = math.factorial(size) * math.factorial(nf - size - 1) / math.factorial(nf)
                    tot += w * (v(set(S) | {j}) - v(set(S)))
            want.append(tot)
        got = ensemble_shap(ens, np.array([x]))[0]
        assert np.allclose(got, want, atol=1e-12)
        assert abs(ens.expected_value() + got.sum() - ens.log_output(x)) < 1e-12
    rows = np.array([[rng.choice([rng.uniform(0, 1), math.nan, math.inf]) for _ in range(nf)] for _ in range(600)])
    outputs = [ens.log_output(row) for row in rows]
    assert np.allclose(ens.scorer()(rows), outputs, atol=1e-12)
    assert np.allclose(ens.expected_value() + ensemble_shap(ens, rows).sum(axis=1), outputs, atol=1e-12)


def test_sarima_recovers_ar_coefficient_with_gaps():
    rng = np.random.default_rng(5)
    n, phi = 400, 0.6
    z = np.zeros(n)
    for t in range(1, n):
        z[t] = phi * z[t - 1] + rng.normal(scale=0.3)
    z[[50, 51, 200]] = np.nan  # made-up gaps
    order = SA.Order(1, 0, 0, 0, 0, 0, 12)
    res = SA.fit(order, z)
    assert res["status"] == "ok"
    assert abs(res["params"][0] - phi) < 0.1
    assert SA.fit(order, z, max_evals=4)["status"] == "unconverged"
    assert len(SA.search_grid(12)) == 60


def test_sarima_fits_many_series_as_each_alone():
    """Made-up series of several lengths, one with a gap."""
    rng = np.random.default_rng(6)
    order = SA.Order(1, 1, 1, 1, 0, 1, 12)
    series = [np.sin(np.arange(n) * np.pi / 6) + rng.normal(scale=0.2, size=n) for n in (30, 48, 65, 65, 40)]
    series[1][7] = np.nan
    together = SA.fit_many(order, series, max_evals=60)
    assert together == [SA.fit(order, z, max_evals=60) for z in series]
    for z, found in zip(series, together):
        ssq, logdet, n, _, _ = SA.kalman(order, np.array(found["params"]), z)
        assert math.isclose(found["sigma2"], ssq / n)
        assert math.isclose(-found["loglik"], 0.5 * (n * math.log(2 * math.pi * ssq / n) + logdet + n))


def test_poisson_boosting_learns_a_step():
    rng = np.random.default_rng(1)
    X = rng.uniform(0, 1, size=(500, 2))
    y = rng.poisson(np.where(X[:, 0] < 0.5, 5.0, 40.0)).astype(float)
    ens = BO.fit_arrays(X, y, ["a", "b"], BO.BoostParams(max_depth=2, n_trees=60, learning_rate=0.3))
    pred = np.exp(BO.staged_log_outputs(ens, X, [60])[60])
    assert abs(pred[X[:, 0] < 0.45].mean() - 5.0) < 1.0
    assert abs(pred[X[:, 0] > 0.55].mean() - 40.0) < 4.0


def test_sarima_fits_run_in_several_tasks(spark):
    from pyspark.sql import functions as F

    z = [float(x) for x in 5 + np.sin(np.arange(30))]
    packed = spark.createDataFrame([(i, list(range(30)), z) for i in range(12)], "series int, periods array<int>, z array<double>")
    fits = SA.fit_packed(packed, ["series"], [SA.Order(1, 0, 0, 0, 0, 0, 12)], max_evals=40).withColumn("task", F.spark_partition_id()).collect()
    assert len(fits) == 12 and len({r.task for r in fits}) > 1


def test_additive_model_recovers_seeded_rides(spark):
    """Made-up counts with a yearly wave and a step between two types."""
    rng = np.random.default_rng(4)
    day, kind = np.tile(np.arange(1, 366), 4), np.repeat([1, 2], 730)
    mean = np.exp(3 + np.sin(2 * np.pi * day / 364) + 0.5 * (kind == 2))
    rows = spark.createDataFrame([(int(d), int(k), int(y)) for d, k, y in zip(day, kind, rng.poisson(mean))], "day int, kind int, rides long")
    spec = GA.fit_pooled(rows, [("kind", "f"), ("day", "cp")], "rides")
    fitted = np.exp(GA.design(spec, np.stack([kind, day], axis=1).astype(float)) @ spec.coef)
    assert np.mean(np.abs(fitted / mean - 1)) < 0.04
    assert spec.info["unconverged"] == 0
    effects = GA.term_effects(spec)
    levels = [e for f, _, _, e, _, _ in effects if f == "kind"]
    wave = [(e, low, high) for f, _, _, e, low, high in effects if f == "day"]
    assert abs(levels[1] - levels[0] - 0.5) < 0.03 and abs(sum(levels)) < 1e-6
    assert len(wave) == 100 and abs(wave[0][0] - wave[-1][0]) < 1e-9
    assert all(low < e < high for e, low, high in wave)
    at_medians = [e for f, _, _, e, _, _ in GA.term_effects(spec, at_medians=True) if f == "kind"]
    assert abs(at_medians[1] / at_medians[0] - math.exp(levels[1] - levels[0])) < 1e-9


def test_pooled_and_single_task_boosting_agree(spark, monkeypatch):
    monkeypatch.setattr(BO, "TREES_PER_CHECKPOINT", 3)
    rng = np.random.default_rng(2)
    X = rng.integers(0, 6, size=(300, 2))
    y = rng.poisson(4 + 5 * X[:, 0] + 3 * (X[:, 1] > 2))
    rows = spark.createDataFrame([(int(a), int(b), int(c)) for (a, b), c in zip(X, y)], "a int, b int, rides long")
    params = BO.BoostParams(max_depth=2, n_trees=4, learning_rate=0.3)
    pooled, single = (fit(rows, ["a", "b"], "rides", params) for fit in (BO.fit_pooled, BO.fit_in_task))
    outputs = [BO.staged_log_outputs(ens, X.astype(float), [4])[4] for ens in (pooled, single)]
    assert np.allclose(*outputs)
    assert all(np.allclose(sorted(p.cover), sorted(s.cover)) for p, s in zip(pooled.trees, single.trees))


def test_settings_are_scored_on_every_fold(spark):
    rows = [(fold, "train" if i < 30 else "test", i % 2, 5 + 20 * (i % 2)) for fold in (0, 1) for i in range(40)] + [(2, "train", 0, 5)]
    folds = spark.createDataFrame(rows, "fold int, role string, a int, rides int")
    scores = BO.score_settings(folds, ["a"], "rides", [(1, 0.3, 1.0), (2, 0.3, 1.0)], [10, 40]).collect()
    assert len(scores) == 2 * 3 * 2
    assert all((r.r2 is None and r.rmse is None) if r.fold == 2 else r.r2 > 0.8 for r in scores)
    assert all(r.r2 > 0.99 for r in scores if r.fold < 2 and r.n_trees == 40)


def test_boosted_model_table_is_a_tree_of_nodes(spark, data_root):
    from pedalcast.plans import models

    table = models.poisson_boost_fit_model_table(spark, f"{data_root}/sf0.001").toPandas()
    nodes = {(r.tree, r.node): r for r in table.itertuples()}
    assert len(nodes) == len(table) and set(table["tree"]) == set(range(100))
    for r in table.itertuples():
        if r.feature is not None:
            assert math.isclose(nodes[r.tree, int(r.left)].cover + nodes[r.tree, int(r.right)].cover, r.cover, rel_tol=1e-9)
        else:
            assert abs(r.value) <= 0.07 + 1e-12
