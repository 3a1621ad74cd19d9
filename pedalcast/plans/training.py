"""Training of every model family at every grain, from one scan of the trips.

A run is named after its model, its settings and a digest of its training rows.
Training again on the same data therefore adds no run, and a stopped job goes
on with the models that are still missing. Table checks that fail block training.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.models import boosting as BO
from pedalcast.models import gam as GA
from pedalcast.models import sarima as SA
from pedalcast.models.store import ModelStore, SeasonalModel
from pedalcast.models.trees import TreeEnsemble, attributions, importance
from pedalcast.operators import evaluation as EV
from pedalcast.operators import features as FE
from pedalcast.operators import promotion as P
from pedalcast.operators.forecast import predict_arrays
from pedalcast.operators.marts import total_series
from pedalcast.operators.quality import require_passed
from pedalcast.plans.history import ride_counts, saved
from pedalcast.plans.marts import current_weather, fact
from pedalcast.plans.quality import build_marts, full_report, saved_ride_groups
from pedalcast.session import run_folder
from pedalcast.sources import tables as T

GRAIN_MARTS = {"day": "mart_daily", "week": "mart_weekly", "month": "mart_monthly"}
SEASONS = {"week": 52, "month": 12}
#: Tables that training reads; their checks must pass.
TRAINING_TABLES = tuple(GRAIN_MARTS.values())
EXPLAINED_ROWS = 200


@dataclass(frozen=True)
class Candidates:
    """Settings that each family tries. The best on expanding folds (trees) or on the holdout (seasonal models) wins."""

    #: Depth, learning rate and least child weight; the first k trees are scored for each k in ``tree_counts``.
    boost: Sequence[tuple[int, float, float]] = ((3, 0.1, 1.0), (5, 0.05, 5.0))
    tree_counts: Sequence[int] = (100, 200)
    #: (p, d, q, P, D, Q) by grain. A weekly season makes fits slow, so few are tried.
    seasonal: dict[str, Sequence[tuple[int, ...]]] = field(default_factory=lambda: {"week": ((1, 0, 0, 0, 1, 0),), "month": ((1, 1, 1, 1, 0, 1), (1, 0, 0, 0, 1, 1), (0, 1, 1, 0, 1, 1))})


@dataclass(frozen=True)
class Fit:
    """A fitted model with its holdout scores and counts of candidates; no model if every candidate failed."""

    model: object
    scores: dict
    n_tested: int
    n_succeeded: int
    params: dict


def holdout_scores(rows: DataFrame, prediction: str) -> dict:
    errors = EV.error_metrics(rows.withColumn("_all", F.lit(1)), ["_all"], FE.LABEL, prediction).first()
    fit = EV.regression_metrics(rows, FE.LABEL, prediction).first()
    return {"n_valid": int(fit.n), "rmse": fit.rmse, "r2": fit.r2, "mae": errors.mae if errors else None, "wmape": errors.wmape if errors else None}


def fit_boost(rows: DataFrame, grain: str, tries: Candidates) -> Fit:
    features = list(FE.TREE_FEATURES[grain])
    train, holdout = (rows.where(F.col("split") == part) for part in ("train", "holdout"))
    folded = train.join(F.broadcast(FE.expanding_folds(train.select("period"))), "period")
    scored = BO.score_settings(folded, features, FE.LABEL, tries.boost, tries.tree_counts).groupBy("max_depth", "learning_rate", "min_child_weight", "n_trees").agg(F.avg("r2").alias("r2")).collect()
    usable = sorted((r for r in scored if r.r2 is not None), key=lambda r: (-r.r2, r.n_trees, r.max_depth))
    best = usable[0].asDict() if usable else dict(zip(("max_depth", "learning_rate", "min_child_weight"), tries.boost[0])) | {"n_trees": tries.tree_counts[0]}
    params = {k: best[k] for k in ("max_depth", "n_trees", "learning_rate", "min_child_weight")}
    model = BO.fit_in_task(train, features, FE.LABEL, BO.BoostParams(**params))
    return Fit(model, holdout_scores(predict_arrays(holdout, model), "prediction"), len(tries.boost) * len(tries.tree_counts), len(usable), params)


def fit_gam(rows: DataFrame, grain: str, tries: Candidates) -> Fit:
    terms = list(FE.GAM_TERMS[grain])
    spec = GA.fit_pooled(rows.where(F.col("split") == "train"), terms, FE.LABEL)
    holdout = rows.where(F.col("split") == "holdout")
    return Fit(spec, holdout_scores(predict_arrays(holdout, spec), "prediction"), len(GA.LAMBDAS), len(GA.LAMBDAS) - spec.info["unconverged"], {"lambda": spec.lam})


def packed_totals(counts: DataFrame, grain: str) -> DataFrame:
    """One row with the regular series of total rides."""
    return SA.pack_series(total_series(counts, grain).withColumn("series", F.lit("total")), ["series"])


def fit_seasonal(counts: DataFrame, grain: str, tries: Candidates) -> Fit:
    packed = packed_totals(counts, grain)
    orders = [SA.Order(*o, SEASONS[grain]) for o in tries.seasonal[grain]]
    scored = SA.fit_packed(packed, ["series"], orders, FE.GRAIN_SPECS[grain].holdout).collect()
    usable = sorted((r for r in scored if r.status == "ok" and r.rmse is not None), key=lambda r: (r.rmse, r.config_id))
    if not usable:
        return Fit(None, {}, len(orders), 0, {})
    best = usable[0]
    order = SA.order_of(best)
    refit = SA.fit_packed(packed, ["series"], [order]).first()
    model = SeasonalModel(order, tuple(refit.params)) if refit.status == "ok" else None
    scores = {"n_valid": best.n_holdout, "rmse": best.rmse, "mae": best.mae, "wmape": best.wmape}
    return Fit(model, scores, len(orders), len(usable), {"order": str((order.p, order.d, order.q)), "seasonal_order": str((order.P, order.D, order.Q, order.s))})


FAMILIES = {"sarima": fit_seasonal, "boost": fit_boost, "gam": fit_gam}


def training_tables(spark: SparkSession, data_dir: str, folder: str, checked: Sequence[str] | None = TRAINING_TABLES) -> dict[str, DataFrame]:
    """Write the marts to ``folder``; return them and the rides per day; raise if a check on one of the ``checked`` tables (None: any) fails."""
    groups, weather = saved_ride_groups(fact(spark, data_dir)), current_weather(spark, data_dir)
    tables = {}
    for name, mart in build_marts(groups, weather).items():
        mart.write.parquet(f"{folder}/{name}")
        tables[name] = spark.read.parquet(f"{folder}/{name}")
    report = full_report(groups, weather, tables)
    require_passed(report if checked is None else report.where(F.col("table_name").isin(*checked)))
    return tables | {"counts": ride_counts(groups)}


def explain(store: ModelStore, run_id: str, model, rows: DataFrame) -> None:
    """Write what drives a model: importance of tree features, or effects of additive terms."""
    path = f"{store.folder}/explanations/{run_id}"
    if isinstance(model, TreeEnsemble):
        sample = FE.seeded_sample(rows.where(F.col("split") == "holdout"), ["period", "rideable_type"], EXPLAINED_ROWS, 42)
        importance(attributions(sample, model, ["period", "rideable_type"]), ["period"]).write.mode("overwrite").parquet(path)
    elif isinstance(model, GA.GamSpec):
        store.spark.createDataFrame(GA.term_effects(model), GA.EFFECT_SCHEMA).write.mode("overwrite").parquet(path)


def digest(rows: DataFrame) -> str:
    """The same for the same rows in any order."""
    found = rows.select(F.xxhash64(*sorted(rows.columns)).alias("h")).agg(F.count(F.lit(1)), F.sum(F.col("h").cast("decimal(38,0)"))).first()
    return f"{found[0]}:{found[1]}"


def register(store: ModelStore, replies: DataFrame | None = None, earlier: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Register logged runs that pass the metric gate, and the review if ``replies`` are given, as their models' next versions.

    ``earlier`` are runs and versions from before the store was made; they set
    baselines and version numbers. Returns every run's verdict.
    """
    runs, versions = store.runs(), store.versions()
    if earlier:
        runs, versions = (mine.unionByName(old.select(*mine.columns)) for mine, old in zip((runs, versions), earlier))
    if replies is None:
        allowed = F.lit('{"decision": "ALLOW", "reason": "no review asked for"}')
        replies = store.runs().select(F.xxhash64("run_id").alias("reply_id"), "run_id", F.col("ended_at").alias("replied_at"), allowed.alias("body"))
    mine = store.runs().select("run_id")
    verdicts = P.promotion_candidates(runs, versions, replies).join(mine, "run_id", "left_semi")
    verdicts = saved(verdicts, "verdicts")
    described = F.concat(F.lit("holdout RMSE "), F.format_number("rmse", 1))
    added = P.new_versions(verdicts).join(store.runs().select("run_id", "rmse", F.col("ended_at").alias("registered_at")), "run_id")
    store.add_versions(added.withColumn("description", described))
    return verdicts


def train_models(spark: SparkSession, data_dir: str, folder: str, grains: Sequence[str] = ("day", "week", "month"), tries: Candidates = Candidates(), checked: Sequence[str] | None = TRAINING_TABLES) -> ModelStore:
    """Train each family for each grain into the store at ``folder``, skipping runs that it already holds.

    Seasonal models are not fitted to days. A model none of whose candidates
    can be fitted is logged as a failed run.
    """
    store = ModelStore(spark, folder)
    tables = training_tables(spark, data_dir, run_folder(spark, "training"), checked)
    for grain in grains:
        rows = saved(FE.split_rows(FE.finite_rows(tables[GRAIN_MARTS[grain]]), grain), "training-rows")
        data, mean = digest(rows), rows.where(F.col("split") == "train").agg(F.avg(FE.LABEL)).first()[0]
        for family, fit in FAMILIES.items():
            if family == "sarima" and grain not in SEASONS:
                continue
            name = f"{family}_{grain}"
            run_id = hashlib.md5(f"{name}|{tries}|{data}".encode()).hexdigest()
            if store.holds(run_id):
                continue
            started = dt.datetime.now()
            fitted = fit(tables["counts"] if family == "sarima" else rows, grain, tries)
            if fitted.model is not None:
                explain(store, run_id, fitted.model, rows)
            params = [(k, str(v)) for k, v in fitted.params.items()]
            status = "FAILED" if fitted.model is None else "FINISHED"
            run = {"run_id": run_id, "model_name": name, "started_at": started, "ended_at": dt.datetime.now(), "status": status, "label_mean": mean}
            store.save_run(run | {"n_tested": fitted.n_tested, "n_succeeded": fitted.n_succeeded, "n_valid": 0, "params": params} | fitted.scores, fitted.model)
    return store
