"""Model jobs over the marts: seasonal ARIMA, Poisson boosted trees and Poisson additive models."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.models import boosting as BO
from pedalcast.models import gam as GA
from pedalcast.models import sarima as SA
from pedalcast.operators import evaluation as EV
from pedalcast.operators import features as FE
from pedalcast.operators import forecast as FC
from pedalcast.operators import marts as M
from pedalcast.operators.features import GRAIN_SPECS
from pedalcast.plans import features as PF
from pedalcast.plans import marts as PM
from pedalcast.session import run_folder

SEASON = {"day": 7, "week": 52, "month": 12}


def type_series_packed(spark: SparkSession, data_dir: str, grain: str = "month") -> DataFrame:
    """Per-type regular series of ride totals, one packed row per type."""
    return SA.pack_series(M.type_series(PM.daily_counts(spark, data_dir), grain), ["rideable_type"])


def _label(df: DataFrame) -> DataFrame:
    order = F.format_string("(%d,%d,%d)(%d,%d,%d,%d)", "p", "d", "q", "sp", "sd", "sq", "s")
    return df.withColumn("order", order)


def sarima_fit(spark: SparkSession, data_dir: str, grain: str = "month") -> DataFrame:
    """One seasonal ARIMA (1,1,1)(1,0,1,s) per type on log1p of its regular totals."""
    order = SA.Order(*SA.DEFAULT_ORDER, *SA.DEFAULT_SEASONAL, SEASON[grain])
    fits = SA.fit_packed(type_series_packed(spark, data_dir, grain), ["rideable_type"], [order])
    return _label(fits).select("rideable_type", "order", "status", "params", "sigma2", "loglik")


def sarima_default(spark: SparkSession, data_dir: str, grain: str = "month", steps: int = 12) -> DataFrame:
    """Fit the default (1,1,1)(1,0,1,s) per type and forecast ``steps`` periods in one call."""
    packed = type_series_packed(spark, data_dir, grain)
    order = SA.Order(*SA.DEFAULT_ORDER, *SA.DEFAULT_SEASONAL, SEASON[grain])
    fits = SA.fit_packed(packed, ["rideable_type"], [order]).where(F.col("status") == "ok")
    models = fits.join(packed, "rideable_type")
    return SA.forecast_packed(models, ["rideable_type"], steps, grain)


def sarima_search(spark: SparkSession, data_dir: str, grain: str = "month") -> DataFrame:
    """Per type: score the 60 candidate orders on the holdout, keep the lowest RMSE, refit on all data.

    Only fits that converge are candidates and count as succeeded.
    """
    spec = GRAIN_SPECS[grain]
    packed = type_series_packed(spark, data_dir, grain)
    scores = SA.fit_packed(packed, ["rideable_type"], SA.search_grid(SEASON[grain]), spec.holdout)
    scored = scores.where((F.col("status") == "ok") & F.col("rmse").isNotNull())
    best = scored.groupBy("rideable_type").agg(
        F.min_by(F.struct("config_id", "p", "d", "q", "sp", "sd", "sq", "s", "rmse"), F.struct("rmse", "config_id")).alias("b")
    ).select("rideable_type", "b.*")
    counts = scores.groupBy("rideable_type").agg(
        F.count(F.lit(1)).cast("int").alias("n_tested"), F.count_if(F.col("status") == "ok").cast("int").alias("n_succeeded")
    )
    refit = SA.fit_rows(best.drop("rmse").join(packed, "rideable_type"), ["rideable_type"])
    out = _label(refit).join(best.select("rideable_type", F.col("rmse").alias("holdout_rmse")), "rideable_type").join(counts, "rideable_type")
    return out.select("rideable_type", "order", "config_id", "holdout_rmse", "n_tested", "n_succeeded", "status", "params", "sigma2", "loglik")


# --------------------------------------------------------------- boosting ---


DEFAULT_BOOST = BO.BoostParams(max_depth=3, n_trees=100, learning_rate=0.1, min_child_weight=1.0, n_bins=1024)


def _split_mart(spark: SparkSession, data_dir: str, grain: str) -> DataFrame:
    return FE.split_rows(PF.clean_mart(spark, data_dir, grain), grain)


def poisson_boost_fit(spark: SparkSession, data_dir: str, grain: str = "week", params: BO.BoostParams = DEFAULT_BOOST) -> DataFrame:
    """Fit Poisson boosted trees on the training split of a mart, one model for all types.

    The mart has a row per period and type, so one task fits it.
    Returns the model as a node table with the holdout RMSE and R-squared of
    the fit (trimmed and reserved periods are not scored).
    """
    feats = FE.TREE_FEATURES[grain]
    rows = _split_mart(spark, data_dir, grain)
    ens = BO.fit_in_task(rows.where(F.col("split") == "train"), feats, FE.LABEL, params)
    holdout = rows.where(F.col("split") == "holdout").withColumn("prediction", F.exp(ens.log_mean(F.col)))
    metrics = EV.regression_metrics(holdout, FE.LABEL, "prediction").first()
    nodes = spark.createDataFrame(BO.node_table(ens), BO.NODE_SCHEMA)
    return nodes.select(
        F.lit(f"boost_{grain}").alias("model_name"), F.lit(float(ens.base)).alias("base"), "*",
        F.lit(metrics["n"]).cast("long").alias("n_holdout"), F.lit(metrics["rmse"]).cast("double").alias("holdout_rmse"),
        F.lit(metrics["r2"]).cast("double").alias("holdout_r2"),
    )


def poisson_boost_fit_model_table(spark: SparkSession, data_dir: str, grain: str = "week") -> DataFrame:
    """Fit boosted trees and keep the model: one row per node, with the holdout scores, in a folder of this run's own."""
    nodes = poisson_boost_fit(spark, data_dir, grain).select(
        "tree", "node", "feature", "threshold", "left", "right", "cover", "value",
        F.col("base").alias("base_value"), F.col("holdout_rmse").alias("rmse"), F.col("holdout_r2").alias("r2"),
    )
    path = f"{run_folder(spark, 'boost')}/boost_{grain}"
    nodes.write.parquet(path)
    return spark.read.parquet(path)


def poisson_boost_search(spark: SparkSession, data_dir: str, grain: str = "week") -> DataFrame:
    """Search 108 settings with three expanding folds; keep the best mean R-squared.

    100 and 200 trees are scored as the first trees of the 300-tree fit. The
    best setting is fitted again on the whole training split and scored on
    the holdout.
    """
    feats = list(FE.TREE_FEATURES[grain])
    folder = run_folder(spark, "boost-search")
    _split_mart(spark, data_dir, grain).select("period", "split", *feats, FE.LABEL).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    train = rows.where(F.col("split") == "train")
    settings = list(itertools.product(BO.SEARCH_DEPTHS, BO.SEARCH_RATES, BO.SEARCH_MIN_CHILD))
    folded = train.join(FE.expanding_folds(train.select("period")), "period")
    scores = BO.score_settings(folded, feats, FE.LABEL, settings, BO.SEARCH_TREES)
    setting = ["max_depth", "n_trees", "learning_rate", "min_child_weight"]
    scores.groupBy(*setting).agg(F.avg("r2").alias("mean_r2"), F.count("r2").cast("int").alias("folds_scored")).write.parquet(f"{folder}/scores")
    summary = spark.read.parquet(f"{folder}/scores")
    best = summary.where("mean_r2 is not null").orderBy(F.col("mean_r2").desc(), *setting).first()
    if best is None:
        return summary.withColumn("is_best", F.lit(False)).withColumn("holdout_rmse", F.lit(None).cast("double"))
    whole = rows.where(F.col("split").isin("train", "holdout")).withColumn("fold", F.lit(0)).withColumn("role", F.col("split"))
    refit = BO.score_settings(whole, feats, FE.LABEL, [(best.max_depth, best.learning_rate, best.min_child_weight)], [best.n_trees])
    refit = refit.select(*setting, F.lit(True).alias("is_best"), F.col("rmse").alias("holdout_rmse"))
    return summary.join(refit, setting, "left").withColumn("is_best", F.coalesce("is_best", F.lit(False)))


# -------------------------------------------------------------------- GAM ---



def _gam_terms(grain: str):
    return list(FE.GAM_TERMS[grain])


def gam_basis(spark: SparkSession, data_dir: str, grain: str = "week") -> DataFrame:
    """Factor, spline and cyclic-spline basis columns of each clean mart row, as one array."""
    terms = _gam_terms(grain)
    feats = [f for f, _ in terms]
    rows = _split_mart(spark, data_dir, grain)
    period = FE.GRAIN_SPECS[grain].period_column
    spec = GA.GamSpec(GA.ranges(rows.where(F.col("split") == "train"), terms))
    names = ["intercept"] + [f"{t.feature}:{t.kind}:{i}" for t in spec.terms for i in range(t.size)]

    def run(batches):
        for pdf in batches:
            X = GA.design(spec, pdf[feats].to_numpy(dtype=float))
            yield pd.DataFrame({period: pdf["_period"], "rideable_type": pdf["_type"], "basis": list(X)})

    src = rows.select(F.col(period).cast("string").alias("_period"), F.col("rideable_type").alias("_type"), *feats)
    out = src.mapInPandas(run, f"{period} string, rideable_type int, basis array<double>")
    return out.withColumn("basis_names", F.array(*[F.lit(n) for n in names]))


def poisson_gam_fit(spark: SparkSession, data_dir: str, grain: str = "week") -> DataFrame:
    """Penalised Poisson GAM on the training split, lambda by UBRE; coefficients and holdout scores."""
    terms = _gam_terms(grain)
    feats = [f for f, _ in terms]
    rows = _split_mart(spark, data_dir, grain)
    spec = GA.fit_pooled(rows.where(F.col("split") == "train"), terms, FE.LABEL)
    hold = FC.predict_arrays(rows.where(F.col("split") == "holdout").select(*feats, FE.LABEL), spec)
    m = EV.regression_metrics(hold, FE.LABEL, "prediction").first()
    names = ["intercept"] + [f"{t.feature}:{t.kind}:{i}" for t in spec.terms for i in range(t.size)]
    rows_out = [(f"gam_{grain}", i, n, float(c), float(np.sqrt(max(spec.cov[i, i], 0.0)))) for i, (n, c) in enumerate(zip(names, spec.coef))]
    coefs = spark.createDataFrame(rows_out, "model_name string, coef_index int, coef_name string, coef double, std_error double")
    return coefs.select(
        "*", F.lit(spec.lam).alias("lambda"), F.lit(spec.info["edf"]).alias("edf"), F.lit(spec.info["ubre"]).alias("ubre"),
        F.lit(m["n"]).cast("long").alias("n_holdout"), F.lit(m["rmse"]).cast("double").alias("holdout_rmse"),
        F.lit(m["r2"]).cast("double").alias("holdout_r2"),
    )


def fitted_gam(spark: SparkSession, data_dir: str, grain: str) -> GA.GamSpec:
    """The additive model of a mart's training split."""
    return GA.fit_pooled(_split_mart(spark, data_dir, grain).where(F.col("split") == "train"), _gam_terms(grain), FE.LABEL)


def gam_term_effects(spark: SparkSession, data_dir: str, grain: str = "day") -> DataFrame:
    """Each term's part of the log of expected rides, with a 95% band and mean 0 over the training rows."""
    return spark.createDataFrame(GA.term_effects(fitted_gam(spark, data_dir, grain)), GA.EFFECT_SCHEMA)


def partial_dependence(spark: SparkSession, data_dir: str, grain: str = "week") -> DataFrame:
    """Expected rides along each feature, with a 95% band, while the other features stay at their median."""
    return spark.createDataFrame(GA.term_effects(fitted_gam(spark, data_dir, grain), at_medians=True), GA.EFFECT_SCHEMA)
