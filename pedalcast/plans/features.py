"""Jobs that prepare model inputs from the marts: clean rows, splits, folds, seeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.operators import features as FE
from pedalcast.operators import marts as M
from pedalcast.plans import marts as PM

MART_BY_GRAIN = {"day": PM.mart_daily, "week": PM.mart_weekly, "month": PM.mart_monthly}
DAILY_FACTORS = tuple(f for f, kind in FE.GAM_TERMS["day"] if kind == "f")
DAILY_GAM_FEATURES = tuple(f for f, _ in FE.GAM_TERMS["day"])


def clean_mart(spark: SparkSession, data_dir: str, grain: str) -> DataFrame:
    return FE.finite_rows(MART_BY_GRAIN[grain](spark, data_dir))


def finite_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mart rows without a missing or non-finite value in any column."""
    return clean_mart(spark, data_dir, "day")


def feature_select(spark: SparkSession, data_dir: str, grain: str = "week") -> DataFrame:
    """Features and label of the boosted-tree model in fixed column order."""
    return FE.select_features(clean_mart(spark, data_dir, grain), grain, "tree")


def split_series(spark: SparkSession, data_dir: str, grain: str = "month") -> DataFrame:
    """Points of the regular total-rides series labelled train, holdout or reserved."""
    series = M.total_series(PM.daily_counts(spark, data_dir), grain)
    return FE.split_points(series, [], FE.GRAIN_SPECS[grain]).select("period", F.col("y").cast("long"), "split")


def split_rows(spark: SparkSession, data_dir: str, grain: str) -> DataFrame:
    """Cleaned mart rows with their period date and split label."""
    return FE.split_rows(clean_mart(spark, data_dir, grain), grain)


def split_regression(spark: SparkSession, data_dir: str, grain: str = "day") -> DataFrame:
    """Cleaned mart rows labelled by whole periods: train, holdout, trimmed, reserved."""
    return split_rows(spark, data_dir, grain).select("period", "rideable_type", "split")


def expanding_folds(spark: SparkSession, data_dir: str, grain: str = "week") -> DataFrame:
    """Three expanding time folds over the training periods."""
    train = split_rows(spark, data_dir, grain).where(F.col("split") == "train").select("period")
    return FE.expanding_folds(train)


def forecast_seed(spark: SparkSession, data_dir: str, grain: str = "week") -> DataFrame:
    """Per type: last two observations and the next period's calendar."""
    return FE.forecast_seed(MART_BY_GRAIN[grain](spark, data_dir), grain)


def future_calendar(spark: SparkSession, data_dir: str, grain: str = "week", steps: int = 104) -> DataFrame:
    """Calendar of each future step of each type up to the horizon."""
    return FE.future_calendar(forecast_seed(spark, data_dir, grain), grain, steps)


def eligible_days(spark: SparkSession, data_dir: str, newest: int = 90) -> DataFrame:
    """Newest 90 daily-mart days whose previous day is also in the mart."""
    return FE.eligible_days(PM.mart_daily(spark, data_dir), newest)


def daily_train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(spark, data_dir, "day").where(F.col("split") == "train")


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, minimum and maximum of each daily additive-model feature on training rows."""
    return FE.profile(daily_train_rows(spark, data_dir), DAILY_GAM_FEATURES)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels of the daily additive model's factor features in training rows."""
    return FE.factor_levels(daily_train_rows(spark, data_dir), DAILY_FACTORS)


def explain_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(spark, data_dir, "week").where(F.col("split") == "holdout").drop("period", "rank", "split")


def explain_rows(spark: SparkSession, data_dir: str, n: int = 200, seed: int = 42) -> DataFrame:
    """Seeded sample of weekly holdout rows with all mart columns."""
    return FE.seeded_sample(explain_population(spark, data_dir), ["year_week", "rideable_type"], n, seed)


def explain_sample(spark: SparkSession, data_dir: str, n: int = 200, seed: int = 42) -> DataFrame:
    """Seeded sample of at most 200 weekly holdout rows to explain a tree model."""
    return explain_rows(spark, data_dir, n, seed).select(
        "year_week", "rideable_type", "rides", "rides_lastweek", "rides_2weeks_ago"
    )


def first_per_series(spark: SparkSession, data_dir: str, day: dt.date | None = None) -> DataFrame:
    """The daily mart row of each type on a day (default: the newest mart day)."""
    mart = PM.mart_daily(spark, data_dir)
    if day is None:
        target = mart.agg(F.max("year_day").alias("_d"))
        on_day = mart.join(F.broadcast(target), mart["year_day"] == target["_d"], "left_semi")
    else:
        on_day = mart.where(F.col("year_day") == F.lit(day).cast("date"))
    return FE.first_row_on(on_day, "year_day", F.col("year_day"), ["rideable_type"], ["year_day"])
