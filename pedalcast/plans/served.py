"""Forecasts as users see them: checked totals ahead, beside the history or side by side.

The model is a parameter: a log-linear model, a fitted tree ensemble, an
additive model (see ``pedalcast.operators.forecast``) or, for
``model_forecasts``, every latest version of a model store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalcast.functions import calendar as cal
from pedalcast.functions.numeric import is_finite
from pedalcast.models import sarima as SA
from pedalcast.models.store import ModelStore, SeasonalModel
from pedalcast.operators import features as FE
from pedalcast.operators import forecast as FC
from pedalcast.operators import marts as M
from pedalcast.operators.promotion import latest_versions
from pedalcast.operators.quality import union_checks as union_all
from pedalcast.operators.staging import TYPE_CODES
from pedalcast.operators.weather import OUTLOOK_WEEKS, WEEKLY_MEASURES
from pedalcast.plans.history import History, saved
from pedalcast.plans.training import packed_totals, register, train_models
from pedalcast.session import run_folder
from pedalcast.sources import tables as T

MAX_MONTHS = 60
#: Steps that ``model_forecasts`` looks ahead.
STEPS_AHEAD = {"day": 14, "week": 52, "month": 12}


def positive_totals(totals: DataFrame, name: str) -> DataFrame:
    """The forecast totals (period, rides_hat); fails naming up to five periods whose total is missing or below 1.

    There is one row per step, so looking at all of them at once is cheap.
    """
    usable = is_finite("rides_hat") & (F.col("rides_hat") >= 1)
    bad = F.array_sort(F.collect_list(F.when(~F.coalesce(usable, F.lit(False)), F.col("period"))).over(Window.partitionBy(F.lit(1))))
    message = F.concat(F.lit(f"{name}: no positive forecast for "), F.array_join(F.slice(F.col("_bad").cast("array<string>"), 1, 5), ", "))
    return totals.withColumn("_bad", bad).where(F.when(F.size("_bad") > 0, F.raise_error(message).cast("boolean")).otherwise(True)).drop("_bad")


def monthly_steps(history: History, model, steps: int = 12) -> DataFrame:
    """Recursive monthly forecast per vehicle type."""
    seed = FE.forecast_seed(history.mart("month"), "month")
    horizon = FE.future_calendar(seed, "month", steps).withColumnRenamed("period_number", "month")
    return FC.recursive_forecast(horizon, seed, model, ["rideable_type"], ("rides_lastmonth", "rides_2months_ago"), ["rideable_type", "year", "month", "season"])


def steps_after(history: History, last: str, grain: str, steps: int) -> DataFrame:
    """Each of the next periods after the last ride's, for every vehicle type, with its calendar."""
    first = history.bounds().where("last_monday is not null") if grain == "week" else history.counts.agg(F.max("day").alias(last)).where(f"{last} is not null")
    ahead = first.select(last, F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"))
    types = F.explode(F.array(*map(F.lit, TYPE_CODES.values()))).alias("rideable_type")
    return FE.with_calendar(ahead.select("step", cal.period_add(last, F.col("step"), grain).alias("period"), types), "period", grain)


def weekly_steps(history: History, model, steps: int = OUTLOOK_WEEKS, as_of=None) -> DataFrame:
    """Recursive weekly forecast per vehicle type, from the week after the last trip week on, with expected weather."""
    horizon = steps_after(history, "last_monday", "week", steps).withColumnRenamed("period_number", "week")
    horizon = FC.attach_weather(horizon, history.outlook(as_of))
    seed = FE.forecast_seed(history.mart("week"), "week")
    return FC.recursive_forecast(
        horizon, seed, model, ["rideable_type"], ("rides_lastweek", "rides_2weeks_ago"), ["rideable_type", "year", "week", "season", *WEEKLY_MEASURES]
    )


def daily_steps(history: History, model, steps: int = 14, as_of=None) -> DataFrame:
    """Recursive daily forecast per vehicle type from the day after the last ride on.

    A day without weather of its own takes its week's mean temperature and a
    seventh of its rain and snow; in a week without any, the next known
    temperature and no rain. Snow counts as such from 0.1 cm on.
    """
    days = steps_after(history, "last_day", "day", steps).withColumnRenamed("period_number", "day_of_year")
    own = history.daily_ahead(as_of).select(F.col("weather_date").alias("period"), "temperature_2m_mean", "rain_sum", "snowfall_sum")
    week = history.outlook(as_of).select(F.col("week_start").alias("_monday"), "avg_temp", F.col("total_rain").alias("_rain"), F.col("total_snow").alias("_snow"))
    # Both sides have a row per day or week ahead.
    joined = days.join(F.broadcast(own), "period", "left").withColumn("_monday", cal.week_start("period")).join(F.broadcast(week), "_monday", "left")
    known, later = F.coalesce("temperature_2m_mean", "avg_temp"), Window.partitionBy("rideable_type").orderBy("period").rowsBetween(0, Window.unboundedFollowing)
    weekday, snow = cal.iso_weekday("period"), F.coalesce("snowfall_sum", F.col("_snow") / 7, F.lit(0.0))
    horizon = joined.withColumns({
        "month": cal.calendar_month("period"), "day_of_week": weekday, "is_weekend": cal.is_weekend(weekday), "temp": F.first(known, ignorenulls=True).over(later),
        "total_rain": F.coalesce("rain_sum", F.col("_rain") / 7, F.lit(0.0)), "total_snow": snow, "is_snow": (snow >= 0.1).cast("int"),
    })
    seed = FE.forecast_seed(history.mart("day"), "day")
    features = {*FE.TREE_FEATURES["day"], *(f for f, _ in FE.GAM_TERMS["day"])} - {"rides_lastday"}
    return FC.recursive_forecast(horizon, seed, model, ["rideable_type"], ("rides_lastday", "rides_2days_ago"), sorted(features))


def beside_history(history: History, forecasts: DataFrame, grain: str, name: str) -> DataFrame:
    """Observed totals and checked forecast totals of a grain; a step that lacks a vehicle type has no total."""
    return FC.history_and_forecast(M.period_totals(history.counts, grain), positive_totals(complete_totals(forecasts), name))


def complete_totals(forecasts: DataFrame) -> DataFrame:
    """Forecast totals per period, missing where a vehicle type is."""
    return FC.combine_by_period(forecasts).withColumn("rides_hat", F.when(F.col("n_series") == len(TYPE_CODES), F.col("rides_hat")))


def weekly_demand_forecast(spark: SparkSession, data_dir: str, model, steps: int = OUTLOOK_WEEKS, as_of=None) -> DataFrame:
    """Total weekly demand up to two years ahead, beside the weekly history."""
    if not 1 <= steps <= OUTLOOK_WEEKS:
        raise ValueError(f"steps must be between 1 and {OUTLOOK_WEEKS}")
    history = History.of(spark, data_dir)
    return beside_history(history, weekly_steps(history, model, steps, as_of), "week", "weekly demand")


def demand_forecast(spark: SparkSession, data_dir: str, model, model_name: str = "boost_month", steps: int = 12) -> DataFrame:
    """Total monthly demand ahead beside the history, described by the latest registered version of ``model_name``."""
    if not 1 <= steps <= MAX_MONTHS:
        raise ValueError(f"steps must be between 1 and {MAX_MONTHS}")
    versions = latest_versions(T.model_versions(spark, data_dir), T.model_runs(spark, data_dir))
    latest = versions.where(F.col("model_name") == model_name).first()
    if latest is None:
        raise LookupError(f"no registered version of {model_name}")
    name = f"{model_name} version {latest['version']}"
    history = History.of(spark, data_dir)
    served = beside_history(history, monthly_steps(history, model, steps), "month", name)
    return served.withMetadata("type", {"description": f"{name}: {latest['description'] or ''}".strip()})


def seasonal_totals(history: History, model: SeasonalModel, grain: str, steps: int) -> DataFrame:
    """Total rides ahead (period, rides_hat) by a seasonal model."""
    o = model.order
    fields = {"p": o.p, "d": o.d, "q": o.q, "sp": o.P, "sd": o.D, "sq": o.Q, "s": o.s, "params": list(model.params)}
    told = packed_totals(history.counts, grain).withColumns({k: F.array(*map(F.lit, v)).cast("array<double>") if k == "params" else F.lit(v) for k, v in fields.items()})
    return SA.forecast_packed(told, ["series"], steps, grain).select("period", "rides_hat")


def forecasts_of(store: ModelStore, history: History, steps: dict[str, int] = STEPS_AHEAD, as_of=None) -> DataFrame:
    """Total demand ahead by the latest version of every model of the store.

    Columns: grain, period, family, version, rides_hat (unrounded), holdout_rmse
    (to choose a model by) and usable (whether the total is at least 1).
    """
    by_types = {"day": daily_steps, "week": weekly_steps, "month": monthly_steps}
    found = []
    for latest in store.latest().orderBy("model_name").collect():
        family, grain = latest.model_name.split("_", 1)
        model = store.load(latest.run_id)
        if isinstance(model, SeasonalModel):
            totals = seasonal_totals(history, model, grain, steps[grain])
        else:
            totals = complete_totals(by_types[grain](history, model, steps[grain], *([as_of] if grain != "month" else [])))
        usable = F.coalesce(is_finite("rides_hat") & (F.col("rides_hat") >= 1), F.lit(False))
        found.append(totals.select(F.lit(grain).alias("grain"), "period", F.lit(family).alias("family"), F.lit(latest.version).alias("version"), "rides_hat", F.lit(latest.baseline_rmse).alias("holdout_rmse"), usable.alias("usable")))
    if not found:
        raise LookupError("the store has no registered version")
    return union_all(found)


def model_forecasts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Total demand ahead by every model family at every grain, side by side.

    Models come from the store at ``folder``. A store without versions is
    trained first; without a folder, a new store is made.
    """
    store = ModelStore(spark, folder or run_folder(spark, "models"))
    if store.versions().isEmpty():
        register(train_models(spark, data_dir, store.folder))
    return saved(forecasts_of(store, History.of(spark, data_dir)), "forecasts")


def train_all(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Train every model family at every grain and gate the runs against the registered versions.

    Returns each run with its scores, and whether it passes the metric gate,
    the review and both. Without a reviewer's reply a run is not promoted.
    """
    store = train_models(spark, data_dir, folder or run_folder(spark, "models"))
    earlier = T.model_runs(spark, data_dir), T.model_versions(spark, data_dir)
    verdicts = register(store, T.review_replies(spark, data_dir), earlier)
    return store.runs().join(verdicts.select("run_id", "baseline_rmse", "gate_passed", "decision", "promoted"), "run_id", "left")
