"""Jobs for planning single stations: bikes needed each day, demand forecasts, and rides recorded without a station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.functions import calendar as cal
from pedalcast.models import boosting as BO
from pedalcast.operators import evaluation as EV
from pedalcast.operators import features as FE
from pedalcast.operators import forecast as FC
from pedalcast.operators import marts as M
from pedalcast.operators import stations as S
from pedalcast.operators.ingest import fact_projection
from pedalcast.plans import marts
from pedalcast.plans.history import saved
from pedalcast.session import run_folder
from pedalcast.sources import tables as T

#: One model for all stations and types: a few trees that grow fast.
STATION_TREES = BO.BoostParams(max_depth=3, n_trees=20, learning_rate=0.3, min_child_weight=5.0)


def station_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes that each station must hold at midnight to serve the day's departures."""
    return S.daily_balance(marts.fact(spark, data_dir))


def station_demand_forecast(spark: SparkSession, data_dir: str, steps: int = 12) -> DataFrame:
    """Monthly rides ahead for every station and type, with the model behind each value."""
    return S.demand_forecast(saved(marts.station_monthly_demand(spark, data_dir), "station-months"), steps)


def station_demand_forecast_monthly(spark: SparkSession, data_dir: str, steps: int = 12) -> DataFrame:
    """Monthly rides ahead for every station and type."""
    return station_demand_forecast(spark, data_dir, steps).drop("model")


def station_boost_fit(spark: SparkSession, data_dir: str, params: BO.BoostParams = STATION_TREES) -> DataFrame:
    """Boosted trees of monthly rides per station and type, fitted over all tasks: one row per node, with holdout scores.

    ``last_month_rmse`` is the error of repeating each series' last month, for comparison.
    """
    demand = marts.station_monthly_demand(spark, data_dir).where("rides_2months_ago is not null").withColumnRenamed("month_start", "period")
    calendar = {"year": cal.calendar_year("period"), "month": cal.calendar_month("period"), "season": cal.season("period")}
    rows = saved(demand.withColumns(calendar), "station-rows")
    # One row per month.
    rows = rows.join(F.broadcast(FE.label_splits(rows.select("period"), FE.GRAIN_SPECS["month"])), "period")
    trees = BO.fit_pooled(rows.where("split = 'train'"), FE.TREE_FEATURES["month"], FE.LABEL, params)
    holdout = saved(FC.predict_arrays(rows.where("split = 'holdout'"), trees), "station-holdout")
    fit, naive = (EV.regression_metrics(holdout, FE.LABEL, c).first() for c in ("prediction", "rides_lastmonth"))
    scores = {"base_value": trees.base, "rmse": fit.rmse, "r2": fit.r2, "last_month_rmse": naive.rmse}
    return spark.createDataFrame(BO.node_table(trees), BO.NODE_SCHEMA).withColumns({k: F.lit(v).cast("double") for k, v in scores.items()})


def nearest_station_fill(spark: SparkSession, data_dir: str, demand_path: str | None = None) -> DataFrame:
    """The nearest station of each ride start and end that was recorded without one, however far it is.

    Also writes the daily station demand with these rides included, to
    ``demand_path`` (default: a folder of the run's own).
    """
    places = [f"{side}_{c}" for side in ("start", "end") for c in ("station_id", "lat", "lng")]
    sides = S.ride_sides(fact_projection(T.trips(spark, data_dir), *places), "ride_id", "batch", "rideable_type", "started_at")
    lost = F.col("station_id").isNull()
    positions = saved(sides.where(lost & F.col("lat").isNotNull()).select("lat", "lon").distinct(), "positions")
    near = saved(S.nearest_stations(positions, saved(S.station_positions(sides), "stations")).withColumnRenamed("station_id", "nearest"), "nearest")
    filled = sides.join(near, ["lat", "lon"], "left")
    starts = filled.where("side = 'start'").select("started_at", "rideable_type", F.coalesce("station_id", "nearest").alias("start_station_id"))
    M.station_demand(starts, "day").write.parquet(demand_path or f"{run_folder(spark, 'filled-demand')}/station_daily_demand")
    return filled.where(lost).select("ride_id", "batch", "side", F.col("nearest").alias("station_id"), "distance_km")
