"""Backtest jobs: accuracy of baseline forecasts per station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.functions import calendar as cal
from pedalcast.operators import evaluation as E
from pedalcast.operators.staging import modelled_types
from pedalcast.plans.history import saved
from pedalcast.plans.marts import fact


def station_backtest_accuracy(spark: SparkSession, data_dir: str, season: int = 12, horizon: int = 12) -> DataFrame:
    """Per start station: accuracy of a seasonal-naive monthly forecast over the last 12 months.

    Months without rides count 0. Stations are ranked by predictability
    with these errors; the hot station is one aggregated row per month.
    """
    staged = modelled_types(fact(spark, data_dir).select("started_at", "rideable_type", "start_station_id"))
    month = cal.month_start("started_at")
    monthly = saved(staged.groupBy("start_station_id", month.alias("period")).agg(F.count(F.lit(1)).alias("rides")), "station-months")
    last = monthly.agg(F.max("period").alias("_last"))
    counts = monthly.where(F.col("start_station_id").isNotNull())
    # One row holding the last month of all staged trips.
    counts = counts.crossJoin(F.broadcast(last))
    return E.station_seasonal_naive(counts, "month", season, horizon, F.col("_last"))
