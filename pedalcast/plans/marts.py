"""Jobs that read the landed tables and build the staging views and marts.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.operators import marts as M
from pedalcast.operators import staging as S
from pedalcast.sources import tables as T


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.fact_rows(T.trips(spark, data_dir))


def current_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.current_weather(T.weather_days(spark, data_dir))


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.daily_counts(fact(spark, data_dir))


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trips of the two modelled types with calendar columns."""
    return S.stage_trips(fact(spark, data_dir))


def stage_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current daily weather with calendar columns."""
    return S.stage_weather(current_weather(spark, data_dir))


def mart_daily(spark: SparkSession, data_dir: str, cutoff: dt.date = M.DEFAULT_DAILY_CUTOFF) -> DataFrame:
    """Daily rides per type with calendar, previous ride day and weather."""
    return M.mart_daily(daily_counts(spark, data_dir), current_weather(spark, data_dir), cutoff)


def mart_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rides per type with ride-weighted labels, two lags and weather."""
    return M.mart_weekly(daily_counts(spark, data_dir), current_weather(spark, data_dir))


def mart_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rides per type with the two previous ride months."""
    return M.mart_monthly(daily_counts(spark, data_dir))


def station_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rides per start station and type with the previous ride day."""
    return M.station_demand(fact(spark, data_dir), "day")


def station_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rides per start station and type with two row lags."""
    return M.station_demand(fact(spark, data_dir), "week")


def station_monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rides per start station and type with two row lags."""
    return M.station_demand(fact(spark, data_dir), "month")


def period_totals(spark: SparkSession, data_dir: str, grain: str = "month") -> DataFrame:
    """Total rides per period across types."""
    return M.period_totals(daily_counts(spark, data_dir), grain)


def regularize_series(spark: SparkSession, data_dir: str, grain: str = "month") -> DataFrame:
    """Per-type totals on a complete calendar; gaps are NULL."""
    return M.type_series(daily_counts(spark, data_dir), grain)


def weather_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded weekly weather per Monday."""
    return M.weather_weekly(current_weather(spark, data_dir))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last calendar day of the trip fact, any vehicle type."""
    d = F.to_date("started_at")
    return fact(spark, data_dir).agg(F.min(d).alias("first_day"), F.max(d).alias("last_day"))
