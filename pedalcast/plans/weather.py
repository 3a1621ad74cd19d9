"""Jobs over the weather tables: flattening, upserts, climatology and outlook."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.operators import weather as W
from pedalcast.plans.history import History
from pedalcast.plans.marts import current_weather, fact
from pedalcast.session import run_folder
from pedalcast.sources import snapshots
from pedalcast.sources import tables as T


def weather_history_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per day of each valid archived weather payload."""
    rows = W.flatten_history(T.weather_payloads(spark, data_dir))
    return rows.drop("requested_at")


def weather_payload_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid weather payloads with the rule each breaks."""
    return W.payload_problems(T.weather_payloads(spark, data_dir))


def weather_forecast_flatten(spark: SparkSession, data_dir: str, as_of=None, days: int = W.FORECAST_DAYS) -> DataFrame:
    """Days of the newest valid short-range forecast requested by ``as_of``."""
    return W.flatten_forecast(T.weather_payloads(spark, data_dir), as_of, days)


def new_snapshot(spark: SparkSession, weather: DataFrame, path: str | None) -> DataFrame:
    """Publish a new version of the weather table under ``path``; readers see the earlier one until it is complete."""
    return snapshots.replace(weather, path or run_folder(spark, "weather"), "weather_daily")


def weather_upsert(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The weather table after applying every load in fetch order, keyed by date, as a new snapshot."""
    loads = T.weather_days(spark, data_dir)
    return new_snapshot(spark, W.newest_per_date(loads.where(F.col("weather_date").isNotNull()), ["fetched_at"]), path)


def weather_refresh(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Current weather refreshed from the archived payloads over the trip date range, as a new snapshot."""
    bounds = fact(spark, data_dir).agg(
        F.min(F.to_date("started_at")).alias("first_day"), F.max(F.to_date("started_at")).alias("last_day")
    )
    b = bounds.first()
    if b is None or b["first_day"] is None:
        return new_snapshot(spark, current_weather(spark, data_dir), path)
    fresh = W.refresh_from_payloads(current_weather(spark, data_dir), T.weather_payloads(spark, data_dir), b["first_day"], b["last_day"])
    return new_snapshot(spark, fresh, path)


def climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weekly weather per ISO week number over all current weather."""
    return W.climatology(current_weather(spark, data_dir))


def climatology_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall mean of the climatology: the last-resort weather fill."""
    return W.climatology_mean(W.climatology(current_weather(spark, data_dir)))


def union_weather(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Observed days after the last trip week up to yesterday plus the 14-day forecast."""
    return History.of(spark, data_dir).daily_ahead(as_of)


def weather_outlook(spark: SparkSession, data_dir: str, as_of=None, weeks: int = W.OUTLOOK_WEEKS) -> DataFrame:
    """Gap-free weekly weather for the 104 weeks after the last trip week."""
    return History.of(spark, data_dir).outlook(as_of, weeks)
