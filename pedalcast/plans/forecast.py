"""Forecast jobs that need no fitted model: horizon steps with their weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalcast.operators import features as FE
from pedalcast.operators import forecast as FC
from pedalcast.plans.history import History


def join_horizon_weather(spark: SparkSession, data_dir: str, as_of=None, steps: int = 104) -> DataFrame:
    """Each weekly forecast step with its outlook weather; a step without weather fails."""
    history = History.of(spark, data_dir)
    horizon = FE.future_calendar(FE.forecast_seed(history.mart("week"), "week"), "week", steps)
    return FC.attach_weather(horizon.select("rideable_type", "step", "period"), history.outlook(as_of))
