"""What forecasts and training read of the landed tables, from one scan of the trips."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pedalcast.operators import marts as M
from pedalcast.operators import weather as W
from pedalcast.operators.staging import modelled_types, type_code
from pedalcast.plans.marts import current_weather, fact
from pedalcast.session import run_folder
from pedalcast.sources import tables as T


def saved(rows: DataFrame, name: str) -> DataFrame:
    """The rows written to a folder of their own, so that what is derived from them does not compute them again."""
    path = run_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def ride_counts(groups: DataFrame) -> DataFrame:
    """Rides per day and type code, of the fact's ride groups."""
    return modelled_types(groups).select("day", type_code().alias("rideable_type"), "rides")


@dataclass(frozen=True)
class History:
    """Rides per day and type, current daily weather and the weather service's payloads."""

    counts: DataFrame
    weather: DataFrame
    payloads: DataFrame

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> History:
        return cls(saved(M.daily_counts(fact(spark, data_dir)), "ride-counts"), current_weather(spark, data_dir), T.weather_payloads(spark, data_dir))

    def mart(self, grain: str) -> DataFrame:
        if grain == "month":
            return M.mart_monthly(self.counts)
        return (M.mart_daily if grain == "day" else M.mart_weekly)(self.counts, self.weather)

    def bounds(self, as_of=None) -> DataFrame:
        """One row: first and last trip days that bound the weather ahead, and the forecast's date."""
        return W.with_as_of(W.last_trip_monday(self.counts.withColumnRenamed("day", "started_at")), self.payloads, as_of)

    def daily_ahead(self, as_of=None) -> DataFrame:
        """Observed days after the last trip week up to yesterday, then the short-range forecast."""
        return W.union_weather(self.weather, W.flatten_forecast(self.payloads, as_of), self.bounds(as_of))

    def outlook(self, as_of=None, weeks: int = W.OUTLOOK_WEEKS) -> DataFrame:
        """Gap-free weekly weather after the last trip week."""
        return W.outlook(self.weather, self.daily_ahead(as_of), self.bounds(as_of), weeks)
