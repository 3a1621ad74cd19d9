"""Table checks of a run: not-null, accepted values, non-negative measures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.operators import marts as M
from pedalcast.operators import quality as Q
from pedalcast.operators.staging import modelled_types, ride_groups, type_code
from pedalcast.plans.history import ride_counts, saved
from pedalcast.plans.marts import current_weather, fact

WEATHER_REQUIRED = ("weather_date", "temperature_2m_mean", "precipitation_sum", "rain_sum", "snowfall_sum", "weather_code")
MART_REQUIRED = {
    "mart_weekly": ("rides", "rides_lastweek", "rides_2weeks_ago"),
    "mart_monthly": ("rides", "rides_lastmonth", "rides_2months_ago"),
    "mart_daily": ("rides", "rides_lastday"),
}
NON_NEGATIVE = ("precipitation_sum", "rain_sum", "snowfall_sum")
ACCEPTED_CODES = (1, 2)

# Holdout and reserved newest periods per grain, as the model splits use them.
HISTORY_NEEDS = {"day": (365, 90), "week": (52, 0), "month": (12, 0)}


def saved_ride_groups(fact_rows: DataFrame) -> DataFrame:
    """The fact's ride groups, written once so that no check or mart scans the fact again."""
    return saved(ride_groups(fact_rows), "ride-groups")


def not_null_report(groups: DataFrame, weather: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """The nineteen not-null checks over fact, weather, staged trips and marts; ``groups`` are the fact's ride groups."""
    rides, label = F.col("rides"), F.col("rideable_type")
    in_fact = {"ride_id": F.col("without_id"), "rideable_type": F.when(label.isNull(), rides), "started_at": F.when(F.col("day").isNull(), rides)}
    in_staged = {"ride_id": F.col("without_id"), "rideable_type_code": F.when(type_code().isNull(), rides)}
    parts = [
        Q.counted_checks(groups, "fact", [(c, "not_null", failing) for c, failing in in_fact.items()]),
        Q.not_null("weather", weather, WEATHER_REQUIRED),
        Q.counted_checks(modelled_types(groups), "staged", [(c, "not_null", failing) for c, failing in in_staged.items()]),
    ]
    parts += [Q.not_null(name, marts[name], cols) for name, cols in MART_REQUIRED.items()]
    return Q.union_checks(parts)


def accepted_report(groups: DataFrame, values=ACCEPTED_CODES) -> DataFrame:
    """Type codes of fact rows (NULL for unknown labels) are in ``values``."""
    return Q.counted_checks(groups, "staged", [("rideable_type_code", "accepted_values", F.when(~type_code().isin(list(values)), F.col("rides")))])


def expression_report(weather: DataFrame) -> DataFrame:
    return Q.at_least("weather", weather, NON_NEGATIVE, 0)


def full_report(groups: DataFrame, weather: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """All 23 table checks plus the verdict row."""
    return Q.with_summary(
        Q.union_checks([not_null_report(groups, weather, marts), accepted_report(groups), expression_report(weather)])
    )


def build_marts(groups: DataFrame, weather: DataFrame) -> dict[str, DataFrame]:
    """The three marts from the fact's ride groups."""
    counts = ride_counts(groups)
    return {
        "mart_daily": M.mart_daily(counts, weather),
        "mart_weekly": M.mart_weekly(counts, weather),
        "mart_monthly": M.mart_monthly(counts),
    }


# -------------------------------------------------------------- jobs ---


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts in the nineteen required columns."""
    groups, w = saved_ride_groups(fact(spark, data_dir)), current_weather(spark, data_dir)
    return not_null_report(groups, w, build_marts(groups, w))


def check_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged type code is 1 or 2."""
    return accepted_report(ride_groups(fact(spark, data_dir)))


def check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precipitation, rain and snowfall are not negative."""
    return expression_report(current_weather(spark, data_dir))


def mart_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All table checks of a run with the verdict that gates export and training."""
    groups, w = saved_ride_groups(fact(spark, data_dir)), current_weather(spark, data_dir)
    return full_report(groups, w, build_marts(groups, w))


def check_history(spark: SparkSession, data_dir: str, grain: str | None = None, as_of: dt.date | None = None) -> DataFrame:
    """Per grain and type: periods with rides, the last one, and whether it can be split."""
    counts = saved(M.daily_counts(fact(spark, data_dir)), "ride-counts")
    grains = [grain] if grain else list(HISTORY_NEEDS)
    as_of_col = F.lit(as_of).cast("date") if as_of else F.current_date()
    parts = []
    for g in grains:
        holdout, offset = HISTORY_NEEDS[g]
        periods = M.roll_up(counts, g, ["rideable_type"]) if g != "day" else counts.withColumnRenamed("day", "period")
        st = Q.history_status(periods, ["rideable_type"], holdout, offset, as_of_col)
        parts.append(st.select(F.lit(g).alias("grain"), F.col("rideable_type").cast("int"), "n_periods", "last_period", "status"))
    return Q.union_checks(parts)
