"""Demand marts: rides per period and series with lags, calendar and weather.

All marts start from one aggregate, rides per (calendar day, series). The
scan of the trip fact is reduced to that aggregate with a map-side partial
count, so a hot station or type never lands whole in one task; the weekly and
monthly marts are roll-ups of the daily aggregate, not second scans.

Lags are by row, not by calendar: a period without rides is skipped, so the
month after a missing month lags to the month before the gap.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.functions import calendar as cal
from pedalcast.functions.numeric import round_measure
from pedalcast.operators.staging import modelled_types, type_code

DEFAULT_DAILY_CUTOFF = dt.date(2021, 1, 1)


def daily_counts(fact: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rides per (day, keys..., rideable_type) of the modelled types.

    ``rideable_type`` in the output is the integer code. Only ``started_at``,
    ``rideable_type`` and the key columns are read from the fact.
    """
    staged = modelled_types(fact.select("started_at", "rideable_type", *keys))
    return (
        staged.groupBy(F.to_date("started_at").alias("day"), *keys, type_code().alias("rideable_type"))
        .agg(F.count(F.lit(1)).alias("rides"))
    )


def add_row_lags(df: DataFrame, series: Sequence[str], order: str, value: str, lags: dict[str, int]) -> DataFrame:
    """Add ``value`` from 1, 2, ... rows earlier in each series ordered by ``order``."""
    w = Window.partitionBy(*series).orderBy(order)
    return df.withColumns({name: F.lag(value, k).over(w) for name, k in lags.items()})


def roll_up(counts: DataFrame, grain: str, keys: Sequence[str] = (), period_name: str = "period") -> DataFrame:
    """Sum a daily count table to week (Monday) or month (first day) starts."""
    return counts.groupBy(cal.period_start("day", grain).alias(period_name), *keys).agg(
        F.sum("rides").cast("long").alias("rides")
    )


def weighted_mode(df: DataFrame, keys: Sequence[str], value: str, weight: str) -> DataFrame:
    """Per key, the value carrying the largest total weight; ties to the smallest value."""
    sums = df.groupBy(*keys, value).agg(F.sum(weight).alias("_w"))
    return sums.groupBy(*keys).agg(F.min_by(F.col(value), F.struct(-F.col("_w"), F.col(value))).alias(value))


# ---------------------------------------------------------------- weather ---


def weather_weekly(current_weather: DataFrame, rounded: bool = False, zero_empty_sums: bool = False) -> DataFrame:
    """Weekly weather per Monday from current daily weather.

    max/mean/min of the daily mean temperature and sums of rain and snow,
    NULL ignored. ``rounded`` rounds mean temperature and both sums to one
    decimal through exact decimals; ``zero_empty_sums`` makes an all-NULL sum
    0 instead of NULL, as the forecast outlook does.
    """
    t = F.col("temperature_2m_mean")
    if rounded:
        dec = "decimal(38,12)"
        avg_temp = round_measure(F.avg(t.cast(dec)))
        rain = round_measure(F.sum(F.col("rain_sum").cast(dec)))
        snow = round_measure(F.sum(F.col("snowfall_sum").cast(dec)))
    else:
        avg_temp = F.avg(t)
        rain = F.sum("rain_sum")
        snow = F.sum("snowfall_sum")
    if zero_empty_sums:
        rain = F.coalesce(rain, F.lit(0.0))
        snow = F.coalesce(snow, F.lit(0.0))
    return current_weather.groupBy(cal.week_start("weather_date").alias("week_start")).agg(
        F.max(t).cast("double").alias("max_temp"),
        avg_temp.cast("double").alias("avg_temp"),
        F.min(t).cast("double").alias("min_temp"),
        rain.cast("double").alias("total_rain"),
        snow.cast("double").alias("total_snow"),
    )


def _weather_by_day(current_weather: DataFrame) -> DataFrame:
    # One row per calendar date: the size is bounded by the span in days, so
    # shipping it to every task is cheaper than shuffling the daily counts.
    return F.broadcast(
        current_weather.select(
            F.col("weather_date").alias("day"),
            F.col("temperature_2m_mean").alias("temp"),
            F.col("rain_sum").alias("total_rain"),
            F.col("snowfall_sum").alias("total_snow"),
        )
    )


# ------------------------------------------------------------------ marts ---


def mart_daily(counts: DataFrame, current_weather: DataFrame, cutoff=DEFAULT_DAILY_CUTOFF) -> DataFrame:
    """Daily mart: calendar, rides, previous ride day's rides and that day's weather.

    The lag is taken over all days; the cutoff applies afterwards.
    """
    lagged = add_row_lags(counts, ["rideable_type"], "day", "rides", {"rides_lastday": 1})
    kept = lagged.where(F.col("rides_lastday").isNotNull() & (F.col("day") >= F.lit(cutoff)))
    joined = kept.join(_weather_by_day(current_weather), "day", "left")
    d = F.col("day")
    dow = cal.iso_weekday(d)
    return joined.select(
        d.alias("year_day"),
        F.col("rideable_type").cast("int"),
        cal.calendar_year(d).alias("year"),
        cal.calendar_month(d).alias("month"),
        cal.season(d).alias("season"),
        cal.day_of_year(d).alias("day_of_year"),
        dow.alias("day_of_week"),
        cal.is_weekend(dow).alias("is_weekend"),
        F.col("rides").cast("long"),
        F.col("rides_lastday").cast("long"),
        F.col("temp").cast("double"),
        F.col("total_rain").cast("double"),
        F.col("total_snow").cast("double"),
        F.when(F.col("total_snow") > 0, 1).otherwise(0).cast("int").alias("is_snow"),
    )


def weekly_counts_with_labels(counts: DataFrame) -> DataFrame:
    """Rides per (Monday, type) with ride-weighted calendar year and season.

    Every day of an ISO week has the same week number, but a week can straddle
    two calendar years or quarters; those labels go to the value held by most
    of the week's rides, ties to the smallest value.
    """
    by_day = counts.select(
        cal.week_start("day").alias("week_start"),
        "rideable_type",
        "rides",
        cal.calendar_year("day").alias("year"),
        cal.season("day").alias("season"),
    )
    keys = ["week_start", "rideable_type"]
    totals = by_day.groupBy(*keys).agg(F.sum("rides").cast("long").alias("rides"))
    year = weighted_mode(by_day, keys, "year", "rides")
    season = weighted_mode(by_day, keys, "season", "rides")
    return totals.join(year, keys).join(season, keys).withColumn("week", cal.iso_week("week_start"))


def mart_weekly(counts: DataFrame, current_weather: DataFrame) -> DataFrame:
    """Weekly mart with modal labels, two lags and rounded weekly weather."""
    weekly = weekly_counts_with_labels(counts)
    lagged = add_row_lags(
        weekly, ["rideable_type"], "week_start", "rides", {"rides_lastweek": 1, "rides_2weeks_ago": 2}
    ).where(F.col("rides_lastweek").isNotNull() & F.col("rides_2weeks_ago").isNotNull())
    # One row per Monday: bounded by the span in weeks.
    weather = F.broadcast(weather_weekly(current_weather, rounded=True))
    joined = lagged.join(weather, "week_start", "left")
    return joined.select(
        F.date_format("week_start", "yyyy-MM-dd").alias("year_week"),
        F.col("rideable_type").cast("int"),
        F.col("year").cast("int"),
        F.col("week").cast("int"),
        F.col("season").cast("int"),
        F.col("rides").cast("long"),
        F.col("rides_lastweek").cast("long"),
        F.col("rides_2weeks_ago").cast("long"),
        "max_temp",
        "avg_temp",
        "min_temp",
        "total_rain",
        "total_snow",
    )


def mart_monthly(counts: DataFrame) -> DataFrame:
    """Monthly mart: rides per month and type with the two previous ride months."""
    monthly = roll_up(counts, "month", ["rideable_type"], "month_start")
    lagged = add_row_lags(
        monthly, ["rideable_type"], "month_start", "rides", {"rides_lastmonth": 1, "rides_2months_ago": 2}
    ).where(F.col("rides_lastmonth").isNotNull() & F.col("rides_2months_ago").isNotNull())
    m = F.col("month_start")
    return lagged.select(
        cal.year_month_label(m).alias("year_month"),
        F.col("rideable_type").cast("int"),
        cal.calendar_year(m).alias("year"),
        cal.calendar_month(m).alias("month"),
        cal.season(m).alias("season"),
        F.col("rides").cast("long"),
        F.col("rides_lastmonth").cast("long"),
        F.col("rides_2months_ago").cast("long"),
    )


# ---------------------------------------------------------- per station ---

_STATION_SPECS = {
    "day": ("day", {"rides_lastday": 1}),
    "week": ("week_start", {"rides_lastweek": 1, "rides_2weeks_ago": 2}),
    "month": ("month_start", {"rides_lastmonth": 1, "rides_2months_ago": 2}),
}


def station_demand(fact: DataFrame, grain: str, station_col: str = "start_station_id") -> DataFrame:
    """Rides per (station, period, type) with row lags; warm-up rows kept.

    Rides without a station are dropped. The count is partially aggregated
    per task before the shuffle, so the hot station costs one row per task
    and period, not its rides.
    """
    period_name, lags = _STATION_SPECS[grain]
    staged = modelled_types(fact.select("started_at", "rideable_type", station_col)).where(
        F.col(station_col).isNotNull()
    )
    counts = staged.groupBy(
        F.col(station_col).alias("start_station_id"),
        cal.period_start("started_at", grain).alias(period_name),
        type_code().alias("rideable_type"),
    ).agg(F.count(F.lit(1)).cast("long").alias("rides"))
    lagged = add_row_lags(counts, ["start_station_id", "rideable_type"], period_name, "rides", lags)
    return lagged.select(
        "start_station_id",
        period_name,
        F.col("rideable_type").cast("int"),
        "rides",
        *[F.col(n).cast("long") for n in lags],
    )


# ------------------------------------------------------ totals and series ---


def period_totals(counts: DataFrame, grain: str = "month") -> DataFrame:
    """Total rides per period across types; periods without rides are absent."""
    totals = counts.groupBy(cal.period_start("day", grain).alias("period")).agg(
        F.sum("rides").cast("long").alias("rides")
    )
    return totals.select(F.lit(grain).alias("grain"), "period", "rides")


def regularize(series: DataFrame, keys: Sequence[str], grain: str, period: str = "period", value: str = "y") -> DataFrame:
    """Put each series on every period from its first to its last.

    The calendar is generated per series from its bounds with
    ``sequence``; periods without a value get NULL, not 0.
    """
    step = F.expr("INTERVAL 1 DAY") if grain == "day" else (
        F.expr("INTERVAL 7 DAYS") if grain == "week" else F.expr("INTERVAL 1 MONTH")
    )
    bounds = series.groupBy(*keys).agg(F.min(period).alias("_lo"), F.max(period).alias("_hi"))
    spine = bounds.select(*keys, F.explode(F.sequence("_lo", "_hi", step)).alias(period))
    return spine.join(series, [*keys, period], "left").select(*keys, period, F.col(value))


def type_series(counts: DataFrame, grain: str) -> DataFrame:
    """Regular per-type series of ride totals (rideable_type, period, y)."""
    totals = roll_up(counts, grain, ["rideable_type"]).withColumnRenamed("rides", "y")
    return regularize(totals, ["rideable_type"], grain)


def total_series(counts: DataFrame, grain: str) -> DataFrame:
    """Regular series of total rides of both types (period, y)."""
    totals = roll_up(counts, grain).withColumnRenamed("rides", "y").withColumn("_one", F.lit(1))
    return regularize(totals, ["_one"], grain).drop("_one")
