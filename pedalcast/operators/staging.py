"""Typing and staging of the trip fact and the daily weather.

The trip fact is every row of a landed monthly trip file; staged trips are the
fact rows of the two modelled vehicle types, with calendar columns and an
integer type code. Weather keeps, per date, the row of its newest fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.functions import calendar as cal

# Suffix of monthly trip files; the text before it, lower-cased, is the batch.
TRIP_FILE_SUFFIX = "-tripdata.csv"

# Vehicle types that are modelled, with their integer codes. Any other label,
# another case, surrounding blanks or NULL is not staged.
TYPE_CODES = {"classic_bike": 1, "electric_bike": 2}

WEATHER_MEASURES = (
    "temperature_2m_mean",
    "precipitation_sum",
    "rain_sum",
    "snowfall_sum",
    "weather_code",
)


def is_trip_file(col="source_file"):
    c = F.col(col) if isinstance(col, str) else col
    return c.endswith(TRIP_FILE_SUFFIX)


def batch_name(col="source_file"):
    """Batch of a trip file: the name without the suffix, lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c.substr(F.lit(1), F.length(c) - F.lit(len(TRIP_FILE_SUFFIX))))


def fact_rows(trip_rows: DataFrame) -> DataFrame:
    """Rows of monthly trip files, repeats kept, tagged with their batch."""
    return trip_rows.where(is_trip_file()).withColumn("batch", batch_name())


def type_code(col="rideable_type"):
    """1 for exactly 'classic_bike', 2 for exactly 'electric_bike', else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for label, code in TYPE_CODES.items():
        expr = F.when(c == label, code) if expr is None else expr.when(c == label, code)
    return expr.cast("int")


def modelled_types(fact: DataFrame) -> DataFrame:
    """Fact rows of the modelled types; the filter is on the raw column so it
    reaches the Parquet scan."""
    return fact.where(F.col("rideable_type").isin(*TYPE_CODES.keys()))


def ride_groups(fact: DataFrame) -> DataFrame:
    """Rows per (day, rideable_type label), and those among them without a ride_id.

    One small table from one scan of the fact: marts and table checks both
    derive from it.
    """
    return fact.groupBy(F.to_date("started_at").alias("day"), "rideable_type").agg(
        F.count(F.lit(1)).alias("rides"), F.count_if(F.col("ride_id").isNull()).alias("without_id")
    )


def stage_trips(fact: DataFrame) -> DataFrame:
    """Typed staged trips with calendar columns and the type code."""
    ts = F.col("started_at")
    return modelled_types(fact).select(
        F.col("ride_id").cast("string").alias("ride_id"),
        F.col("rideable_type").cast("string").alias("rideable_type"),
        ts.cast("timestamp_ntz").alias("started_at"),
        cal.calendar_year(ts).alias("year"),
        cal.calendar_month(ts).alias("month"),
        cal.iso_week(ts).alias("week"),
        cal.year_month_label(ts).alias("year_month"),
        cal.year_week_label(ts).alias("year_week"),
        F.to_date(ts).alias("date"),
        cal.day_of_year(ts).alias("day_of_year"),
        cal.iso_weekday(ts).alias("day_of_week"),
        cal.season(ts).alias("season"),
        type_code().alias("rideable_type_code"),
    )


def current_weather(weather_days: DataFrame) -> DataFrame:
    """Per weather_date, the measures of the row with the newest fetch.

    Loads are insert-or-replace by date, so the newest fetch wins even where
    it holds NULL. Rows equal in date and fetch time are copies, so the pick
    is deterministic. One partial aggregation; no sort of the input.
    """
    newest = F.max_by(F.struct(*[F.col(m) for m in WEATHER_MEASURES]), F.col("fetched_at"))
    return (
        weather_days.where(F.col("weather_date").isNotNull())
        .groupBy("weather_date")
        .agg(newest.alias("w"))
        .select("weather_date", *[F.col(f"w.{m}").alias(m) for m in WEATHER_MEASURES])
    )


def stage_weather(current: DataFrame) -> DataFrame:
    """Current weather with calendar columns for joining to trips."""
    d = F.col("weather_date")
    return current.select(
        d.alias("date"),
        cal.calendar_year(d).alias("year"),
        cal.calendar_month(d).alias("month"),
        cal.iso_week(d).alias("week"),
        cal.year_month_label(d).alias("year_month"),
        cal.year_week_label(d).alias("year_week"),
        *[F.col(m) for m in WEATHER_MEASURES],
    )
