"""Daily weather: payload flattening, upserts, climatology and the outlook.

The weather table has one row per calendar date, so its size is bounded by
the span in days and it may be broadcast to joins with trip aggregates.
Payloads are a small fixed-size landing table; their parsing runs in Spark
with the built-in JSON reader.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.functions import calendar as cal
from pedalcast.operators.marts import weather_weekly
from pedalcast.operators.staging import WEATHER_MEASURES
from pedalcast.sources.payloads import flatten_daily, parse_weather

WEEKLY_MEASURES = ("max_temp", "avg_temp", "min_temp", "total_rain", "total_snow")
OUTLOOK_WEEKS = 104
FORECAST_DAYS = 14


def _date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


# --------------------------------------------------------------- payloads ---


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """A retried request is stored twice under one payload_id; keep one."""
    return payloads.dropDuplicates(["payload_id"])


def payload_problems(payloads: DataFrame) -> DataFrame:
    """Invalid payloads with the rule each breaks: (payload_id, kind, problem)."""
    return (
        parse_weather(distinct_payloads(payloads))
        .where(F.col("problem").isNotNull())
        .select("payload_id", "kind", "problem")
    )


def flatten_history(payloads: DataFrame, within_requested_range: bool = True) -> DataFrame:
    """Observed days of valid archive payloads, one row per (payload, day)."""
    parsed = parse_weather(distinct_payloads(payloads.where(F.col("kind") == "archive")))
    rows = flatten_daily(parsed, ["payload_id", "requested_at", "start_date", "end_date"])
    if within_requested_range:
        rows = rows.where(F.col("weather_date").between(F.col("start_date"), F.col("end_date")))
    return rows.select(
        "payload_id",
        "requested_at",
        "weather_date",
        *[F.col(m).cast("int" if m == "weather_code" else "double").alias(m) for m in WEATHER_MEASURES],
    )


def default_as_of(payloads: DataFrame) -> DataFrame:
    """One row: the date of the newest forecast request."""
    return payloads.where(F.col("kind") == "forecast").agg(F.max(F.to_date("requested_at")).alias("as_of"))


def with_as_of(df: DataFrame, payloads: DataFrame, as_of) -> DataFrame:
    if as_of is None:
        # A one-row frame: broadcasting it is bounded by construction.
        return df.crossJoin(F.broadcast(default_as_of(payloads)))
    return df.withColumn("as_of", _date(as_of))


def flatten_forecast(payloads: DataFrame, as_of=None, days: int = FORECAST_DAYS) -> DataFrame:
    """Days ``as_of`` to ``as_of + days - 1`` of the newest valid forecast made by ``as_of``."""
    forecasts = parse_weather(distinct_payloads(payloads.where(F.col("kind") == "forecast")))
    valid = with_as_of(forecasts.where(F.col("problem").isNull()), payloads, as_of).where(
        F.to_date("requested_at") <= F.col("as_of")
    )
    newest = valid.groupBy("as_of").agg(
        F.max_by(F.col("payload_id"), F.struct("requested_at", "payload_id")).alias("payload_id")
    )
    chosen = valid.join(newest, ["as_of", "payload_id"], "left_semi")
    rows = flatten_daily(chosen, ["as_of"])
    rows = rows.where(
        (F.col("weather_date") >= F.col("as_of")) & (F.col("weather_date") < F.date_add("as_of", days))
    )
    return rows.select(
        "weather_date",
        *[F.col(m).cast("int" if m == "weather_code" else "double").alias(m) for m in WEATHER_MEASURES],
    )


# ---------------------------------------------------------------- upserts ---


def newest_per_date(rows: DataFrame, order: list[str]) -> DataFrame:
    """Per weather_date, the measures of the row that comes last in ``order``."""
    last = F.max_by(F.struct(*[F.col(m) for m in WEATHER_MEASURES]), F.struct(*[F.col(c) for c in order]))
    return (
        rows.groupBy("weather_date")
        .agg(last.alias("_w"))
        .select("weather_date", *[F.col(f"_w.{m}").alias(m) for m in WEATHER_MEASURES])
    )


def upsert(table: DataFrame, load: DataFrame) -> DataFrame:
    """Insert-or-replace ``load`` (one row per date) into ``table`` by weather_date.

    A replaced date takes all five measures of the load, NULL included.
    """
    cols = ["weather_date", *WEATHER_MEASURES]
    return table.select(*cols).join(load.select("weather_date"), "weather_date", "left_anti").unionByName(
        load.select(*cols)
    )


def refresh_from_payloads(current: DataFrame, payloads: DataFrame, first_day, last_day) -> DataFrame:
    """Apply every valid archive payload, oldest request first, inside a date range.

    The last applied payload wins per date, so the result equals one upsert
    of each date's newest payload row; dates outside the range are ignored.
    """
    days = flatten_history(payloads, within_requested_range=False).where(
        F.col("weather_date").between(_date(first_day), _date(last_day))
    )
    newest = newest_per_date(days, ["requested_at", "payload_id"])
    return upsert(current, newest)


# ------------------------------------------------------------ climatology ---


def climatology(current: DataFrame) -> DataFrame:
    """Per ISO week number of the Monday, the mean of the weekly values.

    Weekly sums whose inputs are all NULL count as 0, as in the outlook.
    """
    weekly = weather_weekly(current, zero_empty_sums=True)
    return weekly.groupBy(cal.iso_week("week_start").alias("iso_week")).agg(
        *[F.avg(m).alias(m) for m in WEEKLY_MEASURES]
    )


def climatology_mean(clim: DataFrame) -> DataFrame:
    """One row: the unweighted mean of the climatology rows per measure."""
    return clim.agg(*[F.avg(m).alias(m) for m in WEEKLY_MEASURES])


# ----------------------------------------------------------------- outlook --


def last_trip_monday(staged_fact: DataFrame) -> DataFrame:
    """One row (first_day, last_monday) over the modelled trips."""
    return staged_fact.agg(
        F.min(F.to_date("started_at")).alias("first_day"),
        cal.week_start(F.max("started_at")).alias("last_monday"),
    )


def union_weather(current: DataFrame, forecast_days: DataFrame, bounds: DataFrame) -> DataFrame:
    """Observed days after the last trip week up to yesterday, then the forecast.

    ``bounds`` is a one-row frame with ``last_monday`` and ``as_of``.
    """
    b = F.broadcast(bounds.select("last_monday", "as_of"))
    observed = (
        current.crossJoin(b)
        .where((F.col("weather_date") > F.col("last_monday")) & (F.col("weather_date") < F.col("as_of")))
        .select("weather_date", F.lit("observed").alias("source"), *WEATHER_MEASURES)
    )
    forecast = forecast_days.select("weather_date", F.lit("forecast").alias("source"), *WEATHER_MEASURES)
    return observed.unionByName(forecast)


def outlook(current: DataFrame, daily_ahead: DataFrame, bounds: DataFrame, weeks: int = OUTLOOK_WEEKS) -> DataFrame:
    """Gap-free weekly weather for the ``weeks`` Mondays after the last trip week.

    Each measure takes, in order: the week's own value from ``daily_ahead``,
    the climatology of its ISO week (over current weather from the first trip
    day to the last trip Monday), the previous week's filled value, and the
    mean of the climatology.
    """
    b = F.broadcast(bounds)
    history = (
        current.crossJoin(b)
        .where(F.col("weather_date").between(F.col("first_day"), F.col("last_monday")))
        .select("weather_date", *WEATHER_MEASURES)
    )
    clim = climatology(history)
    overall = climatology_mean(clim)
    ahead = weather_weekly(daily_ahead, zero_empty_sums=True)
    spine = b.select(
        F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("k"), "last_monday"
    ).select(F.date_add("last_monday", F.col("k") * 7).alias("week_start"))
    spine = spine.withColumn("iso_week", cal.iso_week("week_start"))
    # The spine, the climatology (at most 53 rows) and the overall mean (one
    # row) are all bounded, so every join here is a broadcast of a small side.
    joined = (
        spine.join(F.broadcast(ahead), "week_start", "left")
        .join(F.broadcast(clim.select("iso_week", *[F.col(m).alias(f"{m}_clim") for m in WEEKLY_MEASURES])), "iso_week", "left")
        .crossJoin(F.broadcast(overall.select(*[F.col(m).alias(f"{m}_all") for m in WEEKLY_MEASURES])))
    )
    # The spine has ``weeks`` rows, so ordering it in one partition is bounded.
    w = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    filled = joined
    for m in WEEKLY_MEASURES:
        own = F.coalesce(F.col(m), F.col(f"{m}_clim"))
        filled = filled.withColumn(f"{m}_own", own)
        filled = filled.withColumn(m, F.coalesce(F.last(f"{m}_own", ignorenulls=True).over(w), F.col(f"{m}_all")))
    return filled.select("week_start", *[F.col(m).cast("double") for m in WEEKLY_MEASURES])
