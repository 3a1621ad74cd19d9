"""Per-station planning: bikes needed at the start of a day, and forecasts of every station's demand."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.functions import calendar as cal
from pedalcast.functions.numeric import is_finite
from pedalcast.models import sarima
from pedalcast.operators.staging import modelled_types, type_code
from pedalcast.session import ship_code_by_value

SERIES = ("start_station_id", "rideable_type")
SEASON = 12
#: Series of at most this many months repeat their last year instead of being fitted.
SHORT = 2 * SEASON


def daily_balance(fact: DataFrame) -> DataFrame:
    """Departures, arrivals and bikes needed per (station_id, day, rideable_type).

    ``bikes_needed`` is the largest excess of departures over arrivals since
    midnight; at the same instant arrivals count first. A side of a ride
    without a station or a time is left out. Peaks are found hour by hour and
    then put together, so a busy station's day is never one group.
    """
    sides = F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("started_at").alias("at"), F.lit(1).alias("out")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("ended_at").alias("at"), F.lit(-1).alias("out")),
    )
    moves = (
        modelled_types(fact)
        .select(type_code().alias("rideable_type"), F.inline(sides))
        .where("station_id is not null and at is not null")
        .withColumn("hour", F.date_trunc("hour", "at"))
    )
    hour = ["station_id", "rideable_type", "hour"]
    # The default frame holds all moves of the same instant, arrivals included.
    hourly = (
        moves.withColumn("excess", F.sum("out").over(Window.partitionBy(*hour).orderBy("at")))
        .groupBy(*hour)
        .agg(F.count_if(F.col("out") > 0).alias("departures"), F.count_if(F.col("out") < 0).alias("arrivals"), F.max("excess").alias("peak"))
        .withColumn("day", F.to_date("hour"))
    )
    day = ["station_id", "day", "rideable_type"]
    earlier = Window.partitionBy(*day).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.col("departures") - F.col("arrivals")).over(earlier), F.lit(0))
    return hourly.withColumn("peak", before + F.col("peak")).groupBy(*day).agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"), F.greatest(F.max("peak"), F.lit(0)).cast("long").alias("bikes_needed")
    )


def monthly_series(demand: DataFrame) -> DataFrame:
    """One row per series with its months up to the last month of any series, and the rides of each.

    ``demand`` has one row per series and month with rides. A month without
    rides counts 0, or is NULL if no series has rides then. Arrays are as long
    as the calendar, whatever the number of rides.
    """
    calendar = demand.agg(F.collect_set("month_start").alias("known"), F.max("month_start").alias("last"))
    counted = demand.groupBy(*SERIES).agg(
        F.min("month_start").alias("first"), F.map_from_entries(F.collect_list(F.struct("month_start", "rides"))).alias("counts")
    )
    months = F.sequence("first", "last", F.expr("interval 1 month"))
    rides = F.transform("periods", lambda m: F.when(F.array_contains("known", m), F.coalesce(F.try_element_at("counts", m), F.lit(0))))
    return counted.crossJoin(F.broadcast(calendar)).withColumn("periods", months).select(*SERIES, "periods", rides.alias("rides"))


def repeated_year(series: DataFrame, steps: int) -> DataFrame:
    """Each future month's latest known count of the same calendar month, else the series' mean."""
    ahead = series.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(steps))))
    ahead = ahead.withColumn("period", cal.period_add(F.element_at("periods", -1), F.col("step"), "month"))
    known = F.filter(F.arrays_zip("periods", "rides"), lambda p: p["rides"].isNotNull())
    same = F.filter("known", lambda p: F.month(p["periods"]) == F.month("period"))
    mean = F.aggregate("known", F.lit(0.0), lambda total, p: total + p["rides"]) / F.size("known")
    return ahead.withColumn("known", known).select(
        *SERIES, "step", "period", F.coalesce(F.try_element_at(same, F.lit(-1))["rides"].cast("double"), mean).alias("usual")
    )


def demand_forecast(demand: DataFrame, steps: int = 12) -> DataFrame:
    """Rides of the next ``steps`` months of every station and type, one seasonal ARIMA per series.

    ``demand`` is the monthly station mart. ``model`` says which way a value
    came about: ``sarima``, or ``last_year`` for series that are too short or
    cannot be fitted.
    """
    series = monthly_series(demand)
    logs = F.transform("rides", lambda y: F.coalesce(F.log1p(y.cast("double")), F.lit(float("nan"))))
    packed = series.where(F.size("periods") > SHORT).select(*SERIES, "periods", logs.alias("z"))
    order = sarima.Order(*sarima.DEFAULT_ORDER, *sarima.DEFAULT_SEASONAL, SEASON)
    fits = sarima.fit_packed(packed, SERIES, [order]).where("status = 'ok'")
    fitted = sarima.forecast_packed(fits.join(packed, list(SERIES)), SERIES, steps, "month").select(*SERIES, "step", "rides_hat")
    usable = F.col("rides_hat").isNotNull() & (F.col("rides_hat") < float("inf"))
    return repeated_year(series, steps).join(fitted, [*SERIES, "step"], "left").select(
        *SERIES,
        F.col("step").cast("int"),
        "period",
        F.when(usable, F.col("rides_hat")).otherwise(F.col("usual")).alias("rides_hat"),
        F.when(usable, "sarima").otherwise("last_year").alias("model"),
    )


# ------------------------------------------- rides recorded without a station ---

EARTH_RADIUS_KM = 6371.0
#: Stations this much farther than the nearest count as equally near.
EQUALLY_NEAR_KM = 0.001
#: Stations and positions that one task compares, and positions at a time.
STATIONS_PER_BLOCK, POSITIONS_PER_BLOCK, POSITIONS_AT_ONCE = 20_000, 50_000, 200


def ride_sides(rides: DataFrame, *keep: str) -> DataFrame:
    """Two rows for each ride, its start and its end: the kept columns, side, station_id, lat and lon; an impossible position is null."""
    one = lambda side: F.struct(F.lit(side).alias("side"), F.col(f"{side}_station_id").alias("station_id"), F.col(f"{side}_lat").alias("lat"), F.col(f"{side}_lng").alias("lon"))
    sides = rides.select(*keep, F.explode(F.array(one("start"), one("end"))).alias("_s")).select(*keep, "_s.*")
    valid = is_finite("lat") & is_finite("lon") & F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    return sides.withColumns({c: F.when(valid, F.col(c).cast("double")) for c in ("lat", "lon")})


def station_positions(sides: DataFrame) -> DataFrame:
    """Each station's median latitude and longitude. Equal values are counted first, so a busy station costs no more than its distinct ones."""
    known = sides.where(F.col("station_id").isNotNull() & F.col("lat").isNotNull())
    middle = lambda c: known.groupBy("station_id", c).agg(F.count(F.lit(1)).alias("n")).groupBy("station_id").agg(F.percentile(c, F.lit(0.5), F.col("n")).alias(c))
    return middle("lat").join(middle("lon"), "station_id")


def distances_km(lat: np.ndarray, lon: np.ndarray, to_lat: np.ndarray, to_lon: np.ndarray) -> np.ndarray:
    """Great-circle distances, (position, station), of coordinates in degrees."""
    a, b = np.radians(lat)[:, None], np.radians(to_lat)
    half = np.sin((b - a) / 2) ** 2 + np.cos(a) * np.cos(b) * np.sin(np.radians(to_lon - lon[:, None]) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(half, 1)))


def nearest_stations(positions: DataFrame, stations: DataFrame) -> DataFrame:
    """For each distinct position (lat, lon) the nearest station and its distance; of equally near ones the smallest id.

    Blocks of positions meet blocks of stations, so neither side has to fit in
    a task. A block's candidates include every station that can still win.
    """
    ship_code_by_value()
    blocks = [-(-df.count() // size) or 1 for df, size in ((positions, POSITIONS_PER_BLOCK), (stations, STATIONS_PER_BLOCK))]
    dealt = lambda n, *by: F.pmod(F.xxhash64(*by), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = positions.select("lat", "lon", dealt(blocks[0], "lat", "lon").alias("p"), every(blocks[1]).alias("s"))
    right = stations.select("station_id", "lat", "lon", dealt(blocks[1], "station_id").alias("s"), every(blocks[0]).alias("p"))

    def compare(places: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        found = [places.iloc[:0][["lat", "lon"]].assign(station_id="", distance_km=0.0)]
        for start in range(0, len(places) if len(known) else 0, POSITIONS_AT_ONCE):
            some = places.iloc[start : start + POSITIONS_AT_ONCE]
            km = distances_km(some["lat"].to_numpy(), some["lon"].to_numpy(), known["lat"].to_numpy(), known["lon"].to_numpy())
            place, station = np.nonzero(km <= km.min(axis=1, keepdims=True) + EQUALLY_NEAR_KM)
            found.append(some[["lat", "lon"]].iloc[place].assign(station_id=known["station_id"].to_numpy()[station], distance_km=km[place, station]))
        return pd.concat(found)

    near = left.groupBy("p", "s").cogroup(right.groupBy("p", "s")).applyInPandas(compare, "lat double, lon double, station_id string, distance_km double")
    least = F.min("distance_km").over(Window.partitionBy("lat", "lon"))
    equal = near.withColumn("_least", least).where(F.col("distance_km") <= F.col("_least") + EQUALLY_NEAR_KM)
    return equal.groupBy("lat", "lon").agg(F.min(F.struct("station_id", "distance_km")).alias("_n")).select("lat", "lon", "_n.*")
