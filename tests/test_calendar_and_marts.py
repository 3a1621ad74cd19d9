"""Calendar rules, ride-weighted labels, rounding and lags on rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from pedalcast.functions import calendar as cal
from pedalcast.functions.numeric import round_half_even_long, round_measure, truncate_to_long
from pedalcast.operators import marts as M
from pedalcast.operators import staging as S

TRIP_SCHEMA = "ride_id string, rideable_type string, started_at timestamp_ntz, source_file string, start_station_id string"


def trips(spark, rows):
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def test_iso_week_edges(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 3),), (dt.date(2024, 12, 30),)], "d date")
    got = df.select(
        cal.calendar_year("d").alias("y"), cal.iso_week("d").alias("w"), cal.iso_weekday("d").alias("dow"),
        cal.week_start("d").alias("mon"), cal.season("d").alias("s"),
    ).collect()
    assert tuple(got[0]) == (2021, 53, 7, dt.date(2020, 12, 28), 0)
    assert tuple(got[1]) == (2024, 1, 1, dt.date(2024, 12, 30), 3)


def test_weighted_mode_ties_and_weights(spark):
    f = "202501-tripdata.csv"
    tie = [("a", "classic_bike", dt.datetime(2024, 12, 31, 9), f, "s"), ("b", "classic_bike", dt.datetime(2025, 1, 1, 9), f, "s")]
    weighted = [("c", "electric_bike", dt.datetime(2024, 12, 31, h), f, "s") for h in (8, 9, 10)]
    weighted += [("d", "electric_bike", dt.datetime(2025, 1, 1, 9), f, "s"), ("e", "electric_bike", dt.datetime(2025, 1, 2, 9), f, "s")]
    counts = M.daily_counts(S.fact_rows(trips(spark, tie + weighted)))
    rows = {r.rideable_type: r for r in M.weekly_counts_with_labels(counts).collect()}
    assert (rows[1].year, rows[1].season) == (2024, 0)
    assert (rows[2].year, rows[2].season) == (2024, 3)
    assert rows[2].rides == 5 and rows[2].week == 1


def test_unknown_types_and_files_are_not_staged(spark):
    f = "202401-tripdata.csv"
    rows = [
        ("a", "classic_bike", dt.datetime(2024, 1, 5), f, None),
        ("b", "Classic_Bike", dt.datetime(2024, 1, 5), f, None),
        ("c", " electric_bike", dt.datetime(2024, 1, 5), f, None),
        ("d", None, dt.datetime(2024, 1, 5), f, None),
        ("e", "electric_bike", dt.datetime(2024, 1, 5), "2020Q3-trips-archive.csv", None),
        ("a", "classic_bike", dt.datetime(2024, 1, 5), f, None),
    ]
    staged = S.stage_trips(S.fact_rows(trips(spark, rows)))
    assert sorted(r.ride_id for r in staged.collect()) == ["a", "a"]


def test_missing_month_lags_step_over_gap(spark):
    f = "202210-tripdata.csv"
    rows = [(str(m), "classic_bike", dt.datetime(2022, m, 3), f, None) for m in (6, 7, 8, 10) for _ in range(m)]
    mart = M.mart_monthly(M.daily_counts(S.fact_rows(trips(spark, rows)))).collect()
    assert [(r.year_month, r.rides, r.rides_lastmonth, r.rides_2months_ago) for r in mart] == [
        ("2022-08", 8, 7, 6),
    ] or sorted((r.year_month, r.rides, r.rides_lastmonth, r.rides_2months_ago) for r in mart) == [
        ("2022-08", 8, 7, 6),
        ("2022-10", 10, 8, 7),
    ]
    assert len(mart) == 2
    series = M.type_series(M.daily_counts(S.fact_rows(trips(spark, rows))), "month").orderBy("period").collect()
    assert [r.y for r in series] == [6, 7, 8, None, 10]


def test_daily_cutoff_keeps_lag_from_before(spark):
    f = "202101-tripdata.csv"
    rows = [("a", "classic_bike", dt.datetime(2020, 12, 31, 8), f, None), ("b", "classic_bike", dt.datetime(2021, 1, 1, 8), f, None)]
    counts = M.daily_counts(S.fact_rows(trips(spark, rows)))
    weather = spark.createDataFrame([], "weather_date date, temperature_2m_mean double, precipitation_sum double, rain_sum double, snowfall_sum double, weather_code int")
    got = M.mart_daily(counts, weather).collect()
    assert [(r.year_day, r.rides_lastday, r.is_snow, r.temp) for r in got] == [(dt.date(2021, 1, 1), 1, 0, None)]


def test_decimal_rounding_and_integer_conversion(spark):
    df = spark.createDataFrame([(0.35, 0.1, 2.5, 2.9), (-0.25, 0.0, 3.5, -2.5)], "a double, b double, x double, y double")
    got = df.select(
        round_measure(F.col("a").cast("decimal(38,12)") + F.col("b").cast("decimal(38,12)")).alias("r"),
        round_half_even_long("x").alias("he"), truncate_to_long("y").alias("tr"),
    ).collect()
    assert (got[0].r, got[0].he, got[0].tr) == (0.5, 2, 2)
    assert (got[1].r, got[1].he, got[1].tr) == (-0.3, 4, -2)
