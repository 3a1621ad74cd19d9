"""Station jobs on small rows made up for the tests."""

import datetime as dt
import math

from pyspark.sql import functions as F

from pedalcast.operators import stations as S


def test_bikes_needed_over_a_day(spark):
    at = lambda h, m=0: dt.datetime(2024, 7, 1, h, m)
    rides = [
        ("a", "b", at(8), at(8, 30)),
        ("a", "b", at(8, 10), at(8, 30)),
        ("b", "a", at(8, 30), at(9)),  # two bikes arrive at b at this instant
        ("a", "a", at(9), at(23)),  # one arrives at a at this instant
        ("a", None, at(9, 5), at(10)),
        (None, "c", at(9, 5), None),
    ]
    fact = spark.createDataFrame(
        [(*r, "classic_bike") for r in rides],
        "start_station_id string, end_station_id string, started_at timestamp_ntz, ended_at timestamp_ntz, rideable_type string",
    )
    found = {r.station_id: (r.departures, r.arrivals, r.bikes_needed) for r in S.daily_balance(fact).collect()}
    assert found == {"a": (4, 2, 3), "b": (1, 2, 0)}


def test_every_station_gets_a_forecast(spark):
    months = [dt.date(2019 + i // 12, i % 12 + 1, 1) for i in range(60)]
    season = lambda i: round(200 + 150 * math.sin(i * math.pi / 6))
    rows = [("long", 1, m, season(i)) for i, m in enumerate(months) if i != 30]
    rows += [("short", 2, months[-14], 7), ("short", 2, months[-2], 9), ("new", 1, months[-1], 4)]
    demand = spark.createDataFrame(rows, "start_station_id string, rideable_type int, month_start date, rides long")
    found = {}
    for r in S.demand_forecast(demand, 12).collect():
        found.setdefault(r.start_station_id, {})[r.step] = r
    assert {k: len(v) for k, v in found.items()} == {"long": 12, "short": 12, "new": 12}
    assert {r.model for r in found["long"].values()} == {"sarima"} and found["long"][1].period == dt.date(2024, 1, 1)
    assert sum(abs(r.rides_hat - season(59 + s)) for s, r in found["long"].items()) < 0.15 * 12 * 200
    assert [found["short"][s].rides_hat for s in (10, 11, 12)] == [0, 9, 0]
    assert found["new"][12].rides_hat == found["new"][3].rides_hat == 4


def test_forecasts_scan_the_trips_once(spark, tmp_path):
    """The rides are made up. What is left to run reads the saved monthly demand alone."""
    from pedalcast.plans import stations
    from pedalcast.sources.csv_files import TRIP_COLUMN_TYPES

    rows = [(f"r{m}", "classic_bike", dt.datetime(2024, m, 1, 8), "A") for m in range(1, 5)]
    rides = spark.createDataFrame(rows, "ride_id string, rideable_type string, started_at timestamp_ntz, start_station_id string")
    others = {c: F.lit(None).cast(kind) for c, kind in TRIP_COLUMN_TYPES.items() if c not in rides.columns}
    rides.withColumns(others | {"source_file": F.lit("202404-tripdata.csv")}).write.parquet(f"{tmp_path}/trip_rows.parquet")
    ahead = stations.station_demand_forecast(spark, str(tmp_path), steps=2)
    assert not any("trip_rows" in file for file in ahead.inputFiles())
    assert [(r.period, r.rides_hat) for r in ahead.orderBy("step").collect()] == [(dt.date(2024, 5, 1), 1.0), (dt.date(2024, 6, 1), 1.0)]
