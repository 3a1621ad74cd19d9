"""Rides recorded without a station, against brute force over all stations."""

import math
import statistics

from pedalcast.operators import stations
from pedalcast.plans.stations import nearest_station_fill
from tests.compare import duckdb_over


def km(a, b):
    (la, lo), (lb, lp) = (map(math.radians, p) for p in (a, b))
    return 2 * 6371 * math.asin(math.sqrt(math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2))


def usable(lat, lon):
    return None not in (lat, lon) and math.isfinite(lat) and math.isfinite(lon) and abs(lat) <= 90 and abs(lon) <= 180


def nearest(sides):
    """(station, distance) for each (station, lat, lon) whose station is missing, in order."""
    known = {}
    for station, lat, lon in sides:
        if station is not None and usable(lat, lon):
            known.setdefault(station, []).append((lat, lon))
    known = {s: tuple(map(statistics.median, zip(*at))) for s, at in known.items()}
    found, memory = [], {}
    for station, *at in sides:
        if station is None:
            at = tuple(at)
            if at not in memory and usable(*at) and known:
                away = {s: km(at, to) for s, to in known.items()}
                best = min(s for s, d in away.items() if d <= min(away.values()) + 0.001)
                memory[at] = best, round(away[best], 6)
            found.append(memory.get(at, (None, None)))
    return found


def test_nearest_stations_equal_brute_force(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(stations, "STATIONS_PER_BLOCK", 9)
    monkeypatch.setattr(stations, "POSITIONS_PER_BLOCK", 40)
    table = duckdb_over(data_dir).execute("select * from trip_rows where source_file like '%-tripdata.csv'").fetch_df().astype(object)
    rows = [[None if v != v else v for v in r] for r in table[["ride_id", "start_station_id", "start_lat", "start_lng", "end_station_id", "end_lat", "end_lng"]].to_numpy()]
    sides = [(r[0], side, r[i], r[i + 1], r[i + 2]) for r in rows for side, i in (("start", 1), ("end", 4))]
    expected = list((ride, side, *near) for (ride, side), near in zip([s[:2] for s in sides if s[2] is None], nearest([s[2:] for s in sides]), strict=True))
    rounded = lambda d: None if d is None else round(d, 6)
    found = nearest_station_fill(spark, data_dir, str(tmp_path / "demand")).collect()
    assert sorted(((r.ride_id, r.side, r.station_id, rounded(r.distance_km)) for r in found), key=repr) == sorted(expected, key=repr)
    demand = spark.read.parquet(str(tmp_path / "demand"))
    assert demand.agg({"rides": "sum"}).first()[0] > 0 and demand.where("start_station_id is null").isEmpty()


def test_without_stations_nothing_is_near(spark):
    places = spark.createDataFrame([(1.0, 2.0)], "lat double, lon double")
    none = spark.createDataFrame([], "station_id string, lat double, lon double")
    assert stations.nearest_stations(places, none).count() == stations.nearest_stations(places.limit(0), none).count() == 0
