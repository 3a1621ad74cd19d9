"""File ingest and JSON parsing on small rows made up for the tests."""

import datetime as dt

import pytest

from pedalcast.operators.ingest import repeated_rides
from pedalcast.sources.csv_files import load_tsv, read_trip_csvs, write_tsv
from pedalcast.sources.payloads import CORRUPT, is_json_object, parse_strict, parse_weather
from pedalcast.streaming import incremental as S
from pyspark.sql import functions as F

AT = dt.datetime(2024, 7, 1, 8)


def paths(folder):
    return S.IngestPaths(*(f"{folder}/{x}" for x in ("landing", "checkpoint", "fact", "counts")))


def rides(spark, folder):
    return sum(r.rides for r in S.daily_counts(spark, paths(folder)).collect())


def test_stream_keeps_a_batch_that_lands_in_two_files(spark, tmp_path):
    schema, p, seen = "ride_id string, rideable_type string, started_at timestamp_ntz, source_file string", paths(tmp_path), []
    refresh = lambda fact: seen.append(fact.count())
    for part in range(2):
        rows = [(f"{part}-{i}", "classic_bike", AT, "202407-tripdata.csv") for i in range(10)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(p.landing)
    S.run_once(spark, schema, p, files_per_trigger=1, refresh=refresh)
    assert rides(spark, tmp_path) == 20 and seen == [20]
    S.run_once(spark, schema, p, refresh=refresh)  # nothing new
    spark.createDataFrame([("x", "electric_bike", AT, "202407-tripdata.csv")], schema).coalesce(1).write.mode("append").parquet(p.landing)
    S.run_once(spark, schema, p, refresh=refresh)
    assert rides(spark, tmp_path) == 21 and seen == [20, 21]


def test_stream_reads_csv_files_by_their_headers(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/202407-tripdata.csv").write_text('ride_id,rideable_type,started_at\na,classic_bike,2024-07-01 08:00:00\n')
    (tmp_path / "landing/202408-tripdata.csv").write_text('started_at,ride_id,rideable_type\n2024-08-01 08:00:00,b,electric_bike\n2024-08-01 09:00:00,c,electric_bike\n')
    S.run_once(spark, None, paths(tmp_path), files_per_trigger=1, fmt="csv")
    assert rides(spark, tmp_path) == 3
    assert {(r.batch, r.ride_id) for r in S.read_fact(spark, paths(tmp_path)).collect()} == {("202407", "a"), ("202408", "b"), ("202408", "c")}


def test_csv_quotes_and_export_order(spark, tmp_path):
    path = tmp_path / "202407-tripdata.csv"
    path.write_text('"ride_id","start_station_name"\na,"The ""Old"" Dock, East"\n')
    assert [r.start_station_name for r in read_trip_csvs(spark, [str(path)]).collect()] == ['The "Old" Dock, East']
    table = spark.range(500).select(((F.col("id") * 7) % 500).alias("n")).repartition(8)
    write_tsv(table, f"{tmp_path}/out.tsv", ["n"])
    (part,) = (tmp_path / "out.tsv").glob("part-*")
    assert part.read_text().split() == ["n", *map(str, range(500))]
    assert load_tsv(spark, f"{tmp_path}/out.tsv", table.schema).count() == 500


def test_json_texts_hold_exactly_one_object(spark):
    bodies = {'{"decision": "allow"}\n': True, ' {"decision": "stop"} ': True, '{"decision":"allow"} {}': False, '{"a":1},{"b":2}': False, "[]": False, "{'decision': 'allow'}": False, "": False, "allow": False}
    df = spark.createDataFrame([(b,) for b in bodies], "body string").withColumn("j", parse_strict(F.col("body"), f"decision string, {CORRUPT} string"))
    assert {r.body: bool(r.ok) for r in df.select("body", is_json_object(F.col("j"), F.col("body")).alias("ok")).collect()} == bodies


def test_weather_codes_written_as_decimals(spark):
    arrays = ", ".join(f'"{c}": [1.0]' for c in ("temperature_2m_mean", "precipitation_sum", "rain_sum", "snowfall_sum"))
    body = '{"daily": {"time": ["2024-07-01"], "weather_code": [3.0], %s}}\n' % arrays
    assert parse_weather(spark.createDataFrame([(body,)], "body string")).first().problem is None


def test_repeated_rides(spark):
    fact = spark.createDataFrame([("1", "a"), ("1", "a"), ("1", "b"), ("2", "a"), ("2", "c")], "batch string, ride_id string")
    assert sorted(map(tuple, repeated_rides(fact).collect())) == [("1", 3, 2, 1, 0), ("2", 2, 2, 0, 1)]


def test_zip_archives_load_once_and_damaged_ones_change_nothing(spark, tmp_path):
    """Made-up archives: another file first, columns out of order, a quoted line break."""
    import zipfile

    from pyspark.errors import PySparkException

    from pedalcast.plans.ingest import load_archives

    landing, fact = tmp_path / "landing", str(tmp_path / "fact")
    landing.mkdir()
    table = 'started_at,start_station_name,rideable_type,ride_id\n2024-07-01 08:00:00.123456,"A ""B""\nC", classic_bike,R1\n2024-07-01 09:00:00,,,R2\n'
    with zipfile.ZipFile(landing / "202407-tripdata.zip", "w") as archive:
        archive.writestr("notes.txt", "no ride")
        archive.writestr("rides.CSV", table)
        archive.writestr("second.csv", "no ride")
    with zipfile.ZipFile(landing / "202408-tripdata.zip", "w") as archive:
        archive.writestr("notes.txt", "no ride")
    for _ in range(2):
        rides = sorted(load_archives(spark, str(landing), fact).collect(), key=lambda r: r.ride_id)
        assert [(r.batch, r.ride_id, r.rideable_type) for r in rides] == [("202407", "R1", " classic_bike"), ("202407", "R2", None)]
        assert rides[0].started_at.microsecond == 123456
    (landing / "202409-tripdata.zip").write_bytes(b"damaged")
    with pytest.raises(PySparkException):
        load_archives(spark, str(landing), fact)
    assert spark.read.parquet(fact).count() == 2


def test_archives_opened_in_place_give_the_same_rows(spark, tmp_path):
    """Made-up archives, one damaged, in a folder whose name has a blank and a percent sign."""
    import zipfile

    from pedalcast.sources import archives

    folder = tmp_path / "100% new"
    folder.mkdir()
    for month in range(1, 5):
        with zipfile.ZipFile(folder / f"20240{month}-tripdata.zip", "w") as archive:
            archive.writestr("rides.csv", "ride_id,rideable_type,started_at\n" + "".join(f"{month}-{i},classic_bike,2024-0{month}-01 08:00:00\n" for i in range(month * 10)))
    whole, in_place = ([sorted(map(tuple, archives.read_archived_rides(spark, str(folder), size).collect())) for size in (archives.STREAMED_FROM, 0)])
    assert len(whole) == 100 and whole == in_place
    (folder / "202405-tripdata.zip").write_bytes(b"damaged")
    (folder / "202406-tripdata.zip").write_bytes(b"")
    whole, in_place = ([sorted(map(str, archives.read_archive_entries(spark, str(folder), size).collect())) for size in (archives.STREAMED_FROM, 0)])
    assert len(whole) == 5 and whole == in_place and sum("archive_readable=False" in x for x in whole) == 1  # the file without bytes is skipped


def test_tasks_hold_no_archive_of_a_shared_mount(spark, tmp_path):
    """The archive is made up."""
    import zipfile

    from pedalcast.sources import archives

    with zipfile.ZipFile(tmp_path / "202401-tripdata.zip", "w") as archive:
        archive.writestr("rides.csv", "ride_id,rideable_type,started_at\na,classic_bike,2024-01-01 08:00:00\n")
    for folder in (str(tmp_path), f"file://{tmp_path}"):
        assert [r.content for r in archives.landed_archives(spark, folder).collect()] == [None]
        assert [r.ride_id for r in archives.read_archived_rides(spark, folder).collect()] == ["a"]
