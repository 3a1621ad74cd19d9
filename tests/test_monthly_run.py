"""The monthly run on small clean tables made up for the test: it commits, and running again changes nothing."""

import datetime as dt
import os

from pedalcast.plans import ingest
from pedalcast.sources.csv_files import exists


def tables(spark):
    names = ["202401-tripdata", "202402-tripdata", "202403-tripdata", "202404-tripdata"]
    page = " ".join(f"<Key>{n}.zip</Key>" for n in names)
    days = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(121)]
    rides = []
    for i, day in enumerate(days[:91]):
        for k, kind in enumerate(["classic_bike", "electric_bike"]):
            rides += [(f"{i}-{k}-{n}", kind, dt.datetime(day.year, day.month, day.day, 8 + n), f"{day:%Y%m}-tripdata.csv") for n in range(1 + i % 3)]
    now = dt.datetime(2024, 5, 1)
    return {
        "listings": spark.createDataFrame([("l", now, page)], "listing_id string, fetched_at timestamp_ntz, body string"),
        "ledger": spark.createDataFrame([(names[0] + ".zip", "202401", now)], "archive_name string, batch string, committed_at timestamp_ntz"),
        "entries": spark.createDataFrame([(n + ".zip", True, 0, n + ".csv", 9) for n in names], "archive_name string, archive_readable boolean, entry_index int, entry_name string, entry_bytes long"),
        "landed_rows": spark.createDataFrame(rides, "ride_id string, rideable_type string, started_at timestamp_ntz, source_file string"),
        "weather_loads": spark.createDataFrame([(d, now, 5.0, 1.0, 1.0, 0.0, 3) for d in days], "weather_date date, fetched_at timestamp_ntz, temperature_2m_mean double, precipitation_sum double, rain_sum double, snowfall_sum double, weather_code int"),
        "payloads": spark.createDataFrame([], "payload_id string, kind string, requested_at timestamp_ntz, start_date date, end_date date, body string"),
    }


def test_a_second_run_loads_nothing(spark, tmp_path):
    given, warehouse = tables(spark), str(tmp_path)
    first = {r.archive_name: (r.batch, r.rows_loaded) for r in ingest.monthly_run(spark, **given, warehouse=warehouse).collect()}
    of_month = lambda m: given["landed_rows"].where(f"month(started_at) = {m}").count()
    # The last archive's file has no rows; its batch is committed all the same.
    assert first == {"202402-tripdata.zip": ("202402", of_month(2)), "202403-tripdata.zip": ("202403", of_month(3)), "202404-tripdata.zip": ("202404", 0)}
    fact = spark.read.parquet(f"{warehouse}/trip_fact")
    assert fact.count() == given["landed_rows"].count() and exists(spark, f"{warehouse}/export/mart_daily.tsv")
    before = sorted(os.listdir(tmp_path / "processed_files"))
    assert ingest.monthly_run(spark, **given, warehouse=warehouse).count() == 0
    assert sorted(os.listdir(tmp_path / "processed_files")) == before


def test_batches_are_committed_once(spark, data_dir, tmp_path):
    path = str(tmp_path / "ledger")
    first = ingest.batch_commit(spark, data_dir, dt.datetime(2024, 1, 1), path)
    loaded = first.count()
    assert loaded > 0 and ingest.batch_commit(spark, data_dir, dt.datetime(2024, 1, 2), path).count() == 0
    assert spark.read.parquet(path).count() == loaded
