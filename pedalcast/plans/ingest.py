"""Ingest jobs: listings, archives, the trip fact, snapshots, the ledger, the monthly run.

Jobs that write take their output folder from ``run_folder``: a fresh folder
under the session's shared checkpoint folder (``spark.checkpoint.dir``), so a
lost executor or a rerun never sees a half-written table of another run.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.operators import ingest as I
from pedalcast.operators import weather as W
from pedalcast.operators.quality import require_passed
from pedalcast.operators.staging import batch_name, is_trip_file, modelled_types, stage_trips, stage_weather
from pedalcast.operators.staging import current_weather as newest_weather
from pedalcast.plans.history import saved
from pedalcast.plans.marts import fact
from pedalcast.plans.quality import build_marts, full_report, saved_ride_groups
from pedalcast.session import run_folder
from pedalcast.sources import archives as A
from pedalcast.sources import csv_files as C
from pedalcast.sources import snapshots
from pedalcast.sources import tables as T


def listing_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive names found in each listing page, in body order."""
    return A.listing_names(T.bucket_listings(spark, data_dir))


def new_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives in the newest listing that the ledger has not committed."""
    return A.new_archives(T.bucket_listings(spark, data_dir), T.processed_files(spark, data_dir))


def archive_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive, the CSV member to extract, its target name and a status."""
    return A.choose_members(T.archive_entries(spark, data_dir))


def batch_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed file names that are trip batches, with their batch name."""
    return I.trip_batches(T.trips(spark, data_dir))


def trip_fact_append(spark: SparkSession, data_dir: str, fact_path: str | None = None) -> DataFrame:
    """Write every landed trip batch to the fact partitioned by batch; return the fact."""
    path = fact_path or f"{run_folder(spark, 'fact')}/trip_fact"
    I.write_fact(I.fact_projection(T.trips(spark, data_dir)), path)
    return I.read_fact(spark, path)


def batch_snapshot(spark: SparkSession, data_dir: str, batches=None, snapshot_path: str | None = None, overwrite: bool = False) -> DataFrame:
    """Create the snapshot of the run's batches only if it does not exist yet."""
    path = snapshot_path or f"{run_folder(spark, 'snapshot')}/last_one"
    rows = I.snapshot_rows(fact(spark, data_dir), batches)
    return I.write_snapshot_if_absent(spark, rows, path, overwrite)


def known_ledger(spark: SparkSession, ledger: DataFrame, path: str) -> DataFrame:
    """Committed archives and batches: those of ``ledger`` and those that earlier runs appended at ``path``."""
    known = ledger.select("archive_name", "batch")
    if C.exists(spark, path):
        known = known.unionByName(I.read_ledger(spark, path).select("archive_name", "batch"))
    return known


def batch_commit(spark: SparkSession, data_dir: str, run_time: dt.datetime | None = None, ledger_path: str | None = None, checks: DataFrame | None = None) -> DataFrame:
    """Append the loaded batches that are not committed yet to the ledger; return the rows appended.

    Call it last, with the run's report of table ``checks``: a failed one raises and commits nothing.
    """
    if checks is not None:
        require_passed(checks)
    path = ledger_path or f"{run_folder(spark, 'ledger')}/processed_files"
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    known = known_ledger(spark, T.processed_files(spark, data_dir), path)
    I.append_ledger(I.ledger_rows(fact(spark, data_dir), known, run_time), path)
    return I.read_ledger(spark, path).where(F.col("committed_at") == F.lit(run_time).cast("timestamp_ntz"))


def late_row_restatement(spark: SparkSession, data_dir: str, batch: str | None = None) -> DataFrame:
    """Monthly mart rows that a batch changes, including earlier months through late rows.

    ``pedalcast.streaming.live_marts`` keeps marts current by rebuilding only such rows.
    """
    staged = modelled_types(fact(spark, data_dir)).groupBy("batch", "rideable_type", F.to_date("started_at").alias("started_at"))
    f = saved(staged.agg(F.count(F.lit(1)).alias("rides")), "batch-days")
    if batch is None:
        top = f.agg(F.max("batch").alias("b")).first()
        batch = top["b"] if top else None
        if batch is None:
            return spark.createDataFrame([], "year_month string, rideable_type int, rides_before bigint, rides_after bigint, lastmonth_before bigint, lastmonth_after bigint")
    before, after = I.monthly_before_after(f, batch)
    return I.restated_rows(before, after)


MART_EXPORT_ORDER = {
    "daily": ("mart_daily", "year_day", "rides_lastday"),
    "weekly": ("mart_weekly", "year_week", "rides_lastweek"),
    "monthly": ("mart_monthly", "year_month", "rides_lastmonth"),
}


def export_marts(marts: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Write each mart as one ordered tab-separated file with a header."""
    paths = {}
    for short, (name, period, _) in MART_EXPORT_ORDER.items():
        path = f"{folder}/{name}.tsv"
        C.write_tsv(marts[name], path, [period, "rideable_type"])
        paths[short] = path
    return paths


def read_exports(spark: SparkSession, paths: dict[str, str], marts: dict[str, DataFrame]) -> DataFrame:
    """The exported marts read back as (mart, period, rideable_type, rides, lag1)."""
    parts = []
    for short, (name, period, lag) in MART_EXPORT_ORDER.items():
        back = C.load_tsv(spark, paths[short], marts[name].schema)
        parts.append(
            back.select(
                F.lit(short).alias("mart"),
                F.col(period).cast("string").alias("period"),
                "rideable_type",
                "rides",
                F.col(lag).alias("lag1"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def mart_export_tsv(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Export the three marts as ordered tab-separated files; return what was written."""
    out = folder or run_folder(spark, "export")
    w = newest_weather(T.weather_days(spark, data_dir))
    marts = build_marts(saved_ride_groups(fact(spark, data_dir)), w)
    paths = export_marts(marts, out)
    return read_exports(spark, paths, marts)


def mart_refresh(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Rebuild the three mart tables from fact and weather, check them, summarise them."""
    out = folder or run_folder(spark, "marts")
    f, w = fact(spark, data_dir), newest_weather(T.weather_days(spark, data_dir))
    stage_trips(f).createOrReplaceTempView("stg_trips")
    stage_weather(w).createOrReplaceTempView("stg_weather_daily")
    groups = saved_ride_groups(f)
    built = build_marts(groups, w)
    for name, df in built.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    tables = {name: spark.read.parquet(f"{out}/{name}") for name in built}
    full_report(groups, w, tables).write.mode("overwrite").parquet(f"{out}/checks")
    return mart_summary(tables)


def mart_summary(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for short, (name, period, _) in MART_EXPORT_ORDER.items():
        p = F.col(period).cast("string")
        parts.append(
            tables[name].agg(
                F.count(F.lit(1)).cast("long").alias("rows"),
                F.sum("rides").cast("long").alias("rides"),
                F.min(p).alias("first_period"),
                F.max(p).alias("last_period"),
            ).select(F.lit(short).alias("mart"), "rows", "rides", "first_period", "last_period")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


class CorruptArchive(RuntimeError):
    """A new archive cannot be read; the run stops before writing anything."""


def monthly_run(
    spark: SparkSession,
    listings: DataFrame,
    ledger: DataFrame,
    entries: DataFrame,
    landed_rows: DataFrame,
    weather_loads: DataFrame,
    payloads: DataFrame,
    warehouse: str,
    run_time: dt.datetime | None = None,
    strict_checks: bool = False,
) -> DataFrame:
    """One monthly run over landed inputs; returns (archive_name, batch, rows_loaded).

    Steps: new archives -> member choice (a corrupt archive stops the run
    before any write) -> append the new batches to the fact (replacing a
    batch loaded before) -> refresh weather over the fact's date range ->
    rebuild the marts -> table checks -> export -> ledger append. A failed
    check skips export and the ledger commit (or raises with
    ``strict_checks``); the fact append stays, and the next run reloads the
    same batches in place. Archives that an earlier run committed to the
    warehouse's ledger are not loaded again; a warehouse without a fact first
    gets the batches that ``ledger`` names.
    """
    ledger_path = f"{warehouse}/processed_files"
    ledger = known_ledger(spark, ledger, ledger_path)
    new = A.new_archives(listings, ledger)
    members = A.choose_members(entries.join(new, "archive_name", "left_semi")).cache()
    corrupt = members.where(F.col("status") == "corrupt").select("archive_name").limit(20).collect()
    if corrupt:
        raise CorruptArchive(f"unreadable archives: {[r.archive_name for r in corrupt]}")
    loadable = members.where(F.col("status") == "extracted").select("archive_name", "csv_name")
    if loadable.isEmpty():
        return spark.createDataFrame([], "archive_name string, batch string, rows_loaded bigint")

    # The run's archives are a handful of names: a bounded broadcast.
    rows = landed_rows.join(F.broadcast(loadable.withColumnRenamed("csv_name", "source_file")), "source_file")
    fact_path = f"{warehouse}/trip_fact"
    if not C.exists(spark, fact_path):
        committed = ledger.select(F.replace("archive_name", F.lit(".zip"), F.lit(".csv")).alias("source_file")).distinct()
        I.write_fact(I.fact_projection(landed_rows.join(committed, "source_file", "left_semi")), fact_path)
    new_fact = I.fact_projection(rows)
    I.write_fact(new_fact, fact_path)
    fact_all = I.read_fact(spark, fact_path)

    bounds = fact_all.agg(F.min(F.to_date("started_at")).alias("lo"), F.max(F.to_date("started_at")).alias("hi")).first()
    weather = newest_weather(weather_loads)
    if bounds and bounds["lo"] is not None:
        weather = W.refresh_from_payloads(weather, payloads, bounds["lo"], bounds["hi"])
    folder = f"{warehouse}/data/{uuid.uuid4().hex}"
    weather.write.parquet(f"{folder}/weather_daily")
    weather = spark.read.parquet(f"{folder}/weather_daily")

    groups = saved_ride_groups(fact_all)
    built = build_marts(groups, weather)
    for name, df in built.items():
        df.write.parquet(f"{folder}/{name}")
    tables = {name: spark.read.parquet(f"{folder}/{name}") for name in built}
    snapshots.publish(spark, warehouse, {name: {"all": f"{folder}/{name}"} for name in ("weather_daily", *built)})
    report = full_report(groups, weather, tables)
    report.write.mode("overwrite").parquet(f"{warehouse}/checks")
    passed = spark.read.parquet(f"{warehouse}/checks").where("table_name = 'all'").first()["passed"]

    per_archive = rows.groupBy("archive_name").agg(F.count(F.lit(1)).alias("_n"))
    named = loadable.select("archive_name", F.when(is_trip_file("csv_name"), batch_name("csv_name")).alias("batch"))
    result = named.join(per_archive, "archive_name", "left").select(
        "archive_name", "batch", F.when(F.col("batch").isNull(), 0).otherwise(F.coalesce("_n", F.lit(0))).cast("long").alias("rows_loaded")
    )
    if not passed:
        if strict_checks:
            require_passed(spark.read.parquet(f"{warehouse}/checks"))
        return result

    export_marts(tables, f"{warehouse}/export")
    commit = result.where(F.col("batch").isNotNull()).select(
        "archive_name",
        "batch",
        "rows_loaded",
        (F.lit(run_time).cast("timestamp_ntz") if run_time else F.localtimestamp()).alias("committed_at"),
    )
    I.append_ledger(commit, ledger_path)
    return result


def monthly_ingest(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The monthly run over the landed tables, writing into a fresh warehouse folder."""
    wh = warehouse or run_folder(spark, "monthly")
    result = monthly_run(
        spark,
        T.bucket_listings(spark, data_dir),
        T.processed_files(spark, data_dir),
        T.archive_entries(spark, data_dir),
        T.trips(spark, data_dir),
        T.weather_days(spark, data_dir),
        T.weather_payloads(spark, data_dir),
        wh,
    )
    result.write.mode("overwrite").parquet(f"{wh}/run_result")
    return spark.read.parquet(f"{wh}/run_result")


def repeated_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows of each loaded batch repeat rides that the fact already counts."""
    return I.repeated_rides(I.fact_projection(T.trips(spark, data_dir)))


def load_archives(spark: SparkSession, folder: str, fact_path: str) -> DataFrame:
    """Load the rides of all ZIP archives in a folder into the fact and return the fact.

    The archives are read in full before the fact is touched, so a damaged one
    changes nothing. Loading an archive again replaces its rides.
    """
    staged = f"{run_folder(spark, 'archives')}/rides"
    I.fact_projection(A.read_archived_rides(spark, folder)).write.parquet(staged)
    I.write_fact(spark.read.schema(I.FACT_SCHEMA).parquet(staged), fact_path)
    return spark.read.schema(I.FACT_SCHEMA).parquet(fact_path).select(*I.FACT_COLUMNS)
