"""Batch bookkeeping of the trip fact: batches, fact writes, snapshots, ledger.

The fact is stored partitioned by batch. Writing a batch replaces only that
batch's partition (dynamic partition overwrite), so loading a batch again
after a failed run does not duplicate its rows. The ledger of processed
archives is appended last, after every other write of a run succeeded.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pedalcast.operators.marts import mart_monthly
from pedalcast.operators.staging import batch_name, is_trip_file, modelled_types, type_code

FACT_COLUMNS = ("batch", "ride_id", "rideable_type", "started_at")
# Stored schema of the fact; naming it keeps batch text (partition discovery
# would read a batch such as '202009' back as a number).
FACT_SCHEMA = "ride_id string, rideable_type string, started_at timestamp_ntz, batch string"

LEDGER_SCHEMA = "archive_name string, batch string, rows_loaded long, committed_at timestamp_ntz"


def trip_batches(file_names: DataFrame, col: str = "source_file") -> DataFrame:
    """Distinct landed file names that are trip batches, with their batch name."""
    names = file_names.select(col).distinct()
    return names.where(is_trip_file(col)).select(col, batch_name(col).alias("batch"))


def fact_projection(landed: DataFrame, *keep: str) -> DataFrame:
    """Fact rows of landed trip files: batch, the three kept columns, unchanged, and any others named."""
    return landed.where(is_trip_file()).select(
        batch_name().alias("batch"),
        F.col("ride_id").cast("string"),
        F.col("rideable_type").cast("string"),
        F.col("started_at").cast("timestamp_ntz"),
        *keep,
    )


def repeated_rides(fact: DataFrame) -> DataFrame:
    """Per batch its rows and distinct rides, how many rows repeat a ride, and how many rides an earlier batch already holds."""
    rides = fact.groupBy("batch", "ride_id").agg(F.count(F.lit(1)).alias("rows"))
    resent = F.min("batch").over(W.partitionBy("ride_id")) < F.col("batch")
    counted = rides.withColumn("resent", resent).groupBy("batch").agg(
        F.sum("rows").alias("n_rows"), F.count(F.lit(1)).alias("n_rides"), F.count_if("resent").alias("resent_rides")
    )
    return counted.select("batch", "n_rows", "n_rides", (F.col("n_rows") - F.col("n_rides")).alias("repeated_rows"), "resent_rides")


def write_fact(fact: DataFrame, path: str) -> None:
    """Append batches to the fact, replacing any earlier load of the same batches.

    Rows are dealt out by batch before the write, so a small batch becomes one
    file; a large one is split over as many tasks as its size needs.
    """
    (
        fact.select(*FACT_COLUMNS)
        .hint("rebalance", "batch")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_COLUMNS)


def latest_month_batches(fact: DataFrame) -> DataFrame:
    """Batches whose month (first six characters of the name) is the largest."""
    batches = fact.select("batch").distinct().withColumn("_m", F.substring("batch", 1, 6))
    top = batches.agg(F.max("_m").alias("_m"))
    return batches.join(F.broadcast(top), "_m", "left_semi").select("batch")


def write_snapshot_if_absent(spark: SparkSession, rows: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Create the snapshot table at ``path`` unless it exists; return its content.

    ``overwrite`` replaces an existing snapshot instead.
    """
    rows.write.mode("overwrite" if overwrite else "ignore").parquet(path)
    return spark.read.parquet(path)


def snapshot_rows(fact: DataFrame, batches: DataFrame | Sequence[str] | None = None) -> DataFrame:
    """Fact rows of the run's batches (default: those of the latest month)."""
    if batches is None:
        chosen = latest_month_batches(fact)
    elif isinstance(batches, DataFrame):
        chosen = batches.select("batch")
    else:
        return fact.where(F.col("batch").isin(list(batches))).select("ride_id", "rideable_type", "started_at")
    # The run's batches are a handful of names: a bounded broadcast.
    return fact.join(F.broadcast(chosen), "batch", "left_semi").select("ride_id", "rideable_type", "started_at")


def ledger_rows(fact_with_files: DataFrame, ledger: DataFrame, run_time: dt.datetime | None = None) -> DataFrame:
    """Ledger rows for batches not yet committed: archive, batch, rows loaded, time.

    ``fact_with_files`` holds fact rows with their ``source_file``; repeats
    count. The per-batch count is a partial aggregation, so one huge batch is
    counted by all tasks in parallel.
    """
    committed = ledger.select("batch").distinct()
    per_batch = fact_with_files.groupBy("batch").agg(
        F.min("source_file").alias("source_file"), F.count(F.lit(1)).cast("long").alias("rows_loaded")
    )
    when = F.lit(run_time).cast("timestamp_ntz") if run_time else F.localtimestamp()
    return per_batch.join(committed, "batch", "left_anti").select(
        F.replace(F.col("source_file"), F.lit(".csv"), F.lit(".zip")).alias("archive_name"),
        "batch",
        "rows_loaded",
        when.alias("committed_at"),
    )


def append_ledger(rows: DataFrame, path: str) -> None:
    rows.write.mode("append").parquet(path)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def monthly_before_after(groups: DataFrame, batch: str) -> tuple[DataFrame, DataFrame]:
    """Monthly marts without the batch's rides and with all rides.

    ``groups`` counts the rides of the modelled types by batch, type and day (in
    ``started_at``). "Before" is "after" less the batch's share of each day.
    """
    counts = groups.groupBy(F.col("started_at").alias("day"), type_code().alias("rideable_type")).agg(
        F.sum("rides").alias("rides_all"),
        F.sum(F.when(F.col("batch") == F.lit(batch), F.col("rides")).otherwise(0)).alias("rides_batch"),
    )
    after = counts.select("day", "rideable_type", F.col("rides_all").alias("rides"))
    before = counts.select("day", "rideable_type", (F.col("rides_all") - F.col("rides_batch")).alias("rides")).where(
        F.col("rides") > 0
    )
    return mart_monthly(before), mart_monthly(after)


def restated_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Monthly mart rows that differ between two builds, or exist in only one."""
    keys = ["year_month", "rideable_type"]
    b = before.select(*keys, *[F.col(c).alias(f"{c}_b") for c in ("rides", "rides_lastmonth", "rides_2months_ago")])
    a = after.select(*keys, *[F.col(c).alias(f"{c}_a") for c in ("rides", "rides_lastmonth", "rides_2months_ago")])
    j = b.join(a, keys, "full_outer")
    changed = None
    for c in ("rides", "rides_lastmonth", "rides_2months_ago"):
        diff = ~F.col(f"{c}_b").eqNullSafe(F.col(f"{c}_a"))
        changed = diff if changed is None else (changed | diff)
    return j.where(changed).select(
        *keys,
        F.col("rides_b").alias("rides_before"),
        F.col("rides_a").alias("rides_after"),
        F.col("rides_lastmonth_b").alias("lastmonth_before"),
        F.col("rides_lastmonth_a").alias("lastmonth_after"),
    )
