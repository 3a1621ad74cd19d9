"""Incremental ingest of landed trip files with Structured Streaming.

Each run takes only files the checkpoint has not seen (``availableNow``
trigger): a run with no new files starts no micro-batch and does no work.
Every micro-batch appends its rows to the trip fact and writes the daily
ride counts of its files. Both tables are partitioned by batch and landed
file, and a write replaces only the partitions of its own files: a batch may
arrive in any number of files, and a micro-batch replayed after a failure
counts nothing twice. No watermark is used: a late row, landed in a later
month's file, still adds to its own day.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pedalcast.operators.ingest import FACT_SCHEMA, fact_projection
from pedalcast.operators.staging import modelled_types, type_code
from pedalcast.sources.csv_files import read_trip_csvs

COUNTS_SCHEMA = "day date, rideable_type int, rides bigint, batch string, landed string"
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
STREAM_FACT_SCHEMA = FACT_SCHEMA + ", landed string"


@dataclass(frozen=True)
class IngestPaths:
    """Folders of one incremental ingest: landing input, checkpoint and tables."""

    landing: str
    checkpoint: str
    fact: str
    counts: str


def file_daily_counts(fact: DataFrame) -> DataFrame:
    """Rides per (day, type code) of the modelled types, for each batch and landed file."""
    staged = modelled_types(fact)
    return staged.groupBy(
        F.to_date("started_at").alias("day"), type_code().alias("rideable_type"), "batch", "landed"
    ).agg(F.count(F.lit(1)).cast("long").alias("rides"))


def _replace_files(rows: DataFrame, path: str) -> None:
    """Write rows in place of what the table holds of the same batches and files."""
    (
        rows.hint("rebalance", "batch", "landed")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch", "landed")
        .parquet(path)
    )


def start(spark: SparkSession, schema: str | None, paths: IngestPaths, files_per_trigger: int | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Start one availableNow run over the landing folder.

    CSV files are read by their own headers, so they need no schema and their
    names give the batch; Parquet files hold the name in ``source_file``.
    """
    reader = spark.readStream.format("binaryFile" if fmt == "csv" else fmt).schema(FILE_SCHEMA if fmt == "csv" else schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    landed = reader.load(paths.landing)
    # Of CSV files the stream only carries the paths; the contents are read per micro-batch.
    landed = landed.select("path") if fmt == "csv" else landed.select("*", F.md5(F.col("_metadata.file_path").cast("binary")).alias("landed"))

    def each_batch(batch_df: DataFrame, epoch_id: int) -> None:
        if fmt == "csv":
            names = [r.path for r in batch_df.select("path").collect()]  # as many as files per trigger
            if not names:
                return
            batch_df = read_trip_csvs(batch_df.sparkSession, names, path_column="landed").withColumn("landed", F.md5(F.col("landed").cast("binary")))
        fact = fact_projection(batch_df, "landed")
        _replace_files(fact, paths.fact)
        _replace_files(file_daily_counts(fact), paths.counts)

    return (
        landed.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_once(
    spark: SparkSession,
    schema: str | None,
    paths: IngestPaths,
    files_per_trigger: int | None = None,
    fmt: str = "parquet",
    refresh: Callable[[DataFrame], None] | None = None,
) -> None:
    """Take in all new files, then call ``refresh`` with the whole fact, to rebuild what depends on it. Without new files nothing runs."""
    q = start(spark, schema, paths, files_per_trigger, fmt)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    if refresh and any(p["numInputRows"] for p in q.recentProgress):
        refresh(read_fact(spark, paths))


def file_counts(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Rides per day, type, batch and landed file."""
    return spark.read.schema(COUNTS_SCHEMA).parquet(paths.counts)


def daily_counts(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Current rides per (day, type): the sum over the files' counts."""
    return file_counts(spark, paths).groupBy("day", "rideable_type").agg(F.sum("rides").cast("long").alias("rides"))


def read_fact(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    return spark.read.schema(STREAM_FACT_SCHEMA).parquet(paths.fact).drop("landed")
