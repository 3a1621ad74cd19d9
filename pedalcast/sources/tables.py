"""Readers for the landed tables, one Parquet dataset per table name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TRIP_TABLE = "trip_rows"
WEATHER_TABLE = "weather_days"
PAYLOAD_TABLE = "weather_payloads"
LISTING_TABLE = "bucket_listings"
ARCHIVE_TABLE = "archive_entries"
LEDGER_TABLE = "processed_files"
RUNS_TABLE = "model_runs"
VERSIONS_TABLE = "model_versions"
REPLIES_TABLE = "review_replies"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily scan one table; filters and projections reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRIP_TABLE)


def weather_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WEATHER_TABLE)


def weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PAYLOAD_TABLE)


def bucket_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LISTING_TABLE)


def archive_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ARCHIVE_TABLE)


def processed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LEDGER_TABLE)


def model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RUNS_TABLE)


def model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, VERSIONS_TABLE)


def review_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REPLIES_TABLE)
