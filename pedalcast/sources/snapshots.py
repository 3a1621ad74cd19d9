"""Sets of tables that readers see only once they are complete.

Each version of a set is one small file naming the folders that hold every
table, by part (a year, or one part for the whole table). The file appears by a
rename, which is a single step, after all folders were written. A run that stops
midway therefore leaves the earlier version current, and parts that did not
change keep their folders. One writer at a time; folders of earlier versions stay
readable for queries that still use them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from pedalcast.sources.csv_files import exists, hadoop_fs, list_files

Parts = dict[str, str]


def versions(spark: SparkSession, root: str) -> list[str]:
    """Paths of the published versions, oldest first."""
    return list_files(spark, f"{root}/versions", ".json") if exists(spark, f"{root}/versions") else []


def current(spark: SparkSession, root: str) -> dict[str, Parts]:
    """The folders of each table of the current version; empty before the first."""
    known = versions(spark, root)
    return json.loads(spark.read.text(known[-1], wholetext=True).first()[0]) if known else {}


def publish(spark: SparkSession, root: str, tables: dict[str, Parts]) -> None:
    """Make these folders the current ones; tables that are not named keep theirs."""
    whole = current(spark, root) | tables
    target = f"{root}/versions/{len(versions(spark, root)) + 1:010d}.json"
    draft, files = hadoop_fs(spark, f"{target}.{uuid.uuid4().hex}")
    stream = files.create(draft)
    try:
        stream.write(bytearray(json.dumps(whole).encode()))
    finally:
        stream.close()
    if not files.rename(draft, hadoop_fs(spark, target)[0]):
        raise FileExistsError(f"{target}: another run published this version")


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The current version of a table."""
    folders = current(spark, root).get(table)
    if not folders:
        raise FileNotFoundError(f"no published table {table} under {root}")
    return spark.read.parquet(*folders.values())


def replace(rows: DataFrame, root: str, table: str) -> DataFrame:
    """Write a whole table, publish it and return it."""
    folder = f"{root}/data/{uuid.uuid4().hex}/{table}"
    rows.write.parquet(folder)
    publish(rows.sparkSession, root, {table: {"all": folder}})
    return rows.sparkSession.read.parquet(folder)
