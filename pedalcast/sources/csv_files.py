"""Landed trip CSV files and tab-separated mart exports.

Trip CSVs are read by their own header: the header line of every file is
probed first and files are grouped by layout, so a file whose columns come
in another order still binds each column by name. Reading all files with one
schema would bind by position and silently swap columns.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalcast.operators.staging import batch_name, is_trip_file

# Typed columns of a landed trip file; any other column is carried as text.
TRIP_COLUMN_TYPES = {
    "ride_id": "string",
    "rideable_type": "string",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "start_station_name": "string",
    "start_station_id": "string",
    "end_station_name": "string",
    "end_station_id": "string",
    "start_lat": "double",
    "start_lng": "double",
    "end_lat": "double",
    "end_lng": "double",
    "member_casual": "string",
}


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = hadoop_fs(spark, path)
    return fs.exists(hpath)


def list_files(spark: SparkSession, folder: str, suffix: str = ".csv") -> list[str]:
    """Paths of the files in ``folder`` whose names end with ``suffix``."""
    hpath, fs = hadoop_fs(spark, folder)
    return sorted(
        s.getPath().toString() for s in fs.listStatus(hpath) if s.isFile() and s.getPath().getName().endswith(suffix)
    )


def header_of(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Column names on the first line of a CSV file (one small read per file)."""
    jvm = spark.sparkContext._jvm
    hpath, fs = hadoop_fs(spark, path)
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine() or ""
    finally:
        stream.close()
    return tuple(c.strip() for c in next(csv.reader([line.lstrip("\ufeff")]), []))


def _typed(df: DataFrame, columns: Sequence[str], timestamp_format: str | None, tags: Sequence[str]) -> DataFrame:
    out = []
    for c in columns:
        t = TRIP_COLUMN_TYPES.get(c, "string")
        if t == "timestamp_ntz" and timestamp_format:
            out.append(F.to_timestamp_ntz(F.col(c), F.lit(timestamp_format)).alias(c))
        else:
            # ANSI casts fail the load on a malformed value instead of nulling it.
            out.append(F.col(c).cast(t).alias(c))
    return df.select(*out, *tags)


def read_trip_csvs(spark: SparkSession, paths: Sequence[str], timestamp_format: str | None = None, path_column: str | None = None) -> DataFrame:
    """Typed rows of the given trip CSV files, tagged with source_file and batch.

    ``batch`` is NULL for a file that is not a monthly trip file.

    Files sharing a header are read in one scan; layouts are combined by
    column name. Columns missing from a layout are NULL. ``path_column`` names a
    column for each row's full path, which tells equal names in several folders apart.
    """
    layouts: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for p in paths:
        layouts[header_of(spark, p)].append(p)
    frames = []
    for header, files in sorted(layouts.items()):
        schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
        raw = (
            spark.read.schema(schema)
            .option("header", True)
            .option("multiLine", True)  # values may hold line breaks; a file is read by one task
            .option("mode", "FAILFAST")
            .option("escape", '"')  # quotes inside a quoted value are doubled
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(files)
        )
        tags = {"source_file": "file_name"} | ({path_column: "file_path"} if path_column else {})
        raw = raw.withColumns({column: F.col(f"_metadata.{told}") for column, told in tags.items()})
        frames.append(_typed(raw, header, timestamp_format, list(tags)))
    if not frames:
        raise ValueError("no trip files to read")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.withColumn("batch", F.when(is_trip_file(), batch_name()))


def write_tsv(df: DataFrame, path: str, order: Sequence[str]) -> None:
    """One tab-separated file with a header and no index, rows in ``order``.

    Meant for bounded tables such as the marts (periods x series): the sorted
    result is written by a single task so the file is in order.
    """
    df.repartition(1).sortWithinPartitions(*order).write.mode("overwrite").option("sep", "\t").option("header", True).csv(path)


def load_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported tab-separated file back with its types restored.

    A stray 'Unnamed: 0' index column is dropped. A missing file, or one with
    a header but no rows, raises instead of giving an empty result.
    """
    if not exists(spark, path):
        raise FileNotFoundError(f"no exported file at {path}")
    raw = spark.read.option("sep", "\t").option("header", True).csv(path)
    if "Unnamed: 0" in raw.columns:
        raw = raw.drop("Unnamed: 0")
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"exported file {path} lacks columns {missing}")
    typed = raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    if typed.isEmpty():
        raise ValueError(f"exported file {path} has a header but no rows")
    return typed
