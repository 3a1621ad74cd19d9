"""Trip archive store: listing pages, the archive manifest and member choice.

Archive names are found in raw listing pages with a regular expression
evaluated by Spark; archive members are read from landed ZIP files, one
archive per row, so many archives are read in parallel. Tasks open archives on
a shared mount, and large ones in any store, in place and stream their members,
so no archive has to fit in memory. Spark reads small ones from other stores.
"""

from __future__ import annotations

import csv
import io
import itertools
import zipfile
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.session import ship_code_by_value
from pedalcast.sources.csv_files import hadoop_fs

ship_code_by_value()

# Archive name in a listing: a run of Unicode word characters or hyphens
# immediately followed by '.zip'.
ARCHIVE_NAME_PATTERN = r"(?U)[\w-]+\.zip"

ENTRY_SCHEMA = "archive_name string, entry_index int, entry_name string, entry_bytes bigint, archive_readable boolean"


def listing_names(listings: DataFrame) -> DataFrame:
    """One row per archive-name match in each listing body, in body order."""
    matches = F.regexp_extract_all(F.col("body"), F.lit(ARCHIVE_NAME_PATTERN), 0)
    return listings.select("listing_id", F.posexplode(matches).alias("pos", "archive_name")).select(
        "listing_id", (F.col("pos") + 1).cast("int").alias("position"), "archive_name"
    )


def newest_listing(listings: DataFrame) -> DataFrame:
    """The listing with the largest fetched_at; ties to the largest listing_id."""
    newest = listings.agg(F.max_by("listing_id", F.struct("fetched_at", "listing_id")).alias("listing_id"))
    return listings.join(F.broadcast(newest), "listing_id", "left_semi")


def new_archives(listings: DataFrame, ledger: DataFrame) -> DataFrame:
    """Distinct names in the newest listing that the ledger has not committed."""
    names = listing_names(newest_listing(listings)).select("archive_name").distinct()
    return names.join(ledger.select("archive_name").distinct(), "archive_name", "left_anti")


def choose_members(entries: DataFrame) -> DataFrame:
    """Per archive: the first CSV member, the name it is extracted under, and a status.

    The member is the lowest-indexed entry whose lower-cased name ends with
    '.csv' (a hidden '__MACOSX/._' copy counts, as a plain listing would).
    Status is 'corrupt' for an unreadable archive, else 'no_csv' without a
    CSV member, else 'extracted'.
    """
    is_csv = F.lower(F.col("entry_name")).endswith(".csv")
    first_csv = F.min_by(F.struct("entry_name", "entry_bytes"), F.when(is_csv, F.col("entry_index")))
    per_archive = entries.groupBy("archive_name").agg(
        first_csv.alias("_m"),
        F.max(F.when(is_csv, 1)).alias("_has_csv"),
        F.min(F.col("archive_readable").cast("int")).alias("_readable"),
    )
    member = F.when(F.col("_has_csv") == 1, F.col("_m.entry_name"))
    return per_archive.select(
        "archive_name",
        member.alias("member"),
        F.replace(F.col("archive_name"), F.lit(".zip"), F.lit(".csv")).alias("csv_name"),
        F.when(F.col("_has_csv") == 1, F.col("_m.entry_bytes")).cast("long").alias("member_bytes"),
        F.when(F.col("_readable") == 0, "corrupt").when(member.isNull(), "no_csv").otherwise("extracted").alias("status"),
    )


#: Bytes above which an archive that is not on a shared mount is opened in place instead of being read whole.
STREAMED_FROM = 128 * 2**20


def landed_archives(spark: SparkSession, folder: str, streamed_from: int | None = None) -> DataFrame:
    """Path of each ZIP archive in the folder, and its content unless it is larger than ``streamed_from`` bytes. Spark skips files without any bytes.

    By default no content is read from a shared mount: tasks would hold that of many archives at once.
    """
    if streamed_from is None:
        streamed_from = 0 if hadoop_fs(spark, folder)[1].getUri().getScheme() == "file" else STREAMED_FROM
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder)
    small, large = files.where(F.col("length") <= streamed_from), files.where(F.col("length") > streamed_from)
    return small.select("path", "content").union(large.select("path", F.lit(None).cast("binary")))


def open_archive(path: str, content: bytes | None) -> BinaryIO:
    """An archive as a file: its content, or the file at its path, on a shared mount or in any store that Arrow knows (HDFS, S3, GCS)."""
    if content is not None:
        return io.BytesIO(content)
    if path.startswith("file:"):
        return open("/" + path.removeprefix("file:").lstrip("/"), "rb")
    store, place = pyarrow.fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))
    return store.open_input_file(place)


def _list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            name = path.rsplit("/", 1)[-1]
            try:
                with open_archive(path, content) as file, zipfile.ZipFile(file) as zf:
                    for i, info in enumerate(zf.infolist()):
                        out.append((name, i, info.filename, int(info.file_size), True))
            except zipfile.BadZipFile:
                out.append((name, 0, None, 0, False))
        yield pd.DataFrame(out, columns=["archive_name", "entry_index", "entry_name", "entry_bytes", "archive_readable"])


def read_archive_entries(spark: SparkSession, folder: str, streamed_from: int | None = None) -> DataFrame:
    """Manifest of landed ZIP archives, in the shape of the archive_entries table; a damaged archive is one unreadable entry."""
    return landed_archives(spark, folder, streamed_from).mapInPandas(_list_members, ENTRY_SCHEMA)


RIDE_FIELDS = ("ride_id", "rideable_type", "started_at")
#: CSV records that a task turns into rows at once.
RECORDS = 50_000


def _extract_rides(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    csv.field_size_limit(2**31 - 1)
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            with open_archive(path, content) as file, zipfile.ZipFile(file) as archive:
                member = next((m for m in archive.infolist() if m.filename.lower().endswith(".csv")), None)
                if member is None:
                    continue
                with archive.open(member) as stream:
                    records = csv.reader(io.TextIOWrapper(stream, encoding="utf-8-sig", newline=""))
                    header = next(records, None)
                    places = [header.index(field) for field in RIDE_FIELDS] if header else []
                    while chunk := list(itertools.islice(records, RECORDS)):
                        rides = pd.DataFrame([[r[i] or None for i in places] for r in chunk if r], columns=RIDE_FIELDS, dtype=object)
                        yield rides.assign(source_file=path.rsplit("/", 1)[-1].removesuffix(".zip") + ".csv")


def read_archived_rides(spark: SparkSession, folder: str, streamed_from: int | None = None) -> DataFrame:
    """Rides as text from the first CSV member of each ZIP archive in the folder, with the archive's name as ``source_file``.

    Columns are found by the CSV's header, and empty text is NULL. A damaged
    archive fails the job.
    """
    archives = landed_archives(spark, folder, streamed_from)
    return archives.mapInPandas(_extract_rides, "ride_id string, rideable_type string, started_at string, source_file string")
