"""Daily, weekly and monthly marts that follow arriving trip files.

After each run of the incremental ingest, only mart rows that the new files
change are built again: periods with new rides, and the next two rows of the same
vehicle type, whose lags show them. Rides that arrive late, in files of later
months, are handled the same way. Marts are kept by year; years without a changed
row keep their files. All three marts and the list of files they cover are
published in one step (see ``pedalcast.sources.snapshots``), so a stopped run is
made up for by the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalcast.functions import calendar as cal
from pedalcast.operators import marts as M
from pedalcast.operators.features import GRAIN_SPECS, period_date
from pedalcast.sources import snapshots
from pedalcast.sources.csv_files import exists
from pedalcast.streaming import incremental as S

MARTS = {"mart_daily": "day", "mart_weekly": "week", "mart_monthly": "month"}
SERIES = "rideable_type"


def near(flag: str, neighbour, order: Window) -> Column:
    """Whether a row or one of its two neighbours (``F.lag`` or ``F.lead``) has the flag."""
    return F.col(flag) | neighbour(flag, 1, False).over(order) | neighbour(flag, 2, False).over(order)


def changed_rows(counts: DataFrame, weather: DataFrame, grain: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """The periods (period, type) whose mart rows may change, and those rows built anew.

    ``counts`` has rides per day and type, and whether any of them is ``fresh``.
    A row needs the two rows before it, so these are read as well.
    """
    order = Window.partitionBy(SERIES).orderBy("period")
    periods = counts.groupBy(cal.period_start("day", grain).alias("period"), SERIES).agg(F.max("fresh").alias("fresh"))
    marked = periods.withColumn("changed", near("fresh", F.lag, order)).withColumn("needed", near("changed", F.lead, order))
    marked.where("needed").select("period", SERIES, "changed").write.parquet(f"{folder}/changed_{grain}")
    marked = counts.sparkSession.read.parquet(f"{folder}/changed_{grain}")
    some = counts.withColumn("period", cal.period_start("day", grain)).join(marked, ["period", SERIES], "left_semi").select("day", SERIES, "rides")
    mart = M.mart_monthly(some) if grain == "month" else (M.mart_daily if grain == "day" else M.mart_weekly)(some, weather)
    changed = marked.where("changed").select("period", SERIES)
    return changed, mart.withColumn("period", period_date(grain)).join(changed, ["period", SERIES], "left_semi")


def refresh(spark: SparkSession, paths: S.IngestPaths, weather: DataFrame, root: str, everything: bool = False) -> bool:
    """Bring the marts published under ``root`` up to date with all ingested files; False if they were.

    Rows take the weather known when they are built; ``everything`` builds all
    of them again, for instance after the weather was corrected.
    """
    if not exists(spark, paths.counts):
        return False
    published, folder = snapshots.current(spark, root), f"{root}/data/{uuid.uuid4().hex}"
    by_file = S.file_counts(spark, paths)
    files = by_file.select("landed").distinct()
    if published and not everything:
        files = files.join(snapshots.read(spark, root, "files"), "landed", "left_anti")
    files.write.parquet(f"{folder}/files")
    new = spark.read.parquet(f"{folder}/files").withColumn("new", F.lit(True))
    if new.isEmpty():
        return False
    told = by_file.join(new, "landed", "left").groupBy("day", SERIES).agg(F.sum("rides").alias("rides"), F.max(F.coalesce("new", F.lit(False))).alias("fresh"))
    told.write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")

    tables = {"files": ({} if everything else published.get("files", {})) | {folder: f"{folder}/files"}}
    for name, grain in MARTS.items():
        changed, rows = changed_rows(counts, weather, grain, folder)
        years = [str(r[0]) for r in changed.select(F.year("period")).distinct().collect()]
        parts = published.get(name, {})
        old = [parts[year] for year in years if year in parts]
        if old:
            kept = spark.read.parquet(*old).withColumn("period", period_date(grain)).join(changed, ["period", SERIES], "left_anti")
            rows = rows.unionByName(kept)
        # A year of one mart is small; it becomes one file.
        rows.withColumn("part", F.year("period")).drop("period").repartition("part").write.partitionBy("part").parquet(f"{folder}/{name}")
        written = {year: f"{folder}/{name}/part={year}" for year in years}
        tables[name] = {year: path for year, path in (parts | written).items() if year not in written or exists(spark, path)}
    snapshots.publish(spark, root, tables)
    return True


def ingest(spark: SparkSession, schema: str | None, paths: S.IngestPaths, weather: DataFrame, root: str, files_per_trigger: int | None = None, fmt: str = "parquet") -> bool:
    """Take in all new trip files and refresh the marts; without new files nothing is written."""
    S.run_once(spark, schema, paths, files_per_trigger, fmt)
    return refresh(spark, paths, weather, root)


def overview(spark: SparkSession, root: str) -> DataFrame:
    """All published mart rows in one layout: mart, period, type, rides, both lags, temperature, rain and snow."""
    parts = []
    for name, grain in MARTS.items():
        folders = snapshots.current(spark, root).get(name)
        if not folders:
            continue
        mart, lags = snapshots.read(spark, root, name), [*GRAIN_SPECS[grain].lag_columns, None][:2]
        temp = {"day": "temp", "week": "avg_temp", "month": None}[grain]
        measures = [temp, "total_rain", "total_snow"] if temp else [None] * 3
        parts.append(mart.select(
            F.lit(name.removeprefix("mart_")).alias("mart"), period_date(grain).alias("period"), SERIES, "rides",
            *[(F.col(c) if c else F.lit(None)).cast("long").alias(f"lag{i + 1}") for i, c in enumerate(lags)],
            *[(F.col(c) if c else F.lit(None)).cast("double").alias(to) for c, to in zip(measures, ("temp", "total_rain", "total_snow"))],
        ))
    if not parts:
        return spark.createDataFrame([], f"mart string, period date, {SERIES} int, rides long, lag1 long, lag2 long, temp double, total_rain double, total_snow double")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
