"""Jobs over the run log, the model registry and reviewer replies."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.operators import promotion as P
from pedalcast.session import run_folder
from pedalcast.sources import tables as T


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the finished run with the lowest holdout RMSE."""
    return P.best_candidate(T.model_runs(spark, data_dir))


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run flattened into parameter and metric maps, rejected runs included."""
    return P.run_log(T.model_runs(spark, data_dir))


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the highest registered version with its run, description and baseline RMSE."""
    return P.latest_versions(T.model_versions(spark, data_dir), T.model_runs(spark, data_dir)).drop(
        "last_registered_at"
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each finished run against the latest version registered before it started."""
    return P.gate_as_of_start(T.model_runs(spark, data_dir), T.model_versions(spark, data_dir))


def review_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewer replies parsed into ALLOW or STOP with a bounded reason."""
    return P.review_verdicts(T.review_replies(spark, data_dir)).drop("replied_at")


def promotion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate run: metric gate, review decision and promotion."""
    return P.promotion_candidates(
        T.model_runs(spark, data_dir), T.model_versions(spark, data_dir), T.review_replies(spark, data_dir)
    ).select("run_id", "model_name", "rmse", "baseline_rmse", "gate_passed", "decision", "promoted")


def register(spark: SparkSession, runs: DataFrame, registry_path: str, replies: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Append runs passing the gate and the review to the registry at ``registry_path``.

    The new versions are registered at ``now``, after every candidate's
    start, so running the same registration again finds no candidates.
    Returns the versions added by this call.
    """
    registry = spark.read.parquet(registry_path)
    added = P.new_versions(P.promotion_candidates(runs, registry, replies))
    when = F.lit(now or dt.datetime.now()).cast("timestamp_ntz")
    rows = added.select("model_name", "version", "run_id", when.alias("registered_at"), F.lit(None).cast("string").alias("description"))
    staged_path = f"{registry_path}-added/{uuid.uuid4().hex}"
    rows.write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    staged.write.mode("append").parquet(registry_path)
    return staged.select("model_name", "version", "run_id")


def register_versions(spark: SparkSession, data_dir: str, registry_path: str | None = None) -> DataFrame:
    """Register the runs passing gate and review as the next versions of their model."""
    path = registry_path or f"{run_folder(spark, 'registry')}/model_versions"
    T.model_versions(spark, data_dir).write.mode("ignore").parquet(path)
    return register(spark, T.model_runs(spark, data_dir), path, T.review_replies(spark, data_dir))
