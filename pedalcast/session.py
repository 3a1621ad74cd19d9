"""Spark session settings the jobs rely on.

Jobs never change the settings of a session they are given except where a
value is unset.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "pedalcast") -> SparkSession:
    """A local session for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder for intermediate tables and checkpoints.

    On a cluster ``spark.checkpoint.dir`` names it and is used as is. Local
    sessions without that setting get a scratch folder, one per session.
    """
    context = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not current:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        current = tempfile.mkdtemp(prefix="pedalcast-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(current)
    return current


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's tables, under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/pedalcast-runs/{name}-{dt.datetime.now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def ship_code_by_value() -> None:
    """Send this package's functions to Python workers inside their closures.

    Code that runs on executors (``mapInPandas``, ``applyInPandas``) then
    needs no installed copy of the package on the workers.
    """
    import pedalcast
    from pyspark import cloudpickle

    try:
        cloudpickle.register_pickle_by_value(pedalcast)
    except ValueError:
        pass
