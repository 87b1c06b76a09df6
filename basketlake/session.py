"""Session settings the library relies on, and the shared work folder.

The jobs assume UTC wall-clock times, ANSI casts (malformed input fails
instead of turning into null) and adaptive query execution, which coalesces
small shuffle partitions, splits skewed join partitions and turns joins into
broadcast joins only after measuring the smaller side at run time. Batches sent
to Python are kept small, since a row can hold a whole document.
"""

from __future__ import annotations

import tempfile
import uuid
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to a running session (runtime SQL confs only)."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def job(function):
    """Mark a job ``(spark, folder, ...)``: it first applies the settings above."""

    @wraps(function)
    def run(spark: SparkSession, *args) -> DataFrame:
        configure(spark)
        return function(spark, *args)

    return run


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("basketlake")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage that every executor can
    reach, and the library fails without it. Only in a local run does it pick a
    fresh local folder and register it, so checkpoints work there as well.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    local = spark.sparkContext.master == "local" or spark.sparkContext.master.startswith("local[")
    if not folder and not local:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not folder:
        folder = tempfile.mkdtemp(prefix="basketlake-")
        spark.conf.set("spark.checkpoint.dir", folder)
        spark.sparkContext.setCheckpointDir(folder)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder."""
    return f"{shared_folder(spark)}/basketlake/{purpose}-{uuid.uuid4().hex[:12]}"
