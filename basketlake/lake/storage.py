"""File-system operations on lake paths through Hadoop's FileSystem API.

Paths are URIs (local, HDFS or object stores); the same calls work for all
of them because they go through the Hadoop client the session already uses.
The library deletes only folders it created itself in the same run.
"""

from __future__ import annotations

import uuid
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from basketlake.session import new_work_folder


@lru_cache(maxsize=1)
def _hadoop(context: SparkContext):
    """Hadoop's path class and the session's configuration; looking them up takes longer than using them."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def _path(spark: SparkSession, location: str):
    path_class, configuration = _hadoop(spark.sparkContext)
    path = path_class(location)
    return path.getFileSystem(configuration), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _path(spark, location)
    return bool(fs.exists(path))


def remove_own(spark: SparkSession, location: str) -> None:
    """Remove a folder this run created (staging output); never used on inputs."""
    fs, path = _path(spark, location)
    if fs.exists(path):
        fs.delete(path, True)


def child_names(spark: SparkSession, location: str) -> list[str]:
    """Names of the entries directly under ``location`` (empty if it does not exist), fetched in one call."""
    fs, path = _path(spark, location)
    if not fs.exists(path):
        return []
    _, entries = _path(spark, f"{location}/*")
    paths = spark.sparkContext._jvm.org.apache.spark.deploy.SparkHadoopUtil.get().globPath(entries)
    return sorted(name.rsplit("/", 1)[1] for name in paths.mkString("\n").splitlines())


def written_once(frame: DataFrame, purpose: str, *folders: str) -> DataFrame:
    """Compute ``frame`` once into a new folder of the shared work area, and read it from there.

    Later plans prune columns and skip row groups as with any Parquet table, and a lost executor
    reads it again instead of computing it. Rows are kept in a folder for each value of the columns
    ``folders``, if any, so that a reader of a few values opens no others. Zstandard takes less room
    than the codec of published data.
    """
    location = new_work_folder(frame.sparkSession, purpose)
    frame.write.option("compression", "zstd").partitionBy(*folders).parquet(location)
    return frame.sparkSession.read.schema(frame.schema).parquet(location)


def write_small(spark: SparkSession, location: str, text: str) -> None:
    """Write a short text as a new file that readers see whole or not at all."""
    fs, path = _path(spark, location)
    if fs.exists(path):
        raise FileExistsError(location)
    _, unfinished = _path(spark, f"{path.getParent().toString()}/.{path.getName()}-{uuid.uuid4().hex[:8]}")
    out = fs.create(unfinished)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    if not fs.rename(unfinished, path):
        raise FileExistsError(location)


def read_small(spark: SparkSession, location: str) -> str:
    fs, path = _path(spark, location)
    stream = fs.open(path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
