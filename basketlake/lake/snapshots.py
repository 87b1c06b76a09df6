"""Silver and Gold snapshots with an atomic switch to the new version.

A publish writes the new data to its own version folder, away from the
current one, and only after that write has succeeded commits it. Readers see
the old version or the new one, never a mix; earlier versions stay readable
and are never deleted by the library. A dataset that is kept in parts
(:class:`~basketlake.lake.versions.PartTable`) is read in the same way.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from basketlake import schemas
from basketlake.lake.versions import Commits, read_parts


class SnapshotNotFoundError(FileNotFoundError):
    """The dataset has never been published."""


def dataset_root(lake: str, layer: str, dataset: str) -> str:
    return f"{lake.rstrip('/')}/{layer}/{dataset}"


def _commits(spark: SparkSession, lake: str, layer: str, dataset: str) -> Commits:
    return Commits(spark, f"{dataset_root(lake, layer, dataset)}/_commits")


def stage(frame: DataFrame, lake: str, layer: str, dataset: str, run_id: str) -> dict:
    """Write a new version next to the current one and count its rows in the same pass."""
    version = f"{run_id}-{uuid.uuid4().hex[:8]}"
    location = f"{dataset_root(lake, layer, dataset)}/version={version}"
    observation = Observation()
    frame.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode(
        "errorifexists"
    ).option("compression", "zstd").parquet(location)
    return {"run": run_id, "version": version, "location": location, "rows": observation.get["rows"]}


def commit(spark: SparkSession, lake: str, layer: str, dataset: str, staged: dict) -> None:
    """Make a staged version current."""
    whole = {"location": staged["location"], "rows": staged["rows"]}
    _commits(spark, lake, layer, dataset).append(staged["run"], {"version": staged["version"], "parts": {"all": whole}})


def publish(frame: DataFrame, lake: str, layer: str, dataset: str, run_id: str) -> dict:
    """Stage, then commit, one snapshot; returns version, location and rows."""
    staged = stage(frame, lake, layer, dataset, run_id)
    commit(frame.sparkSession, lake, layer, dataset, staged)
    return staged


def current_version(spark: SparkSession, lake: str, layer: str, dataset: str) -> dict:
    """The last committed version: its name, run, time and where its parts are."""
    latest = _commits(spark, lake, layer, dataset).last()
    if latest is None:
        raise SnapshotNotFoundError(f"{layer}.{dataset} has never been published under {lake}")
    return latest


def read_current(spark: SparkSession, lake: str, layer: str, dataset: str) -> DataFrame:
    """The current snapshot of a dataset, with its stored schema when it is a known one."""
    parts = current_version(spark, lake, layer, dataset)["parts"]
    try:
        schema = schemas.layout(layer, dataset)
    except KeyError:
        schema = None
    return read_parts(spark, parts, schema)
