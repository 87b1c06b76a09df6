"""Bronze: immutable, append-only runs of landed source data.

Every load run writes each dataset as a new folder, either
``bronze/<dataset>/ingestion_date=<date>/run_id=<run>`` or
``bronze/<dataset>/run_id=<run>`` (runs without a date). The history of a
dataset is every run read as one table with the contract schema; the folder
names add no columns.

A run may hold several datasets. Each is written straight to its place, in a
subfolder of the run's attempt, and never moved, so object stores serve as well
as file systems. One small file commits all datasets of the run at once: until
then readers leave the attempt out, and a run that stopped shows none of them.
The log of runs is only listed, never read as a whole. Writing a run id that is
committed fails. Run folders that the log does not know, such as those written
by other tools, count as committed.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from basketlake import schemas
from basketlake.lake import storage

_BEGUN, _COMMITTED = ".begun", ".json"


class RunExistsError(FileExistsError):
    """The Bronze run folder is already there; runs are immutable."""


def bronze_root(lake: str, dataset: str) -> str:
    return f"{lake.rstrip('/')}/bronze/{dataset}"


def run_location(lake: str, dataset: str, run_id: str, ingestion_date: date | None = None) -> str:
    base = bronze_root(lake, dataset)
    if ingestion_date is None:
        return f"{base}/run_id={run_id}"
    return f"{base}/ingestion_date={ingestion_date.isoformat()}/run_id={run_id}"


def add_ingestion_metadata(
    frame: DataFrame,
    *,
    run_id: str,
    source_system: str,
    source_table: str,
    extract_type: str,
    watermark_value: str | None,
    ingested_at: datetime,
) -> DataFrame:
    """Stamp the six lineage columns; the frame's own columns stay unchanged."""
    return frame.withColumns(
        {
            "_ingested_at": F.lit(ingested_at).cast("timestamp"),
            "_pipeline_run_id": F.lit(run_id).cast("string"),
            "_source_system": F.lit(source_system).cast("string"),
            "_source_table": F.lit(source_table).cast("string"),
            "_extract_type": F.lit(extract_type).cast("string"),
            "_watermark_value": F.lit(watermark_value).cast("string"),
        }
    )


def _log_folder(lake: str) -> str:
    return f"{lake.rstrip('/')}/bronze/_runs"


def _attempts(spark: SparkSession, lake: str, ending: str) -> dict[str, str]:
    """Attempts in the log that have a file with this ending, each with its run id."""
    names = [n.removesuffix(ending) for n in storage.child_names(spark, _log_folder(lake)) if n.endswith(ending)]
    return {name.rsplit("~", 1)[1]: name.rsplit("~", 1)[0] for name in names}


def committed_run(spark: SparkSession, lake: str, dataset: str, run_id: str) -> dict | None:
    """The commit of a run for a dataset (``location``, ``rows``, and ``latest``, its latest change time), or None."""
    for attempt, run in _attempts(spark, lake, _COMMITTED).items():
        if run == run_id:
            found = json.loads(storage.read_small(spark, f"{_log_folder(lake)}/{run}~{attempt}{_COMMITTED}"))
            if dataset in found:
                latest = found[dataset]["latest"]
                return found[dataset] | {"latest": latest and datetime.fromisoformat(latest)}
    return None


class BronzeRun:
    """One load run's datasets, written one by one and made visible together."""

    def __init__(self, spark: SparkSession, lake: str, run_id: str, ingestion_date: date | None = None):
        self.spark, self.lake, self.run_id, self.ingestion_date = spark, lake, run_id, ingestion_date
        self.attempt = uuid.uuid4().hex[:8]
        self.written: dict[str, dict] = {}

    def _log_file(self, ending: str) -> str:
        return f"{_log_folder(self.lake)}/{self.run_id}~{self.attempt}{ending}"

    def write(self, frames: dict[str, DataFrame]) -> dict[str, dict]:
        """Write datasets of the run as Snappy Parquet, side by side; fails if the run is committed with one of them.

        Returns for each its ``location`` and what the write observed: ``rows``, and ``latest``, the latest
        change time where the dataset has one.
        """
        begun = _attempts(self.spark, self.lake, _BEGUN)
        for dataset in frames:
            folder = run_location(self.lake, dataset, self.run_id, self.ingestion_date)
            unknown = self.run_id not in begun.values() and storage.exists(self.spark, folder)
            if unknown or committed_run(self.spark, self.lake, dataset, self.run_id):
                raise RunExistsError(f"Bronze run already exists: {folder}")
        if self.attempt not in begun:
            storage.write_small(self.spark, self._log_file(_BEGUN), "")

        def write_one(dataset: str) -> dict:
            folder = run_location(self.lake, dataset, self.run_id, self.ingestion_date)
            location = f"{folder}/attempt={self.attempt}"
            return {"location": location} | write_observed(frames[dataset], location)

        with ThreadPoolExecutor(len(frames)) as pool:
            found = dict(zip(frames, pool.map(write_one, frames), strict=True))
        self.written |= found
        return found

    def commit(self) -> None:
        """Show readers all datasets written so far; the run is complete with this."""
        if self.written:
            storage.write_small(self.spark, self._log_file(_COMMITTED), json.dumps(self.written, default=str))

    def abandon(self) -> None:
        """Remove what this attempt has written, which no reader has seen."""
        for info in self.written.values():
            storage.remove_own(self.spark, info["location"])
        storage.remove_own(self.spark, self._log_file(_BEGUN))
        self.written = {}


def write_run(
    frame: DataFrame, lake: str, dataset: str, run_id: str, ingestion_date: date | None = None
) -> tuple[str | None, dict]:
    """Write and commit a run of one dataset; an empty one leaves nothing, and its location is None."""
    run = BronzeRun(frame.sparkSession, lake, run_id, ingestion_date)
    observed = run.write({dataset: frame})[dataset]
    if not observed["rows"]:
        run.abandon()
        return None, observed
    run.commit()
    return observed["location"], observed


def write_observed(frame: DataFrame, location: str) -> dict:
    """Write ``frame`` to a new folder; its row count and latest change time come from the same pass."""
    observation = Observation()
    latest = F.max("ts_movimiento") if "ts_movimiento" in frame.columns else F.lit(None).cast("timestamp_ntz")
    observed = frame.observe(observation, F.count(F.lit(1)).alias("rows"), latest.alias("latest"))
    observed.write.mode("errorifexists").option("compression", "snappy").parquet(location)
    return dict(observation.get)


def read_run(spark: SparkSession, location: str, dataset: str) -> DataFrame:
    return spark.read.schema(schemas.layout("bronze", dataset)).parquet(location)


def history(spark: SparkSession, lake: str, dataset: str, own: BronzeRun | None = None) -> DataFrame:
    """Every landed run of a dataset, across both folder layouts, with the contract schema.

    The scan is recursive and ignores folder names, so runs with and without
    an ingestion date mix freely; with no runs the result is empty. Attempts that
    were not committed are left out, but for the run that asks (``own``).
    """
    schema = schemas.layout("bronze", dataset)
    root = bronze_root(lake, dataset)
    if not storage.exists(spark, root):
        return spark.createDataFrame([], schema)
    runs = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(root)
    open_attempts = _attempts(spark, lake, _BEGUN).keys() - _attempts(spark, lake, _COMMITTED).keys() - {own and own.attempt}
    if not open_attempts:
        return runs
    return runs.where(~F.regexp_extract("_metadata.file_path", "/attempt=([^/]+)/", 1).isin(sorted(open_attempts)))
