"""Numbered commits of a dataset, and tables whose versions share their unchanged parts.

Each commit is one small file with the whole state after it, so a reader opens a single file however
many there are; the newest number is found by doubling and halving. Data files are never changed, and
earlier versions stay readable, which lets a replayed write start from the state before its first
try. A dataset has one writer at a time: the second of two gets an error and can simply try again.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketlake.lake import storage


class Commits:
    """The commits of one dataset, numbered from 1 without gaps."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._known = 0
        self._latest: tuple[int, dict] = (0, {})

    def _file(self, number: int) -> str:
        return f"{self.folder}/{number:012d}.json"

    def newest(self) -> int:
        """The number of the newest commit, 0 if there is none."""
        there = lambda number: storage.exists(self.spark, self._file(number))
        low, step = self._known, 1
        while there(low + step):
            low, step = low + step, 2 * step
        while step := step // 2:
            low += step if there(low + step) else 0
        self._known = low
        return low

    def last(self, before_run: str | None = None) -> dict | None:
        """The newest commit, or None; ``before_run`` as if that run, the latest to write, had not been."""
        number = self.newest()
        while number:
            if self._latest[0] != number:  # commits never change, so the last one seen is kept
                self._latest = number, json.loads(storage.read_small(self.spark, self._file(number)))
            found = self._latest[1]
            if before_run is None or found["run"] != before_run:
                return found
            number -= 1
        return None

    def append(self, run: str, state: dict, number: int | None = None) -> int:
        """Commit ``state``; a caller that knows the newest number passes the next one and saves the search."""
        number = number or self.newest() + 1
        commit = {"run": run, "committed_at": datetime.now(timezone.utc).isoformat(), **state}
        storage.write_small(self.spark, self._file(number), json.dumps(commit))
        self._known, self._latest = number, (number, commit)
        return number


class PartTable:
    """A table in named parts, of which a write replaces only those that it touches."""

    def __init__(self, spark: SparkSession, location: str, schema: StructType):
        self.spark, self.location, self.schema = spark, location.rstrip("/"), schema
        self.commits = Commits(spark, f"{self.location}/_commits")

    def parts(self, before_run: str | None = None) -> dict[str, dict]:
        """``location`` and ``rows`` of every part; the location is None for a part without rows."""
        commit = self.commits.last(before_run)
        return commit["parts"] if commit else {}

    def read(self, names: Collection[str] | None = None, before_run: str | None = None) -> DataFrame:
        """The rows of all parts or of some; ``before_run`` as if that run had not been."""
        return read_parts(self.spark, self.parts(before_run), self.schema, names)

    def replace(self, rows: DataFrame, names: Collection[str], run: str, parts: Collection[str] = ()) -> None:
        """Commit ``rows`` in place of the parts ``names``; all other parts stay where they are.

        The column ``part`` says where a row belongs. ``parts`` are named in the commit even if they have no rows.
        """
        folder = f"{self.location}/run={run}-{uuid.uuid4().hex[:8]}"
        rows.select(*self.schema.names, "part").write.partitionBy("part").parquet(folder)
        counts = self.spark.read.schema("part string").parquet(folder).groupBy("part").count().collect()
        kept = {name: info for name, info in self.parts(run).items() if name not in names}
        written = {r.part: {"location": f"{folder}/part={r.part}", "rows": r["count"]} for r in counts}
        empty = {name: {"location": None, "rows": 0} for name in parts}
        self.commits.append(run, {"version": folder.rsplit("=", 1)[1], "parts": empty | kept | written})


def read_parts(spark: SparkSession, parts: dict[str, dict], schema: StructType | str | None, names: Collection[str] | None = None) -> DataFrame:
    chosen = parts.values() if names is None else [parts[name] for name in names if name in parts]
    paths = [info["location"] for info in chosen if info["location"]]
    if not paths:
        return spark.createDataFrame([], schema or "")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*paths)
