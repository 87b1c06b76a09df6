"""The load cursor: an append-only commit log of the latest processed change time.

Each commit names a pipeline and the time it has come to. The
current cursor of a pipeline is its greatest committed value, so a late,
stale commit never moves it back, and advancing writes a row only when the
candidate is strictly later. Times without zone are UTC wall-clock times.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.lake.versions import Commits

DEFAULT_PIPELINE = "sales_load"


def cursor_read(log: DataFrame) -> DataFrame:
    """One row per pipeline: its greatest non-null committed cursor (null when none)."""
    return log.groupBy("pipeline_name").agg(F.max("last_processed_at").alias("last_processed_at"))


def cursor_candidate(increment: DataFrame) -> DataFrame:
    """One row: the latest non-null change time of an increment (null when there is none)."""
    return increment.agg(F.max("ts_movimiento").alias("candidate"))


def as_utc_naive(value: datetime | None) -> datetime | None:
    """A zoned time as its UTC wall-clock time; naive times are already UTC."""
    if value is None or value.tzinfo is None:
        return value
    return value.astimezone(timezone.utc).replace(tzinfo=None)


def cursor_advance(log: DataFrame, pipeline: str, candidate: DataFrame) -> DataFrame:
    """One row: pipeline_name, previous_cursor, last_processed_at, advanced.

    ``candidate`` is a one-row frame with a ``candidate`` column (zoned or
    naive); a zoned candidate compares by instant through the UTC session.
    """
    previous = cursor_read(log.where(F.col("pipeline_name") == pipeline)).agg(
        F.max("last_processed_at")
    ).scalar()
    proposed = candidate.select(F.col("candidate").cast("timestamp_ntz").alias("candidate"))
    return proposed.select(
        F.lit(pipeline).alias("pipeline_name"),
        previous.alias("previous_cursor"),
        F.greatest(previous, F.col("candidate")).alias("last_processed_at"),
    ).withColumn(
        "advanced",
        ~F.col("last_processed_at").eqNullSafe(F.col("previous_cursor")),
    )


class ControlTable:
    """The committed cursors of a lake, optionally on top of an inherited read-only log."""

    def __init__(self, spark: SparkSession, location: str, inherited: DataFrame | None = None):
        self.commits = Commits(spark, location)
        self.inherited = inherited
        self._before: dict[str, datetime | None] = {}

    def _inherited(self, pipeline: str) -> datetime | None:
        if self.inherited is not None and pipeline not in self._before:
            row = cursor_read(self.inherited.where(F.col("pipeline_name") == pipeline)).first()
            self._before[pipeline] = row and row["last_processed_at"]
        return self._before.get(pipeline)

    def _own(self) -> dict[str, str]:
        commit = self.commits.last()
        return commit["cursors"] if commit else {}

    def read(self, pipeline: str = DEFAULT_PIPELINE) -> datetime | None:
        """The pipeline's current cursor, or None on a first run."""
        own = self._own().get(pipeline)
        times = [self._inherited(pipeline), own and datetime.fromisoformat(own)]
        return max(filter(None, times), default=None)

    def advance(self, candidate: datetime | None, pipeline: str = DEFAULT_PIPELINE) -> bool:
        """Commit ``candidate`` when it is later than the cursor; returns whether it moved."""
        candidate = as_utc_naive(candidate)
        current = self.read(pipeline)
        if candidate is None or (current is not None and candidate <= current):
            return False
        self.commits.append(pipeline, {"cursors": self._own() | {pipeline: candidate.isoformat()}})
        return True
