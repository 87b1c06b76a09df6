"""Extraction of a load run's inputs: masters whole, sales after the cursor."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake import schemas


def extract_sales(source: DataFrame, cursor: datetime | None) -> DataFrame:
    """Source sales lines changed strictly after ``cursor``; every line when there is none.

    The predicate is a plain comparison on the change time, so it is pushed
    into the Parquet scan (or into the JDBC query) instead of filtering later.
    Rows with no change time are returned only when there is no cursor.
    """
    lines = source.select(*schemas.VENTAS_COLUMNS)
    if cursor is None:
        return lines
    return lines.where(F.col("ts_movimiento") > F.lit(cursor).cast("timestamp_ntz"))
