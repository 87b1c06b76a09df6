"""Replay a recorded sequence of cursors as one Bronze run per increment.

Given the committed cursors c1 < ... < ck of a pipeline, increment i holds the
source rows with c(i-1) < ts_movimiento <= ci. Increments are landed in order,
some at a time: one pass over the rows of their time span writes each to its own
run folder. Then their cursors are committed one by one, each for its own run, so a
committed cursor never stands for rows that are missing.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlake import schemas
from basketlake.lake import bronze
from basketlake.plans.cursor import DEFAULT_PIPELINE, ControlTable

RUNS_AT_ONCE = 200


def increments(cursors: DataFrame) -> DataFrame:
    """(number, after, until) for each distinct cursor in order; the first has no ``after``.

    The log holds one row for each run ever made, few enough for one sort.
    """
    order = Window.orderBy("until")
    times = cursors.toDF("until").where("until is not null").distinct()
    return times.select(F.row_number().over(order).alias("number"), F.lag("until").over(order).alias("after"), "until")


def assign(source: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows of ``source`` with the increment they belong to; later rows and rows without a time drop out.

    Each increment is listed under the days it spans, so the range lookup is an equi-join on the day.
    """
    first = F.least(F.col("until"), source.agg(F.min("ts_movimiento")).scalar())
    days = F.sequence(F.to_date(F.coalesce("after", first)), F.to_date("until"))
    listed = runs.withColumn("day", F.explode(days))
    inside = (F.col("ts_movimiento") <= F.col("until")) & (
        F.col("after").isNull() | (F.col("ts_movimiento") > F.col("after"))
    )
    return source.withColumn("day", F.to_date("ts_movimiento")).join(listed, "day").where(inside).drop("day")


def land_increments(
    source: DataFrame,
    cursors: DataFrame,
    lake: str,
    run_prefix: str = "replay",
    pipeline: str = DEFAULT_PIPELINE,
    ingested_at: datetime | None = None,
    runs_at_once: int = RUNS_AT_ONCE,
) -> int:
    """Land one Bronze run per cursor interval, each followed by its cursor commit; returns their number."""
    spark = source.sparkSession
    ingested_at = ingested_at or datetime.now(timezone.utc)
    control = ControlTable(spark, f"{lake.rstrip('/')}/_control/cursor")
    runs = increments(cursors).persist()
    total = runs.count()
    for start in range(0, total, runs_at_once):
        part = runs.where(F.col("number").between(start + 1, start + runs_at_once))
        low, high = part.agg(F.min("after"), F.max("until")).first()
        rows = source.where(F.col("ts_movimiento") <= F.lit(high))
        if start:
            rows = rows.where(F.col("ts_movimiento") > F.lit(low))
        run_id = F.format_string(f"{run_prefix}-%05d", "number")
        landed = assign(rows, part).select(
            *schemas.VENTAS_COLUMNS,
            F.lit(ingested_at).cast("timestamp").alias("_ingested_at"),
            run_id.alias("_pipeline_run_id"),
            F.lit("postgresql").alias("_source_system"),
            F.lit("source.ventas").alias("_source_table"),
            F.when(F.col("after").isNull(), "full").otherwise("incremental").alias("_extract_type"),
            F.col("after").cast("string").alias("_watermark_value"),
            run_id.alias("run_id"),
        )
        by_run = landed.repartition("run_id")  # one file for each run
        by_run.write.mode("append").partitionBy("run_id").parquet(bronze.bronze_root(lake, "ventas"))
        for row in part.orderBy("until").collect():
            control.advance(row.until, pipeline)
    runs.unpersist()
    return total
