"""Continuous landing of sales-line files into Bronze with Structured Streaming.

New files in a source folder are read as a stream; each micro-batch becomes
one Bronze run with lineage. The run id is derived from the query's batch id,
so a batch replayed after a restart maps to the same run: a run that was
already committed is not written again, and an attempt interrupted mid-write
was never committed, so readers do not see it. Together with the checkpoint of
consumed files this lands every source row exactly once. The cursor commit log
advances after each batch, from the run's commit if the batch is replayed.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from basketlake import schemas
from basketlake.lake import bronze
from basketlake.plans.cursor import DEFAULT_PIPELINE, ControlTable
from basketlake.sources.extract import extract_sales


def read_sales_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the 21 source columns from Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(schemas.struct(schemas.VENTAS_DDL))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def land_batch(
    batch: DataFrame,
    batch_id: int,
    lake: str,
    control: ControlTable,
    start_cursor: datetime | None,
    run_prefix: str,
    pipeline: str = DEFAULT_PIPELINE,
) -> None:
    """Land one micro-batch as a Bronze run, once, then advance the cursor."""
    spark = batch.sparkSession
    run_id = f"{run_prefix}-{batch_id:08d}"
    landed_before = bronze.committed_run(spark, lake, "ventas", run_id)
    if landed_before is not None:
        control.advance(landed_before["latest"], pipeline)
        return
    previous = control.read(pipeline)
    landed = bronze.add_ingestion_metadata(
        extract_sales(batch, start_cursor),
        run_id=run_id,
        source_system="postgresql",
        source_table="source.ventas",
        extract_type="incremental",
        watermark_value=None if previous is None else str(previous),
        ingested_at=datetime.now(timezone.utc),
    )
    _, observed = bronze.write_run(landed, lake, "ventas", run_id)
    control.advance(observed["latest"], pipeline)


def start_landing(
    spark: SparkSession,
    source_folder: str,
    lake: str,
    checkpoint: str,
    start_cursor: datetime | None = None,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    run_prefix: str = "stream",
) -> StreamingQuery:
    """Start the landing query.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; the default,
    ``availableNow``, drains the files present and stops.
    """
    control = ControlTable(spark, f"{lake.rstrip('/')}/_control/cursor")
    stream = read_sales_files(spark, source_folder, max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: land_batch(batch, batch_id, lake, control, start_cursor, run_prefix)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()
