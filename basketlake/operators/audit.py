"""Summaries of the landed Bronze sales runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def run_audit(history: DataFrame) -> DataFrame:
    """One row per run id: when, how, after which cursor, and how many rows and keys."""
    ts = F.col("ts_movimiento")
    return history.groupBy(F.col("_pipeline_run_id").alias("run_id")).agg(
        F.min("_ingested_at").alias("ingested_at"),
        F.min("_extract_type").alias("extract_type"),
        F.min("_watermark_value").alias("watermark_value"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("nu_factura", "nu_item_factura").alias("line_keys"),
        F.count_if(ts.isNull()).alias("null_ts_rows"),
        F.min(ts).alias("min_ts"),
        F.max(ts).alias("max_ts"),
    )
