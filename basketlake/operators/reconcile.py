"""Compare the lake's invoice lines with their source and with earlier states of themselves."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake import schemas
from basketlake.operators.conform import classify_movements, normalize_sales_types
from basketlake.operators.dedupe import LANDED_AT, LINE_KEY, VERSION_TIME, dedupe_latest
from basketlake.plans.cursor import DEFAULT_PIPELINE

REVENUE = "vr_venta_soles_sin_flete"


def _same(left: DataFrame, right: DataFrame, columns) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def late_lines(source: DataFrame, history: DataFrame, log: DataFrame, pipeline: str = DEFAULT_PIPELINE) -> DataFrame:
    """Source lines that no incremental run fetches and Bronze lacks.

    Their change time is at or before the pipeline's committed cursor, or missing, and that version
    of the line was never landed. Without a cursor the next run takes everything, so nothing is late.
    ``other_version_landed`` tells whether the lake has another version of the line.
    """
    cursor = log.where(F.col("pipeline_name") == pipeline).agg(F.max("last_processed_at")).scalar()
    behind = source.withColumn("committed_cursor", cursor).where(
        F.col("committed_cursor").isNotNull()
        & (F.col(VERSION_TIME).isNull() | (F.col(VERSION_TIME) <= F.col("committed_cursor")))
    )
    landed = history.select(*LINE_KEY, VERSION_TIME)
    late = behind.join(landed, _same(behind, landed, [*LINE_KEY, VERSION_TIME]), "left_anti")
    known = history.select(*LINE_KEY).distinct().withColumn("_known", F.lit(True))
    return late.join(known, _same(late, known, LINE_KEY), "left").select(
        *[late[c] for c in (*LINE_KEY, "fc_movimiento", VERSION_TIME, "cd_solicitante", "cd_numero_material", REVENUE)],
        "committed_cursor",
        F.coalesce("_known", F.lit(False)).alias("other_version_landed"),
    )


def reconcile(lake: DataFrame, source: DataFrame, kept_from: datetime) -> DataFrame:
    """One row for each line on which the lake's current lines and the source disagree.

    The source keeps business dates from ``kept_from`` on, so older or undated lines that only the
    lake has are no finding. If the source repeats a line, its latest version counts. Null equals
    null and NaN equals NaN.
    """
    others = [c for c in schemas.VENTAS_COLUMNS if c not in LINE_KEY]
    packed = lambda lines, name: lines.select(*LINE_KEY, F.struct(*others).alias(name))
    both = packed(lake, "lake").join(packed(dedupe_latest(source), "source"), list(LINE_KEY), "full_outer")
    differs = reduce(lambda a, b: a | b, [~F.col(f"lake.{c}").eqNullSafe(F.col(f"source.{c}")) for c in others])
    status = (
        F.when(F.col("lake").isNull(), "missing_in_lake")
        .when(F.col("source").isNull(), F.when(F.col("lake.fc_movimiento") >= F.lit(kept_from.date()), "deleted_in_source"))
        .when(differs, "different")
    )
    return both.withColumn("status", status).where("status is not null").select(
        *LINE_KEY,
        "status",
        F.col(f"lake.{VERSION_TIME}").alias("lake_ts"),
        F.col(f"source.{VERSION_TIME}").alias("source_ts"),
        F.col(f"lake.{REVENUE}").alias("lake_revenue"),
        F.col(f"source.{REVENUE}").alias("source_revenue"),
    )


def restatement(history: DataFrame, then: datetime) -> DataFrame:
    """How each month's sales as known at ``then`` compare with those known now.

    A line that moved to another month is removed from one and added to the other. Months without a
    sale at that time are left out.
    """
    needed = [*LINE_KEY, VERSION_TIME, LANDED_AT, "_pipeline_run_id", "fc_movimiento", "ct_facturada_signo",
              "vr_neto_factura_posicion_signo", REVENUE]

    def sales(landed: DataFrame, name: str) -> DataFrame:
        lines = classify_movements(normalize_sales_types(dedupe_latest(landed.select(*needed))))
        return lines.where("movement_type = 'sale'").select(
            *LINE_KEY, F.trunc(F.to_date("fc_movimiento"), "month").alias("month"), F.struct(REVENUE).alias(name)
        )

    before = sales(history.where(F.col(LANDED_AT) < F.lit(then)), "then")
    now = sales(history, "now")
    both = before.join(now, _same(before, now, [*LINE_KEY, "month"]), "full_outer").select(
        F.when(F.col("then").isNotNull(), before["month"]).otherwise(now["month"]).alias("month"), "then", "now"
    )
    kept = F.col("then").isNotNull() & F.col("now").isNotNull()
    total = lambda state: F.coalesce(F.sum(f"{state}.{REVENUE}"), F.lit(0.0)).alias(f"revenue_{state}")
    return (
        both.groupBy("month")
        .agg(
            total("then"),
            total("now"),
            F.count_if(F.col("then").isNull()).alias("lines_added"),
            F.count_if(F.col("now").isNull()).alias("lines_removed"),
            F.count_if(kept & ~F.col(f"then.{REVENUE}").eqNullSafe(F.col(f"now.{REVENUE}"))).alias("lines_changed"),
            F.count("then").alias("_known"),
        )
        .where("_known > 0")
        .drop("_known")
    )
