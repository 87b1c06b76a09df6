"""Silver: check the sources, then build the star schema.

Inputs are the live master tables, the current sales lines (deduplicated
Bronze history) and the normalised holidays. The quality gate runs first and
fails the build on any violation; bad rows are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlake import schemas
from basketlake.operators import calendar, conform
from basketlake.operators.joins import DEFAULT_BROADCAST_BYTES
from basketlake.operators.quality import require_quality, source_quality_report

SILVER_DATASETS = ("dim_client", "dim_recipient", "dim_product", "dim_calendar", "fact_sales")


def quality_frames(masters: dict[str, DataFrame], lines: DataFrame) -> dict[str, DataFrame]:
    return {**masters, "ventas": lines}


def build_silver(
    spark: SparkSession,
    masters: dict[str, DataFrame],
    lines: DataFrame,
    holidays: DataFrame,
    check: bool = True,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> dict[str, DataFrame]:
    """The five Silver datasets as lazy frames, after the quality gate passed.

    Master tables are counted (a Parquet footer read) so that each dimension
    is broadcast into the fact join only when it is provably small.
    """
    if check:
        require_quality(source_quality_report(spark, quality_frames(masters, lines)))
    clients = masters["clientes"].select(*schemas.columns(schemas.CLIENTES_DDL))
    recipients = masters["destinatarios"].select(*schemas.columns(schemas.DESTINATARIOS_DDL))
    product = conform.dim_product(masters["productos"], masters["jerarquia"], check_keys=not check)
    rows = {
        "clients": clients.count(),
        "recipients": recipients.count(),
        "products": masters["productos"].count(),
    }
    fact = conform.fact_sales(
        lines, clients, recipients, product, holidays, max_broadcast_bytes, rows
    )
    return {
        "dim_client": clients,
        "dim_recipient": recipients,
        "dim_product": product,
        "dim_calendar": calendar.dim_calendar(lines, holidays),
        "fact_sales": fact,
    }
