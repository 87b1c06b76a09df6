"""Keep the latest landed version of every invoice line.

Bronze is append-only, so a line key (invoice, line number) can appear many
times: corrections landed later, runs replayed after a failure, runs written
twice. The current version of a line is the one with the greatest change time,
where a missing change time counts as later than every time, then the one
landed last. Remaining ties are broken by a fixed total order over the other
columns, so the result does not depend on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINE_KEY = ("nu_factura", "nu_item_factura")
VERSION_TIME = "ts_movimiento"
LANDED_AT = "_ingested_at"


def version_order(columns: Sequence[str], extra: Sequence[str] = ()) -> list[Column]:
    """Newest-first ordering of the versions of one key.

    Change time descending with nulls first, landing time descending, then
    the run id and the remaining columns as a deterministic tie-breaker.
    Columns that are absent are skipped.
    """
    present = set(columns)
    order: list[Column] = []
    if VERSION_TIME in present:
        order.append(F.col(VERSION_TIME).desc_nulls_first())
    if LANDED_AT in present:
        order.append(F.col(LANDED_AT).desc_nulls_last())
    if "_pipeline_run_id" in present:
        order.append(F.col("_pipeline_run_id").desc_nulls_last())
    taken = {VERSION_TIME, LANDED_AT, "_pipeline_run_id", *LINE_KEY}
    for name in list(extra) + [c for c in columns if c not in taken]:
        if name in present and name not in taken:
            order.append(F.col(name).asc_nulls_first())
            taken.add(name)
    return order


def dedupe_latest(history: DataFrame, key: Sequence[str] = LINE_KEY) -> DataFrame:
    """One row per line key: its latest version, columns unchanged.

    Planned as one shuffle by the first column of the key and a ``row_number``
    window; line keys have few versions, so no group is large. The shuffle is
    asked for here: Spark would otherwise sort every input split by the key
    before it, which drops hardly a row and spills large splits to disk. Lines
    of one invoice stay side by side in it and compress well, as they share most values.
    """
    return latest_versions(history.repartition(key[0]), key)


def latest_versions(history: DataFrame, key: Sequence[str] = LINE_KEY) -> DataFrame:
    """:func:`dedupe_latest` for rows already dealt out by the key or by a part of it."""
    window = Window.partitionBy(*key).orderBy(*version_order(history.columns))
    return (
        history.withColumn("_version_rank", F.row_number().over(window))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )
