"""Readers for the source tables of the sales lake.

A source is read with the columns and types it is stored with, so the quality
and contract checks see a lost, new or retyped column. ``read_table`` then gives
it its declared layout and fails, naming the columns, when one is missing.
Table identifiers are checked before they reach a path or a JDBC query.
"""

from __future__ import annotations

import re

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake import schemas
from basketlake.operators.quality import require_columns

# Source table names as stored, with the declared layout of each.
SOURCE_TABLES = {
    "customer_master": schemas.CLIENTES_DDL,
    "ship_to_points": schemas.DESTINATARIOS_DDL,
    "materials": schemas.PRODUCTOS_DDL,
    "material_hierarchy": schemas.JERARQUIA_DDL,
    "invoice_lines": schemas.VENTAS_DDL + ", " + schemas.LINEAGE_DDL,
    "sales_source": schemas.VENTAS_DDL,
    "holiday_responses": schemas.HOLIDAY_RESPONSES_DDL,
    "load_cursor": schemas.CURSOR_LOG_DDL,
}

# Bronze dataset name of each master table.
MASTER_DATASETS = {
    "clientes": "customer_master",
    "destinatarios": "ship_to_points",
    "productos": "materials",
    "jerarquia": "material_hierarchy",
}

_IDENTIFIER = re.compile(r"^[a-z0-9_]+$")


def safe_identifier(name: str) -> str:
    """Refuse identifiers that are not lower-case letters, digits and underscores."""
    if not isinstance(name, str) or not _IDENTIFIER.match(name):
        raise ValueError(f"unsafe table identifier: {name!r}")
    return name


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One source table stored as Parquet under ``root``, with the columns it really has."""
    return spark.read.parquet(f"{root.rstrip('/')}/{safe_identifier(name)}.parquet")


def as_declared(frame: DataFrame, ddl: str, name: str) -> DataFrame:
    """The declared columns in order, each with its declared type; a missing one fails."""
    declared = schemas.struct(ddl)
    require_columns(frame, declared.names, name)
    stored = {f.name: f.dataType for f in frame.schema.fields}
    return frame.select(
        *[
            F.col(f.name) if stored[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in declared.fields
        ]
    )


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One source table stored as Parquet under ``root``, in its declared layout."""
    return as_declared(read_stored(spark, root, name), SOURCE_TABLES[safe_identifier(name)], name)


class Sources:
    """What a load run reads. Tables come as stored; the run checks them before it uses them."""

    def masters(self) -> dict[str, DataFrame]:
        """The four master tables under their Bronze dataset names."""
        raise NotImplementedError

    def sales_source(self, after: datetime | None = None) -> DataFrame:
        """The sales lines; a source may already leave out lines not changed after ``after``."""
        raise NotImplementedError

    def holiday_responses(self) -> DataFrame:
        raise NotImplementedError


class ParquetSources(Sources):
    """The source tables of one load, stored as Parquet files under a folder."""

    def __init__(self, spark: SparkSession, root: str, sales_table: str = "invoice_lines"):
        self.spark = spark
        self.root = root
        self.sales_table = sales_table

    def masters(self) -> dict[str, DataFrame]:
        return {dataset: read_stored(self.spark, self.root, name) for dataset, name in MASTER_DATASETS.items()}

    def sales_source(self, after: datetime | None = None) -> DataFrame:
        """A landed history can stand for the sales source; its lineage columns are left out."""
        return read_stored(self.spark, self.root, self.sales_table).drop(*schemas.LINEAGE_COLUMNS)

    def holiday_responses(self) -> DataFrame:
        return read_table(self.spark, self.root, "holiday_responses")


class RelationalSources(Sources):
    """The source tables of one load in a relational database, read over JDBC.

    Sales lines are read in parallel: ``partitions`` connections take a range of business dates
    each, and the cursor is part of every query. Masters are small and take one connection each.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        schema_name: str,
        holiday_responses: DataFrame,
        first_date: str,
        last_date: str,
        partitions: int = 32,
        properties: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.stored_replies = holiday_responses
        self.connection = {"url": url, **(properties or {})}
        self.schema_name = safe_identifier(schema_name)
        self.ranges = {
            "partitionColumn": "fc_movimiento",
            "lowerBound": first_date,
            "upperBound": last_date,
            "numPartitions": str(partitions),
        }

    def options(self, table: str, after: datetime | None = None, ranges: bool = False) -> dict[str, str]:
        """JDBC options that read ``table``, only lines changed after ``after`` if given."""
        source = f"{self.schema_name}.{safe_identifier(table)}"
        if after is not None:
            source = f"(SELECT * FROM {source} WHERE ts_movimiento > TIMESTAMP '{after:%Y-%m-%d %H:%M:%S.%f}') AS changed"
        return {**self.connection, "dbtable": source, **(self.ranges if ranges else {})}

    def masters(self) -> dict[str, DataFrame]:
        return {name: self.spark.read.format("jdbc").options(**self.options(name)).load() for name in MASTER_DATASETS}

    def sales_source(self, after: datetime | None = None) -> DataFrame:
        return self.spark.read.format("jdbc").options(**self.options("ventas", after, ranges=True)).load()

    def holiday_responses(self) -> DataFrame:
        return self.stored_replies
