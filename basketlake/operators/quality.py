"""Data-quality checks on the sources before Silver is built.

Each check has a reporting form, which returns its violations as a DataFrame,
and a raising form. Bad rows fail the run; they are never dropped. Keys and
codes compare exactly (case, spaces and Unicode form matter).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class DataQualityError(ValueError):
    """A source or published table breaks a quality rule."""


# Columns each source must carry before Silver can be built.
REQUIRED_COLUMNS = {
    "clientes": ["cd_numero_cliente"],
    "destinatarios": ["cd_destinatario_mercancia"],
    "productos": ["cd_numero_material", "cd_jerarquia_productos"],
    "jerarquia": ["cd_numero_material", "cd_jerarquia_completa"],
    "ventas": [
        "nu_factura",
        "nu_item_factura",
        "fc_movimiento",
        "ts_movimiento",
        "cd_solicitante",
        "cd_destinatario_mercancia",
        "cd_numero_material",
        "ct_facturada_signo",
        "vr_neto_factura_posicion_signo",
        "vr_venta_soles_sin_flete",
    ],
}

# Key of each source dataset.
SOURCE_KEYS = {
    "clientes": ["cd_numero_cliente"],
    "destinatarios": ["cd_destinatario_mercancia"],
    "productos": ["cd_numero_material"],
    "jerarquia": ["cd_numero_material"],
    "ventas": ["nu_factura", "nu_item_factura"],
}

# Source relationships: name -> (child dataset, child column, parent dataset, parent column).
SOURCE_RELATIONSHIPS = {
    "ventas-clientes": ("ventas", "cd_solicitante", "clientes", "cd_numero_cliente"),
    "ventas-destinatarios": (
        "ventas",
        "cd_destinatario_mercancia",
        "destinatarios",
        "cd_destinatario_mercancia",
    ),
    "ventas-productos": ("ventas", "cd_numero_material", "productos", "cd_numero_material"),
    "productos-jerarquia": ("productos", "cd_numero_material", "jerarquia", "cd_numero_material"),
}

REPORT_SCHEMA = "check string, dataset string, rule string, violations bigint"


def missing_columns(frame: DataFrame, columns: Sequence[str]) -> list[str]:
    present = set(frame.columns)
    return sorted(c for c in columns if c not in present)


def check_required_columns(
    spark: SparkSession,
    frames: Mapping[str, DataFrame],
    required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS,
) -> DataFrame:
    """One row (dataset, missing_column) per required column a dataset lacks.

    Only the schemas are inspected; an all-null column is present.
    """
    rows = [
        (dataset, column)
        for dataset, columns in required.items()
        if dataset in frames
        for column in missing_columns(frames[dataset], columns)
    ]
    return spark.createDataFrame(rows, "dataset string, missing_column string")


def require_columns(frame: DataFrame, columns: Sequence[str], dataset: str) -> None:
    missing = missing_columns(frame, columns)
    if missing:
        raise DataQualityError(f"{dataset}: missing required columns {missing}")


def duplicate_key_count(frame: DataFrame, key: Sequence[str]) -> DataFrame:
    """One-row frame: number of distinct key values held by more than one row.

    ``groupBy`` treats nulls as equal, as the rule requires; the count is a
    two-stage aggregate, so no key group is gathered in one task.
    """
    return (
        frame.groupBy(*key)
        .count()
        .where(F.col("count") > 1)
        .agg(F.count(F.lit(1)).cast("bigint").alias("duplicate_keys"))
    )


def check_unique_key(frames: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per dataset: dataset, key_columns, duplicate_keys."""
    parts = [
        duplicate_key_count(frames[name], key).select(
            F.lit(name).alias("dataset"),
            F.lit(",".join(key)).alias("key_columns"),
            "duplicate_keys",
        )
        for name, key in keys.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def require_unique(frame: DataFrame, key: Sequence[str], dataset: str) -> None:
    found = duplicate_key_count(frame, key).first()["duplicate_keys"]
    if found:
        raise DataQualityError(f"{dataset}: duplicate key {list(key)} ({found} values repeat)")


def orphan_key_count(child: DataFrame, child_column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """One-row frame: distinct non-null child values without an exactly equal parent value."""
    keys = child.select(F.col(child_column).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    parents = parent.select(F.col(parent_column).alias("_key"))
    return keys.join(parents, "_key", "left_anti").agg(
        F.count(F.lit(1)).cast("bigint").alias("orphan_keys")
    )


def check_foreign_key(
    frames: Mapping[str, DataFrame],
    relationships: Mapping[str, tuple[str, str, str, str]] = SOURCE_RELATIONSHIPS,
) -> DataFrame:
    """One row per relationship: relationship, orphan_keys."""
    parts = [
        orphan_key_count(frames[child], child_col, frames[parent], parent_col).select(
            F.lit(name).alias("relationship"), "orphan_keys"
        )
        for name, (child, child_col, parent, parent_col) in relationships.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def require_foreign_key(child: DataFrame, child_column: str, parent: DataFrame, parent_column: str, relationship: str) -> None:
    found = orphan_key_count(child, child_column, parent, parent_column).first()["orphan_keys"]
    if found:
        raise DataQualityError(f"{relationship}: {found} orphan keys")


def check_hierarchy_consistency(
    products: DataFrame, hierarchy: DataFrame, key: str = "cd_numero_material"
) -> DataFrame:
    """Products whose hierarchy code differs from the hierarchy table's full code.

    A plain (not null-safe) inequality: a null on either side passes.
    """
    codes = hierarchy.select(key, "cd_jerarquia_completa")
    return (
        products.select(key, "cd_jerarquia_productos")
        .join(codes, key, "inner")
        .where(F.col("cd_jerarquia_productos") != F.col("cd_jerarquia_completa"))
    )


def source_quality_report(spark: SparkSession, frames: Mapping[str, DataFrame]) -> DataFrame:
    """The gate before Silver: 15 rows of (check, dataset, rule, violations).

    Checks whose columns are missing report a null count; the required-column
    rows then name the problem.
    """
    parts = []
    missing = {
        name: missing_columns(frames[name], columns) for name, columns in REQUIRED_COLUMNS.items()
    }
    parts.append(
        spark.createDataFrame(
            [("required_columns", name, "columns", len(m)) for name, m in missing.items()],
            REPORT_SCHEMA,
        )
    )
    for name, key in SOURCE_KEYS.items():
        rule = ",".join(key)
        if any(k in missing[name] for k in key):
            parts.append(spark.createDataFrame([("unique_key", name, rule, None)], REPORT_SCHEMA))
            continue
        parts.append(
            duplicate_key_count(frames[name], key).select(
                F.lit("unique_key").alias("check"),
                F.lit(name).alias("dataset"),
                F.lit(rule).alias("rule"),
                F.col("duplicate_keys").alias("violations"),
            )
        )
    for rel, (child, child_col, parent, parent_col) in SOURCE_RELATIONSHIPS.items():
        if child_col in missing[child] or parent_col in missing[parent]:
            parts.append(spark.createDataFrame([("foreign_key", child, rel, None)], REPORT_SCHEMA))
            continue
        parts.append(
            orphan_key_count(frames[child], child_col, frames[parent], parent_col).select(
                F.lit("foreign_key").alias("check"),
                F.lit(child).alias("dataset"),
                F.lit(rel).alias("rule"),
                F.col("orphan_keys").alias("violations"),
            )
        )
    if missing["productos"] or missing["jerarquia"]:
        parts.append(
            spark.createDataFrame(
                [("hierarchy_consistency", "productos", "cd_jerarquia_productos", None)],
                REPORT_SCHEMA,
            )
        )
    else:
        parts.append(
            check_hierarchy_consistency(frames["productos"], frames["jerarquia"]).agg(
                F.lit("hierarchy_consistency").alias("check"),
                F.lit("productos").alias("dataset"),
                F.lit("cd_jerarquia_productos").alias("rule"),
                F.count(F.lit(1)).cast("bigint").alias("violations"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def require_quality(report: DataFrame) -> None:
    """Raise when any check of a report found violations (or could not run).

    The report has one row per check, so it is small enough to collect.
    """
    failures = [
        f"{row['check']}:{row['dataset']}:{row['rule']}={row['violations']}"
        for row in report.collect()
        if row["violations"] is None or row["violations"] > 0
    ]
    if failures:
        raise DataQualityError("source quality gate failed: " + ", ".join(sorted(failures)))
