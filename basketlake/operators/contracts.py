"""Versioned column contracts of the lake and audits of published tables.

A contract maps every column of a dataset to a logical type. A frame passes
when it has exactly the contract's columns (order ignored) and each column's
Spark type is accepted for its logical type; a column whose values are all
null matches any type. All problems are reported together.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlake import schemas
from basketlake.functions.columns import MOVEMENT_TYPES
from basketlake.operators.quality import DataQualityError, duplicate_key_count, orphan_key_count

CONTRACT_VERSION = "2.0.0"

# Columns whose logical type is wider than the stored Spark type implies.
LOGICAL_OVERRIDES = {("gold", "customer_360", "recommended_products_count"): "number"}

PROBLEM_SCHEMA = "column string, problem string, expected string, actual string"


class DataContractError(DataQualityError):
    """A frame does not match the contract of its layer and dataset."""


#: Spark types of each logical type; the first logical type that holds a Spark type names it.
LOGICAL_TYPES: dict[str, tuple[type, ...]] = {
    "string": (T.StringType, T.CharType, T.VarcharType),
    "integer": (T.IntegralType,),
    "number": (T.NumericType,),
    "boolean": (T.BooleanType,),
    "timestamp": (T.TimestampType, T.TimestampNTZType),
    "date": (T.DateType, T.TimestampType, T.TimestampNTZType),
    "array": (T.ArrayType,),
}


def logical_type(data_type: T.DataType) -> str:
    for name, spark_types in LOGICAL_TYPES.items():
        if isinstance(data_type, spark_types):
            return name
    raise ValueError(f"no logical type for {data_type.simpleString()}")


def accepts(expected: str, data_type: T.DataType) -> bool:
    """Whether a Spark type satisfies a logical type."""
    return isinstance(data_type, LOGICAL_TYPES[expected])


def load_contract(layer: str, dataset: str) -> dict[str, str]:
    """Column -> logical type for one dataset; unknown layers or datasets raise."""
    if layer not in schemas.LAYOUTS:
        raise DataContractError(f"unknown layer: {layer!r}")
    if dataset not in schemas.LAYOUTS[layer]:
        raise DataContractError(f"unknown dataset {dataset!r} in layer {layer!r}")
    return {
        field.name: LOGICAL_OVERRIDES.get((layer, dataset, field.name), logical_type(field.dataType))
        for field in schemas.layout(layer, dataset).fields
    }


def contract_validate(frame: DataFrame, layer: str, dataset: str) -> DataFrame:
    """Problems of ``frame`` against its contract: (column, problem, expected, actual).

    Type mismatches are excused for all-null columns; those columns are
    checked together with one aggregate over the frame.
    """
    spark = frame.sparkSession
    contract = load_contract(layer, dataset)
    actual = {f.name: f.dataType for f in frame.schema.fields}
    problems = [(c, "missing", t, None) for c, t in contract.items() if c not in actual]
    problems += [
        (c, "unexpected", None, actual[c].simpleString()) for c in actual if c not in contract
    ]
    mistyped = [c for c, t in contract.items() if c in actual and not accepts(t, actual[c])]
    if mistyped:
        filled = frame.agg(*[F.count(F.col(c)).alias(c) for c in mistyped]).first()
        problems += [
            (c, "wrong_type", contract[c], actual[c].simpleString()) for c in mistyped if filled[c] > 0
        ]
    return spark.createDataFrame(problems, PROBLEM_SCHEMA)


def validate_frame(frame: DataFrame, layer: str, dataset: str) -> None:
    """Raising form: one error naming every problem."""
    problems = contract_validate(frame, layer, dataset).collect()
    if problems:
        detail = "; ".join(
            f"{p['problem']} {p['column']} (expected {p['expected']}, got {p['actual']})"
            for p in problems
        )
        raise DataContractError(f"{layer}.{dataset} breaks its contract: {detail}")


def validate_frames(frames: Mapping[str, DataFrame], layer: str) -> None:
    errors = []
    for name, frame in frames.items():
        try:
            validate_frame(frame, layer, name)
        except DataContractError as error:
            errors.append(str(error))
    if errors:
        raise DataContractError(" | ".join(errors))


AUDIT_COLUMNS = ["check", "dataset", "rule", "violations"]


def contract_audit(silver: Mapping[str, DataFrame], gold: Mapping[str, DataFrame]) -> DataFrame:
    """Audit published Silver and Gold tables against the rules their contracts declare.

    Key uniqueness of all nine datasets, the fact's three foreign keys, the
    allowed movement types, and recommendations with nulls or of products the
    customer already bought in a sale.
    """
    parts = []
    for layer, frames in (("silver", silver), ("gold", gold)):
        for name, frame in frames.items():
            key = list(schemas.key_of(layer, name))
            parts.append(
                duplicate_key_count(frame, key).select(
                    F.lit("unique_key").alias("check"),
                    F.lit(name).alias("dataset"),
                    F.lit(",".join(key)).alias("rule"),
                    F.col("duplicate_keys").alias("violations"),
                )
            )
    fact = silver["fact_sales"]
    for column, dimension, dimension_key in (
        ("cd_solicitante", "dim_client", "cd_numero_cliente"),
        ("cd_destinatario_mercancia", "dim_recipient", "cd_destinatario_mercancia"),
        ("cd_numero_material", "dim_product", "cd_numero_material"),
    ):
        parts.append(
            orphan_key_count(fact, column, silver[dimension], dimension_key).select(
                F.lit("foreign_key").alias("check"),
                F.lit("fact_sales").alias("dataset"),
                F.lit(column).alias("rule"),
                F.col("orphan_keys").alias("violations"),
            )
        )
    parts.append(
        fact.agg(
            F.lit("allowed_values").alias("check"),
            F.lit("fact_sales").alias("dataset"),
            F.lit("movement_type").alias("rule"),
            F.count_if(
                F.col("movement_type").isNotNull() & ~F.col("movement_type").isin(*MOVEMENT_TYPES)
            ).alias("violations"),
        )
    )
    recs = gold["cross_sell_recommendations"]
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in recs.columns])
    parts.append(
        recs.agg(
            F.lit("not_null").alias("check"),
            F.lit("cross_sell_recommendations").alias("dataset"),
            F.lit("all_columns").alias("rule"),
            F.count_if(any_null).alias("violations"),
        )
    )
    bought = fact.where(F.col("movement_type") == "sale").select(
        F.col("cd_solicitante").alias("customer_id"),
        F.col("cd_numero_material").alias("recommended_product_id"),
    )
    parts.append(
        recs.join(bought, ["customer_id", "recommended_product_id"], "left_semi").agg(
            F.lit("not_owned").alias("check"),
            F.lit("cross_sell_recommendations").alias("dataset"),
            F.lit("recommended_product_id").alias("rule"),
            F.count(F.lit(1)).alias("violations"),
        )
    )
    return reduce(DataFrame.unionByName, [p.select(*AUDIT_COLUMNS) for p in parts]).select(
        "check", "dataset", "rule", F.col("violations").cast("bigint")
    )
