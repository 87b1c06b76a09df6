"""Gold marts over sale lines: the daily sales summary and customer profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.functions.columns import is_sale, zero_if_null_sum


def sales_summary(fact: DataFrame) -> DataFrame:
    """Quantity, revenue and distinct invoices per (date, customer, product, category).

    Null keys form their own groups. The category is hierarchy level 1, or
    the merchandise group when the fact has no level-1 column at all. Lines are
    dealt out once, by date and customer: that serves counting distinct invoices
    as well, and the lines of an invoice stay side by side and compress well.
    """
    category = (
        "product_ds_jerarquia_nivel_1"
        if "product_ds_jerarquia_nivel_1" in fact.columns
        else "product_cd_grupo_mercancias"
    )
    names = {"date": "fc_movimiento", "customer_id": "cd_solicitante", "product_id": "cd_numero_material", "category": category}
    return (
        fact.where(is_sale())
        .select(*(F.col(c).alias(k) for k, c in names.items()), "ct_facturada_signo", "vr_venta_soles_sin_flete", "nu_factura")
        .repartition("date", "customer_id")
        .groupBy(*names)
        .agg(
            zero_if_null_sum("ct_facturada_signo").alias("quantity"),
            zero_if_null_sum("vr_venta_soles_sin_flete").alias("revenue"),
            F.count_distinct("nu_factura").alias("invoice_count"),
        )
    )


def customer_profiles(fact: DataFrame) -> DataFrame:
    """Lifetime purchase profile per customer from sale lines (null customers dropped)."""
    return (
        fact.where(is_sale() & F.col("cd_solicitante").isNotNull())
        .groupBy(F.col("cd_solicitante").alias("customer_id"))
        .agg(
            F.min("fc_movimiento").alias("first_purchase_date"),
            F.max("fc_movimiento").alias("last_purchase_date"),
            F.count_distinct("nu_factura").alias("invoice_count"),
            F.count_distinct("cd_numero_material").alias("products_purchased"),
            zero_if_null_sum("ct_facturada_signo").alias("total_quantity"),
            zero_if_null_sum("vr_venta_soles_sin_flete").alias("total_revenue"),
        )
        .withColumn(
            "average_invoice_value", F.try_divide(F.col("total_revenue"), F.col("invoice_count"))
        )
    )


def with_recommendation_counts(profiles: DataFrame, recs: DataFrame) -> DataFrame:
    """Profiles plus the number of recommendations each customer has (0 if none)."""
    counts = recs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_recs"))
    return profiles.join(counts, "customer_id", "left").select(
        "customer_id",
        "first_purchase_date",
        "last_purchase_date",
        F.col("invoice_count").cast("bigint"),
        F.col("products_purchased").cast("bigint"),
        "total_quantity",
        "total_revenue",
        "average_invoice_value",
        F.coalesce(F.col("_recs"), F.lit(0)).cast("bigint").alias("recommended_products_count"),
    )


def customer_360(fact: DataFrame, recs: DataFrame) -> DataFrame:
    """One profile per customer; both sides are grouped by customer, so the join reuses that partitioning."""
    return with_recommendation_counts(customer_profiles(fact), recs)
