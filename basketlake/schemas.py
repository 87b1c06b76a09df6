"""Column layouts of the sources and of the three lake layers.

Every table the library reads or writes has a fixed layout declared here as a
Spark DDL string. Readers pass these schemas explicitly (no inference), and
the contract check compares a DataFrame against the logical types derived from
them (see ``basketlake.operators.contracts``).
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Lineage columns stamped on every Bronze dataset by the load job.
LINEAGE_DDL = (
    "_ingested_at timestamp, _pipeline_run_id string, _source_system string, "
    "_source_table string, _extract_type string, _watermark_value string"
)
LINEAGE_COLUMNS = [
    "_ingested_at",
    "_pipeline_run_id",
    "_source_system",
    "_source_table",
    "_extract_type",
    "_watermark_value",
]

PARTY_ATTRIBUTES_DDL = (
    "nm_nombre_1 string, nm_cliente_2 string, ds_ciudad string, cd_region string, "
    "cd_pais string, ds_direccion string, cd_latitud double, cd_longitud double, "
    "ds_barrio string, cd_cnpj string"
)

CLIENTES_DDL = "cd_numero_cliente string, " + PARTY_ATTRIBUTES_DDL
DESTINATARIOS_DDL = "cd_destinatario_mercancia string, " + PARTY_ATTRIBUTES_DDL
PRODUCTOS_DDL = (
    "cd_numero_material string, ds_texto_breve_material string, cd_tipo_material string, "
    "cd_grupo_mercancias string, cd_unidad_medida_basica string, ct_peso_bruto double, "
    "ct_peso_liquido double, ct_volumen double, cd_jerarquia_productos string, nm_marca string"
)
JERARQUIA_DDL = (
    "cd_numero_material string, cd_jerarquia_completa string, "
    "cd_jerarquia_nivel_1 string, ds_jerarquia_nivel_1 string, "
    "cd_jerarquia_nivel_2 string, ds_jerarquia_nivel_2 string, "
    "cd_jerarquia_nivel_3 string, ds_jerarquia_nivel_3 string, "
    "cd_jerarquia_nivel_4 string, ds_jerarquia_nivel_4 string, "
    "cd_jerarquia_nivel_5 string, ds_jerarquia_nivel_5 string"
)
# The 21 columns of a sales line as the source system holds it.
VENTAS_DDL = (
    "nu_factura string, nu_item_factura bigint, nu_documento_ventas string, "
    "nu_item_doc_ventas bigint, fc_movimiento date, ts_movimiento timestamp_ntz, "
    "cd_solicitante string, cd_destinatario_mercancia string, cd_numero_material string, "
    "cd_centro string, cd_deposito string, cd_oficina_ventas string, cd_zona_ventas string, "
    "cd_grupo_vendedores string, cd_grupo_clientes string, cd_organizacion_ventas string, "
    "cd_canal_distribucion string, cd_unidad_venta string, ct_facturada_signo double, "
    "vr_neto_factura_posicion_signo double, vr_venta_soles_sin_flete double"
)
FERIADOS_DDL = (
    "date date, localName string, name string, countryCode string, global boolean, "
    "counties array<string>"
)
HOLIDAY_RESPONSES_DDL = (
    "country_code string, year bigint, request_url string, fetched_at timestamp, "
    "http_status bigint, body string"
)
CURSOR_LOG_DDL = "pipeline_name string, last_processed_at timestamp_ntz, updated_at timestamp"

DIM_CALENDAR_DDL = (
    "date timestamp_ntz, year bigint, month bigint, day bigint, day_of_week string, "
    "is_weekend boolean, holiday_name string, is_holiday boolean"
)
FACT_SALES_DDL = (
    "nu_factura string, nu_item_factura bigint, nu_documento_ventas string, "
    "nu_item_doc_ventas bigint, fc_movimiento timestamp_ntz, ts_movimiento timestamp_ntz, "
    "cd_solicitante string, cd_destinatario_mercancia string, cd_numero_material string, "
    "cd_centro string, cd_deposito string, cd_oficina_ventas string, cd_zona_ventas string, "
    "cd_grupo_vendedores string, cd_grupo_clientes string, cd_organizacion_ventas string, "
    "cd_canal_distribucion string, cd_unidad_venta string, ct_facturada_signo double, "
    "vr_neto_factura_posicion_signo double, vr_venta_soles_sin_flete double, "
    "movement_type string, client_nm_nombre_1 string, client_nm_cliente_2 string, "
    "client_ds_ciudad string, client_cd_region string, client_cd_pais string, "
    "recipient_nm_nombre_1 string, recipient_nm_cliente_2 string, recipient_ds_ciudad string, "
    "recipient_cd_region string, recipient_cd_pais string, "
    "product_ds_texto_breve_material string, product_cd_tipo_material string, "
    "product_cd_grupo_mercancias string, product_nm_marca string, "
    "product_cd_jerarquia_nivel_1 string, product_ds_jerarquia_nivel_1 string, "
    "product_cd_jerarquia_nivel_2 string, product_ds_jerarquia_nivel_2 string, "
    "product_cd_jerarquia_nivel_3 string, product_ds_jerarquia_nivel_3 string, "
    "is_weekend boolean, is_holiday boolean, holiday_name string, " + LINEAGE_DDL
)
SALES_SUMMARY_DDL = (
    "date timestamp_ntz, customer_id string, product_id string, category string, "
    "quantity double, revenue double, invoice_count bigint"
)
PRODUCT_PAIRS_DDL = (
    "product_a string, product_b string, invoices_together bigint, support double, "
    "confidence_a_to_b double, confidence_b_to_a double, lift double"
)
RECOMMENDATIONS_DDL = (
    "customer_id string, recommended_product_id string, recommendation_rank bigint, "
    "score double, supporting_product_id string, support double, confidence double, "
    "lift double, generated_at timestamp"
)
CUSTOMER_360_DDL = (
    "customer_id string, first_purchase_date timestamp_ntz, last_purchase_date timestamp_ntz, "
    "invoice_count bigint, products_purchased bigint, total_quantity double, "
    "total_revenue double, average_invoice_value double, recommended_products_count bigint"
)

# Layout and key of every dataset of every layer: layer -> dataset -> (DDL, key).
LAYOUTS: dict[str, dict[str, tuple[str, tuple[str, ...]]]] = {
    "bronze": {
        "clientes": (CLIENTES_DDL + ", " + LINEAGE_DDL, ("cd_numero_cliente",)),
        "destinatarios": (DESTINATARIOS_DDL + ", " + LINEAGE_DDL, ("cd_destinatario_mercancia",)),
        "productos": (PRODUCTOS_DDL + ", " + LINEAGE_DDL, ("cd_numero_material",)),
        "jerarquia": (JERARQUIA_DDL + ", " + LINEAGE_DDL, ("cd_numero_material",)),
        "ventas": (VENTAS_DDL + ", " + LINEAGE_DDL, ("nu_factura", "nu_item_factura")),
        "feriados": (FERIADOS_DDL + ", " + LINEAGE_DDL, ("date", "name")),
    },
    "silver": {
        "dim_client": (CLIENTES_DDL, ("cd_numero_cliente",)),
        "dim_recipient": (DESTINATARIOS_DDL, ("cd_destinatario_mercancia",)),
        "dim_product": (
            PRODUCTOS_DDL + ", " + JERARQUIA_DDL.split(", ", 1)[1],
            ("cd_numero_material",),
        ),
        "dim_calendar": (DIM_CALENDAR_DDL, ("date",)),
        "fact_sales": (FACT_SALES_DDL, ("nu_factura", "nu_item_factura")),
    },
    "gold": {
        "sales_summary": (SALES_SUMMARY_DDL, ("date", "customer_id", "product_id", "category")),
        "product_pairs": (PRODUCT_PAIRS_DDL, ("product_a", "product_b")),
        "cross_sell_recommendations": (
            RECOMMENDATIONS_DDL,
            ("customer_id", "recommended_product_id"),
        ),
        "customer_360": (CUSTOMER_360_DDL, ("customer_id",)),
    },
}

# Source tables of a load run, by the dataset name they land under in Bronze.
SOURCE_DDL = {
    "clientes": CLIENTES_DDL,
    "destinatarios": DESTINATARIOS_DDL,
    "productos": PRODUCTOS_DDL,
    "jerarquia": JERARQUIA_DDL,
    "ventas": VENTAS_DDL,
}


def struct(ddl: str) -> StructType:
    """Parse a DDL column list into a ``StructType``."""
    return StructType.fromDDL(ddl)


def columns(ddl: str) -> list[str]:
    """Column names of a DDL list (the layouts here have no nested commas)."""
    return [part.strip().split(" ", 1)[0] for part in ddl.split(",")]


def layout(layer: str, dataset: str) -> StructType:
    """The stored schema of one dataset; unknown names raise ``KeyError``."""
    return struct(LAYOUTS[layer][dataset][0])


def key_of(layer: str, dataset: str) -> tuple[str, ...]:
    return LAYOUTS[layer][dataset][1]


VENTAS_COLUMNS = columns(VENTAS_DDL)
BRONZE_VENTAS_COLUMNS = VENTAS_COLUMNS + LINEAGE_COLUMNS
