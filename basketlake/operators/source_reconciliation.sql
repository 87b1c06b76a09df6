-- Lines on which the lake's current lines and the sales source disagree.
-- DuckDB SQL over the source tables registered as views under their names.
WITH current_lines AS (
    SELECT * EXCLUDE (version_rank) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY nu_factura, nu_item_factura
            ORDER BY ts_movimiento DESC NULLS FIRST, _ingested_at DESC NULLS LAST,
                     _pipeline_run_id DESC NULLS LAST,
                     nu_documento_ventas NULLS FIRST, nu_item_doc_ventas NULLS FIRST, fc_movimiento NULLS FIRST,
                     cd_solicitante NULLS FIRST, cd_destinatario_mercancia NULLS FIRST, cd_numero_material NULLS FIRST,
                     cd_centro NULLS FIRST, cd_deposito NULLS FIRST, cd_oficina_ventas NULLS FIRST,
                     cd_zona_ventas NULLS FIRST, cd_grupo_vendedores NULLS FIRST, cd_grupo_clientes NULLS FIRST,
                     cd_organizacion_ventas NULLS FIRST, cd_canal_distribucion NULLS FIRST, cd_unidad_venta NULLS FIRST,
                     ct_facturada_signo NULLS FIRST, vr_neto_factura_posicion_signo NULLS FIRST, vr_venta_soles_sin_flete NULLS FIRST,
                     _source_system NULLS FIRST, _source_table NULLS FIRST, _extract_type NULLS FIRST,
                     _watermark_value NULLS FIRST
        ) AS version_rank
        FROM invoice_lines
    ) WHERE version_rank = 1
),
lake AS (
    SELECT nu_factura, nu_item_factura, fc_movimiento, ts_movimiento, vr_venta_soles_sin_flete, row(nu_documento_ventas, nu_item_doc_ventas, fc_movimiento, ts_movimiento,
        cd_solicitante, cd_destinatario_mercancia, cd_numero_material, cd_centro,
        cd_deposito, cd_oficina_ventas, cd_zona_ventas, cd_grupo_vendedores,
        cd_grupo_clientes, cd_organizacion_ventas, cd_canal_distribucion, cd_unidad_venta,
        ct_facturada_signo, vr_neto_factura_posicion_signo, vr_venta_soles_sin_flete) AS rest
    FROM current_lines
),
source AS (
    SELECT nu_factura, nu_item_factura, ts_movimiento, vr_venta_soles_sin_flete, row(nu_documento_ventas, nu_item_doc_ventas, fc_movimiento, ts_movimiento,
        cd_solicitante, cd_destinatario_mercancia, cd_numero_material, cd_centro,
        cd_deposito, cd_oficina_ventas, cd_zona_ventas, cd_grupo_vendedores,
        cd_grupo_clientes, cd_organizacion_ventas, cd_canal_distribucion, cd_unidad_venta,
        ct_facturada_signo, vr_neto_factura_posicion_signo, vr_venta_soles_sin_flete) AS rest
    FROM sales_source
    QUALIFY row_number() OVER (PARTITION BY nu_factura, nu_item_factura ORDER BY ts_movimiento DESC NULLS FIRST,
        nu_documento_ventas NULLS FIRST, nu_item_doc_ventas NULLS FIRST, fc_movimiento NULLS FIRST, cd_solicitante NULLS FIRST, cd_destinatario_mercancia NULLS FIRST, cd_numero_material NULLS FIRST, cd_centro NULLS FIRST, cd_deposito NULLS FIRST, cd_oficina_ventas NULLS FIRST, cd_zona_ventas NULLS FIRST, cd_grupo_vendedores NULLS FIRST, cd_grupo_clientes NULLS FIRST, cd_organizacion_ventas NULLS FIRST, cd_canal_distribucion NULLS FIRST, cd_unidad_venta NULLS FIRST, ct_facturada_signo NULLS FIRST, vr_neto_factura_posicion_signo NULLS FIRST, vr_venta_soles_sin_flete NULLS FIRST) = 1
)
SELECT * FROM (
    SELECT coalesce(l.nu_factura, s.nu_factura) AS nu_factura, coalesce(l.nu_item_factura, s.nu_item_factura) AS nu_item_factura,
        CASE
            WHEN l.nu_factura IS NULL THEN 'missing_in_lake'
            WHEN s.nu_factura IS NULL THEN CASE WHEN l.fc_movimiento >= DATE '2025-01-01' THEN 'deleted_in_source' END
            WHEN l.rest IS DISTINCT FROM s.rest THEN 'different'
        END AS status,
        l.ts_movimiento AS lake_ts, s.ts_movimiento AS source_ts,
        l.vr_venta_soles_sin_flete AS lake_revenue, s.vr_venta_soles_sin_flete AS source_revenue
    FROM lake l FULL JOIN source s ON l.nu_factura = s.nu_factura AND l.nu_item_factura = s.nu_item_factura
) WHERE status IS NOT NULL
