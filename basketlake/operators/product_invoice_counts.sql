-- Sale invoices per product and in total.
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
typed_lines AS (
    SELECT * REPLACE (
        CAST(CAST(fc_movimiento AS DATE) AS TIMESTAMP) AS fc_movimiento,
        CASE WHEN isnan(ct_facturada_signo) THEN NULL ELSE ct_facturada_signo END AS ct_facturada_signo,
        CASE WHEN isnan(vr_neto_factura_posicion_signo) THEN NULL ELSE vr_neto_factura_posicion_signo END AS vr_neto_factura_posicion_signo,
        CASE WHEN isnan(vr_venta_soles_sin_flete) THEN NULL ELSE vr_venta_soles_sin_flete END AS vr_venta_soles_sin_flete
    )
    FROM current_lines
),
classified_lines AS (
    SELECT *,
        CASE
            WHEN coalesce(ct_facturada_signo < 0, false) OR coalesce(vr_neto_factura_posicion_signo < 0, false)
                 OR coalesce(vr_venta_soles_sin_flete < 0, false) THEN 'return'
            WHEN coalesce(ct_facturada_signo = 0, false) OR coalesce(vr_neto_factura_posicion_signo = 0, false)
                 OR coalesce(vr_venta_soles_sin_flete = 0, false) THEN 'zero_value'
            ELSE 'sale'
        END AS movement_type
    FROM typed_lines
),
sale_lines AS (SELECT * FROM classified_lines WHERE movement_type = 'sale'),
basket AS (SELECT DISTINCT nu_factura, cd_numero_material FROM sale_lines)
SELECT cd_numero_material AS product_id, CAST(count(*) AS BIGINT) AS product_invoices,
       CAST((SELECT count(DISTINCT nu_factura) FROM basket) AS BIGINT) AS total_invoices
FROM basket WHERE cd_numero_material IS NOT NULL GROUP BY 1
