-- Directed cross-sell rules passing the default minimums.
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
basket AS (SELECT DISTINCT nu_factura, cd_numero_material FROM sale_lines),
invoice_total AS (SELECT count(DISTINCT nu_factura) AS n FROM basket),
product_count AS (
    SELECT cd_numero_material AS product, count(*) AS c FROM basket
    WHERE cd_numero_material IS NOT NULL GROUP BY 1
),
together AS (
    SELECT a.cd_numero_material AS product_a, b.cd_numero_material AS product_b, count(*) AS t
    FROM basket a JOIN basket b ON a.nu_factura = b.nu_factura
    WHERE a.cd_numero_material < b.cd_numero_material
    GROUP BY 1, 2
),
pairs AS (
    SELECT product_a, product_b, CAST(t AS BIGINT) AS invoices_together,
        CAST(t AS DOUBLE) / n AS support,
        CAST(t AS DOUBLE) / ca.c AS confidence_a_to_b,
        CAST(t AS DOUBLE) / cb.c AS confidence_b_to_a,
        (CAST(t AS DOUBLE) / n) / ((ca.c / CAST(n AS DOUBLE)) * (cb.c / CAST(n AS DOUBLE))) AS lift
    FROM together
    JOIN product_count ca ON ca.product = product_a
    JOIN product_count cb ON cb.product = product_b
    CROSS JOIN invoice_total
),
eligible AS (
    SELECT * FROM pairs WHERE invoices_together >= 2 AND support >= 0.0001 AND lift >= 1.0
),
rules AS (
    SELECT * FROM (
        SELECT product_a AS supporting_product_id, product_b AS recommended_product_id,
               invoices_together, support, confidence_a_to_b AS confidence, lift FROM eligible
        UNION ALL
        SELECT product_b, product_a, invoices_together, support, confidence_b_to_a, lift FROM eligible
    ) WHERE confidence >= 0.01
)
SELECT * FROM rules
