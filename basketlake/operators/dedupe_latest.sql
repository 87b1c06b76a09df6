-- Latest landed version of every invoice line.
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
)
SELECT * FROM current_lines
