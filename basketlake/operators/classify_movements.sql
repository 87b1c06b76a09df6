-- Movement type of each current line. Versions that tie are told apart by the measures alone.
-- DuckDB SQL over the source tables registered as views under their names.
WITH current_lines AS (
    SELECT * EXCLUDE (version_rank) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY nu_factura, nu_item_factura
            ORDER BY ts_movimiento DESC NULLS FIRST, _ingested_at DESC NULLS LAST,
                     _pipeline_run_id DESC NULLS LAST,
                     ct_facturada_signo NULLS FIRST, vr_neto_factura_posicion_signo NULLS FIRST,
                     vr_venta_soles_sin_flete NULLS FIRST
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
)
SELECT nu_factura, nu_item_factura, ct_facturada_signo, vr_neto_factura_posicion_signo,
       vr_venta_soles_sin_flete, movement_type FROM classified_lines
