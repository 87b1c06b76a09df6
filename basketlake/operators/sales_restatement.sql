-- Sales of each month as known on 2025-07-01 and as known now.
-- DuckDB SQL over the source tables registered as views under their names.
WITH states AS (
    SELECT 'then' AS state, * FROM invoice_lines WHERE _ingested_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
    UNION ALL
    SELECT 'now', * FROM invoice_lines
),
sales AS (
    SELECT state, nu_factura, nu_item_factura, date_trunc('month', fc_movimiento) AS month,
        CASE WHEN isnan(vr_venta_soles_sin_flete) THEN NULL ELSE vr_venta_soles_sin_flete END AS revenue
    FROM (
        SELECT * FROM states
        QUALIFY row_number() OVER (
            PARTITION BY state, nu_factura, nu_item_factura
            ORDER BY ts_movimiento DESC NULLS FIRST, _ingested_at DESC NULLS LAST, _pipeline_run_id DESC NULLS LAST,
                     fc_movimiento NULLS FIRST, ct_facturada_signo NULLS FIRST,
                     vr_neto_factura_posicion_signo NULLS FIRST, vr_venta_soles_sin_flete NULLS FIRST
        ) = 1
    )
    WHERE NOT coalesce(ct_facturada_signo <= 0, false) AND NOT coalesce(vr_neto_factura_posicion_signo <= 0, false)
      AND NOT coalesce(vr_venta_soles_sin_flete <= 0, false)
),
lines AS (
    SELECT month, nu_factura, nu_item_factura,
        count(*) FILTER (state = 'then') AS was, count(*) FILTER (state = 'now') AS is_now,
        max(revenue) FILTER (state = 'then') AS before, max(revenue) FILTER (state = 'now') AS after
    FROM sales GROUP BY ALL
)
SELECT CAST(month AS DATE) AS month, coalesce(sum(before), 0.0) AS revenue_then, coalesce(sum(after), 0.0) AS revenue_now,
    count(*) FILTER (was = 0) AS lines_added, count(*) FILTER (is_now = 0) AS lines_removed,
    count(*) FILTER (was = 1 AND is_now = 1 AND before IS DISTINCT FROM after) AS lines_changed
FROM lines GROUP BY month HAVING sum(was) > 0
