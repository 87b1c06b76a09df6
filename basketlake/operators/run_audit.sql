-- One summary row per landed Bronze run.
-- DuckDB SQL over the source tables registered as views under their names.
WITH runs AS (SELECT * FROM invoice_lines)
SELECT _pipeline_run_id AS run_id, min(_ingested_at) AS ingested_at, min(_extract_type) AS extract_type,
       min(_watermark_value) AS watermark_value, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (nu_factura, nu_item_factura)) AS BIGINT) AS line_keys,
       CAST(count(*) FILTER (WHERE ts_movimiento IS NULL) AS BIGINT) AS null_ts_rows,
       min(ts_movimiento) AS min_ts, max(ts_movimiento) AS max_ts
FROM runs GROUP BY 1
