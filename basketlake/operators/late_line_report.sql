-- Source lines at or behind the committed cursor whose version Bronze never got.
-- DuckDB SQL over the source tables registered as views under their names.
WITH committed AS (SELECT max(last_processed_at) AS c FROM load_cursor WHERE pipeline_name = 'sales_load')
SELECT nu_factura, nu_item_factura, fc_movimiento, ts_movimiento, cd_solicitante, cd_numero_material,
       vr_venta_soles_sin_flete, c AS committed_cursor,
       (nu_factura, nu_item_factura) IN (SELECT (nu_factura, nu_item_factura) FROM invoice_lines) AS other_version_landed
FROM sales_source s CROSS JOIN committed
WHERE c IS NOT NULL AND (ts_movimiento IS NULL OR ts_movimiento <= c)
  AND NOT EXISTS (
      SELECT 1 FROM invoice_lines i
      WHERE i.nu_factura = s.nu_factura AND i.nu_item_factura = s.nu_item_factura
        AND i.ts_movimiento IS NOT DISTINCT FROM s.ts_movimiento
  )
