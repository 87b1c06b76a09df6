-- Products joined to their hierarchy.
-- DuckDB SQL over the source tables registered as views under their names.
WITH dim_product AS (
    SELECT m.*, h.* EXCLUDE (cd_numero_material)
    FROM materials m JOIN material_hierarchy h USING (cd_numero_material)
)
SELECT * FROM dim_product
