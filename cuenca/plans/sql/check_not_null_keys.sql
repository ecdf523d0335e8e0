-- Rows with a NULL id in each keyed fact table.
WITH prod AS (
    SELECT md5(concat_ws(chr(31),
               coalesce(CAST(make_date(TRY_CAST(split_part(indice_tiempo, '-', 1) AS INTEGER),
                                       TRY_CAST(split_part(indice_tiempo, '-', 2) AS INTEGER), 1) AS VARCHAR), chr(30)),
               coalesce(provincia, chr(30)))) AS k
    FROM produccion_petroleo WHERE provincia <> 'Estado Nacional'
), emp AS (
    SELECT md5(concat_ws(chr(31),
               coalesce(CAST(make_date(TRY_CAST(split_part(indice_tiempo, '-', 1) AS INTEGER),
                                       TRY_CAST(split_part(indice_tiempo, '-', 2) AS INTEGER), 1) AS VARCHAR), chr(30)),
               coalesce(empresa, chr(30)))) AS k
    FROM produccion_petroleo_empresa
), price AS (
    SELECT md5(concat_ws(chr(31),
               coalesce(CAST(idempresa AS VARCHAR), chr(30)),
               coalesce(CAST(CASE WHEN latitud = 0 THEN 0.0 ELSE latitud END AS VARCHAR), chr(30)),
               coalesce(CAST(CASE WHEN longitud = 0 THEN 0.0 ELSE longitud END AS VARCHAR), chr(30)),
               coalesce(CAST(idproducto AS VARCHAR), chr(30)),
               coalesce(CAST(idtipohorario AS VARCHAR), chr(30)),
               coalesce(CAST(fecha_vigencia AS VARCHAR), chr(30)))) AS k
    FROM precios_surtidor WHERE latitud IS NOT NULL AND longitud IS NOT NULL
), ids AS (
    SELECT 'fct_produccion' AS tabla, 'produccion_id' AS columna, k FROM prod
    UNION ALL SELECT 'fct_produccion_empresa', 'produccion_empresa_id', k FROM emp
    UNION ALL SELECT 'fct_precios_surtidor', 'precio_id', k FROM price
)
SELECT t.tabla, CAST(count(ids.k) FILTER (WHERE ids.k IS NULL) AS BIGINT) AS n_nulos
FROM (VALUES ('fct_produccion'), ('fct_produccion_empresa'), ('fct_precios_surtidor')) t(tabla)
LEFT JOIN ids ON ids.tabla = t.tabla
GROUP BY t.tabla
