-- Reports per province by months between the effective month and the report month.
WITH h AS (
    SELECT array_to_string(list_transform(
               regexp_extract_all(provincia, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
               lambda t: upper(t[1]) || lower(t[2:])), '') AS provincia,
           CAST((anio - year(fecha_vigencia)) * 12 + mes - month(fecha_vigencia) AS BIGINT) AS rezago_meses
    FROM precios_historicos_raw
    WHERE anio BETWEEN 2016 AND 2026 AND mes IS NOT NULL AND fecha_vigencia IS NOT NULL
)
SELECT provincia, rezago_meses, count(*) AS n_reportes,
       count(*) / sum(count(*)) OVER (PARTITION BY provincia) AS participacion
FROM h GROUP BY 1, 2
