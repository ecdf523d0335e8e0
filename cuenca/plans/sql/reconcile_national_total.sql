-- Published national total against the sum of the provinces, per month.
WITH r AS (
    SELECT make_date(TRY_CAST(split_part(indice_tiempo, '-', 1) AS INTEGER),
                     TRY_CAST(split_part(indice_tiempo, '-', 2) AS INTEGER), 1) AS periodo,
           provincia, produccion_petroleo_promedio_dia_m3 AS v
    FROM produccion_petroleo
), g AS (
    SELECT periodo,
           avg(v) FILTER (WHERE provincia = 'Estado Nacional') AS total_publicado,
           sum(v) FILTER (WHERE provincia <> 'Estado Nacional') AS total_calculado
    FROM r WHERE periodo IS NOT NULL GROUP BY periodo
)
SELECT periodo, total_publicado, total_calculado, total_publicado - total_calculado AS diferencia,
       (total_publicado - total_calculado) / nullif(total_calculado, 0) AS diferencia_pct
FROM g
