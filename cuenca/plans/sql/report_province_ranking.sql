-- Share and rank of each province in the latest reliable month.
WITH stg AS (
    SELECT make_date(TRY_CAST(split_part(indice_tiempo, '-', 1) AS INTEGER),
                     TRY_CAST(split_part(indice_tiempo, '-', 2) AS INTEGER), 1) AS periodo,
           provincia, anio, mes, produccion_petroleo_promedio_dia_m3 AS produccion_promedio_dia_m3
    FROM produccion_petroleo WHERE provincia <> 'Estado Nacional'
), cut AS (
    SELECT (SELECT periodo FROM (SELECT DISTINCT periodo FROM stg WHERE periodo IS NOT NULL)
            ORDER BY periodo DESC LIMIT 1 OFFSET 1) AS c
)
, m AS (SELECT stg.* FROM stg CROSS JOIN cut WHERE periodo = cut.c)
SELECT periodo, provincia, produccion_promedio_dia_m3,
       produccion_promedio_dia_m3 / nullif(sum(produccion_promedio_dia_m3) OVER (), 0) AS participacion_pct,
       CAST(row_number() OVER (ORDER BY produccion_promedio_dia_m3 DESC NULLS LAST,
                                provincia ASC NULLS LAST, anio ASC NULLS LAST, mes ASC NULLS LAST) AS BIGINT) AS ranking_periodo
FROM m
