-- Output per reliable month and province.
WITH stg AS (
    SELECT make_date(TRY_CAST(split_part(indice_tiempo, '-', 1) AS INTEGER),
                     TRY_CAST(split_part(indice_tiempo, '-', 2) AS INTEGER), 1) AS periodo,
           provincia, produccion_petroleo_promedio_dia_m3 AS produccion_promedio_dia_m3
    FROM produccion_petroleo WHERE provincia <> 'Estado Nacional'
), cut AS (
    SELECT (SELECT periodo FROM (SELECT DISTINCT periodo FROM stg WHERE periodo IS NOT NULL)
            ORDER BY periodo DESC LIMIT 1 OFFSET 1) AS c
)
SELECT periodo, provincia, produccion_promedio_dia_m3 FROM stg CROSS JOIN cut WHERE periodo <= cut.c
