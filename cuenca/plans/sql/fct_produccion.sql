-- Province output with key, reliability flags, share and rank.
WITH stg AS (
    SELECT make_date(TRY_CAST(split_part(indice_tiempo, '-', 1) AS INTEGER),
                     TRY_CAST(split_part(indice_tiempo, '-', 2) AS INTEGER), 1) AS periodo,
           anio, mes, provincia, produccion_petroleo_promedio_dia_m3 AS produccion_promedio_dia_m3
    FROM produccion_petroleo WHERE provincia <> 'Estado Nacional'
), cut AS (
    SELECT (SELECT periodo FROM (SELECT DISTINCT periodo FROM stg WHERE periodo IS NOT NULL)
            ORDER BY periodo DESC LIMIT 1 OFFSET 1) AS c
)
SELECT md5(concat_ws(chr(31), coalesce(CAST(periodo AS VARCHAR), chr(30)),
                     coalesce(provincia, chr(30)))) AS produccion_id,
       periodo, anio, mes, provincia, produccion_promedio_dia_m3,
       periodo = cut.c AS es_ultimo_periodo_confiable,
       periodo <= cut.c AS es_periodo_confiable,
       produccion_promedio_dia_m3
         / nullif(sum(produccion_promedio_dia_m3) OVER (PARTITION BY periodo), 0) AS participacion_pct,
       CAST(row_number() OVER (PARTITION BY periodo ORDER BY produccion_promedio_dia_m3 DESC NULLS LAST,
                                provincia ASC NULLS LAST, anio ASC NULLS LAST, mes ASC NULLS LAST) AS BIGINT) AS ranking_periodo
FROM stg CROSS JOIN cut
