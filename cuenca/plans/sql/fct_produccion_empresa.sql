-- Company output with key and reliability flags (cut-off over the whole table).
WITH stg AS (
    SELECT make_date(TRY_CAST(split_part(indice_tiempo, '-', 1) AS INTEGER),
                     TRY_CAST(split_part(indice_tiempo, '-', 2) AS INTEGER), 1) AS periodo,
           anio, mes, empresa, produccion_petroleo_promedio_dia_m3 AS produccion_promedio_dia_m3
    FROM produccion_petroleo_empresa
), cut AS (
    SELECT (SELECT periodo FROM (SELECT DISTINCT periodo FROM stg WHERE periodo IS NOT NULL)
            ORDER BY periodo DESC LIMIT 1 OFFSET 1) AS c
)
SELECT md5(concat_ws(chr(31), coalesce(CAST(periodo AS VARCHAR), chr(30)),
                     coalesce(empresa, chr(30)))) AS produccion_empresa_id,
       periodo, anio, mes, empresa, produccion_promedio_dia_m3,
       periodo = cut.c AS es_ultimo_periodo_confiable,
       periodo <= cut.c AS es_periodo_confiable
FROM stg CROSS JOIN cut
