-- Company share and rank per reliable month.
WITH stg AS (
    SELECT make_date(TRY_CAST(split_part(indice_tiempo, '-', 1) AS INTEGER),
                     TRY_CAST(split_part(indice_tiempo, '-', 2) AS INTEGER), 1) AS periodo,
           empresa, anio, mes, produccion_petroleo_promedio_dia_m3 AS v
    FROM produccion_petroleo_empresa
), cut AS (
    SELECT (SELECT periodo FROM (SELECT DISTINCT periodo FROM stg WHERE periodo IS NOT NULL)
            ORDER BY periodo DESC LIMIT 1 OFFSET 1) AS c
), r AS (SELECT stg.* FROM stg CROSS JOIN cut WHERE periodo <= cut.c)
SELECT periodo, empresa, v AS produccion_promedio_dia_m3,
       v / nullif(sum(v) OVER (PARTITION BY periodo), 0) AS participacion_pct,
       CAST(row_number() OVER (PARTITION BY periodo ORDER BY v DESC NULLS LAST,
                                empresa ASC NULLS LAST, anio ASC NULLS LAST, mes ASC NULLS LAST) AS BIGINT) AS ranking_periodo
FROM r
