-- Output, Brent and petrol per month, one row per month in any series.
WITH stg AS (
    SELECT make_date(TRY_CAST(split_part(indice_tiempo, '-', 1) AS INTEGER),
                     TRY_CAST(split_part(indice_tiempo, '-', 2) AS INTEGER), 1) AS periodo,
           produccion_petroleo_promedio_dia_m3 AS v
    FROM produccion_petroleo WHERE provincia <> 'Estado Nacional'
), cut AS (
    SELECT (SELECT periodo FROM (SELECT DISTINCT periodo FROM stg WHERE periodo IS NOT NULL)
            ORDER BY periodo DESC LIMIT 1 OFFSET 1) AS c
), prod AS (
    SELECT periodo, sum(v) AS produccion_nacional_m3_dia
    FROM stg CROSS JOIN cut WHERE periodo <= cut.c GROUP BY periodo
), brent AS (
    SELECT CAST(date_trunc('month', observation_date) AS DATE) AS periodo,
           avg(CAST(DCOILBRENTEU AS DOUBLE)) AS precio_promedio_usd_barril
    FROM precio_brent
    WHERE regexp_full_match(DCOILBRENTEU, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(TRY_CAST(DCOILBRENTEU AS DOUBLE))
    GROUP BY 1
), nafta AS (
    SELECT make_date(CAST(anio AS INTEGER), CAST(mes AS INTEGER), 1) AS periodo,
           avg(precio) AS precio_promedio_ars_litro
    FROM precios_historicos_raw
    WHERE anio BETWEEN 2016 AND 2026 AND idproducto = 2
    GROUP BY 1
), comp AS (
    SELECT periodo, produccion_nacional_m3_dia, precio_promedio_usd_barril, precio_promedio_ars_litro
    FROM prod FULL OUTER JOIN brent USING (periodo) FULL OUTER JOIN nafta USING (periodo)
)
SELECT * FROM comp
