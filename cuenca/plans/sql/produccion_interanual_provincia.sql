-- Year-over-year change of each province's monthly output.
WITH m AS (
    SELECT provincia,
           make_date(TRY_CAST(split_part(indice_tiempo, '-', 1) AS INTEGER),
                     TRY_CAST(split_part(indice_tiempo, '-', 2) AS INTEGER), 1) AS periodo,
           avg(produccion_petroleo_promedio_dia_m3) AS x
    FROM produccion_petroleo WHERE provincia <> 'Estado Nacional'
    GROUP BY 1, 2 HAVING periodo IS NOT NULL
), l AS (SELECT *, lag(x, 12) OVER (PARTITION BY provincia ORDER BY periodo) AS y FROM m)
SELECT provincia, periodo, x AS produccion, (x - y) / nullif(y, 0) AS variacion_interanual_pct FROM l
