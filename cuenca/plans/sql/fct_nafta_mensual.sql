-- Monthly mean regular-petrol price over all reports, twelve-row change.
WITH m AS (
    SELECT make_date(CAST(anio AS INTEGER), CAST(mes AS INTEGER), 1) AS periodo, avg(precio) AS x
    FROM precios_historicos_raw
    WHERE anio BETWEEN 2016 AND 2026 AND idproducto = 2
    GROUP BY 1
), l AS (
    SELECT periodo, x, lag(x, 12) OVER (ORDER BY periodo ASC NULLS FIRST) AS y FROM m
)
SELECT md5(coalesce(CAST(periodo AS VARCHAR), chr(30))) AS nafta_mensual_id, periodo,
       x AS precio_promedio_ars_litro, (x - y) / nullif(y, 0) AS variacion_interanual_pct,
       periodo = (SELECT max(periodo) FROM m) AS es_ultimo_periodo
FROM l
