-- Mean price and report count per brand, product and report month.
SELECT empresabandera AS bandera, idproducto, make_date(CAST(anio AS INTEGER), CAST(mes AS INTEGER), 1) AS periodo,
       avg(precio) AS precio_promedio, CAST(count(*) AS BIGINT) AS n_reportes
FROM precios_historicos_raw
WHERE anio BETWEEN 2016 AND 2026 AND mes BETWEEN 1 AND 12
GROUP BY 1, 2, 3
