-- Reports more than ten times above or below their product's median of the month.
WITH h AS (SELECT * FROM precios_historicos_raw WHERE anio BETWEEN 2016 AND 2026 AND mes IS NOT NULL AND precio IS NOT NULL),
m AS (SELECT *, median(precio) OVER (PARTITION BY idproducto, anio, mes) AS mediana FROM h)
SELECT idempresa, idproducto, idtipohorario, fecha_vigencia, anio, mes, precio, mediana
FROM m WHERE precio > 10 * mediana OR precio < mediana / 10
