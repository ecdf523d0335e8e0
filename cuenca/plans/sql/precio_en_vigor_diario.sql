-- Every day looks up the price in force of every series.
WITH reports AS (
  SELECT idempresa, idproducto, idtipohorario, CAST(fecha_vigencia AS DATE) AS fecha,
         arg_max(precio, (fecha_vigencia, precio)) AS precio
  FROM precios_historicos_raw
  WHERE anio BETWEEN 2016 AND 2026 AND precio IS NOT NULL AND fecha_vigencia IS NOT NULL
  GROUP BY ALL
), spans AS (
  SELECT *, coalesce(lead(fecha) OVER (PARTITION BY idempresa, idproducto, idtipohorario ORDER BY fecha), DATE '9999-12-31') AS hasta
  FROM reports
), days AS (
  SELECT CAST(unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 DAY)) AS DATE) AS dia FROM reports
)
SELECT idproducto, dia AS fecha, avg(precio) AS precio_promedio, count(*) AS n_series
FROM days JOIN spans ON dia >= fecha AND dia < hasta
GROUP BY ALL
