WITH reports AS (
  SELECT idempresa, idproducto, idtipohorario, fecha_vigencia, max(precio) AS precio
  FROM precios_historicos_raw
  WHERE anio BETWEEN 2016 AND 2026 AND isfinite(precio) AND fecha_vigencia IS NOT NULL
  GROUP BY ALL
), brent AS (
  SELECT observation_date, CAST(DCOILBRENTEU AS DOUBLE) AS usd FROM precio_brent
  WHERE regexp_full_match(DCOILBRENTEU, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
), priced AS (
  SELECT r.*, observation_date AS brent_fecha, usd
  FROM reports r ASOF LEFT JOIN brent b ON CAST(r.fecha_vigencia AS DATE) >= b.observation_date
)
SELECT idempresa, idproducto, idtipohorario, fecha_vigencia, precio, brent_fecha, usd AS precio_usd_barril,
       (precio - lag(precio) OVER s) / nullif(lag(precio) OVER s, 0) AS variacion_precio,
       (usd - lag(usd) OVER s) / nullif(lag(usd) OVER s, 0) AS variacion_brent
FROM priced
WINDOW s AS (PARTITION BY idempresa, idproducto, idtipohorario ORDER BY fecha_vigencia)
