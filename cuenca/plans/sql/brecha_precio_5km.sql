-- All pairs of stations, by the spherical law of cosines for far and by the chord for near ones.
WITH board AS (
  SELECT idempresa, latitud, longitud, idproducto, idtipohorario, arg_max(precio, (fecha_vigencia, precio)) AS precio
  FROM precios_surtidor
  WHERE isfinite(precio) AND precio > 0 AND fecha_vigencia IS NOT NULL
    AND latitud BETWEEN -90 AND 90 AND longitud BETWEEN -180 AND 180
  GROUP BY ALL
), placed AS (
  SELECT *, cos(radians(latitud)) * cos(radians(longitud)) AS x, cos(radians(latitud)) * sin(radians(longitud)) AS y,
         sin(radians(latitud)) AS z
  FROM board
)
SELECT a.idempresa, a.latitud, a.longitud, a.idproducto, a.idtipohorario, any_value(a.precio) AS precio,
       min(b.precio) AS precio_minimo, any_value(a.precio) - min(b.precio) AS brecha, count(*) - 1 AS n_competidores
FROM placed a JOIN placed b
  ON a.idproducto IS NOT DISTINCT FROM b.idproducto AND a.idtipohorario IS NOT DISTINCT FROM b.idtipohorario
 AND 2 * 6371 * asin(sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2 + (a.z - b.z) ** 2) / 2) <= 5
GROUP BY a.idempresa, a.latitud, a.longitud, a.idproducto, a.idtipohorario
