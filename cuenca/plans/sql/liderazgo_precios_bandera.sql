-- Every change looks at all changes of the other brands in its town.
WITH kept AS (
  SELECT (upper(trim(provincia)), upper(trim(localidad))) AS pueblo, empresabandera AS bandera, idempresa, idproducto,
         idtipohorario, fecha_vigencia, max(precio) AS precio
  FROM precios_historicos_raw
  WHERE anio BETWEEN 2016 AND 2026 AND isfinite(precio) AND fecha_vigencia IS NOT NULL
    AND provincia IS NOT NULL AND localidad IS NOT NULL AND empresabandera IS NOT NULL
  GROUP BY ALL
), moves AS (
  SELECT row_number() OVER () AS cambio, * FROM (
    SELECT pueblo, bandera, idproducto, fecha_vigencia AS t,
           sign(precio - lag(precio) OVER (PARTITION BY pueblo, bandera, idempresa, idproducto, idtipohorario ORDER BY fecha_vigencia)) AS sentido
    FROM kept) WHERE sentido <> 0
), present AS (SELECT DISTINCT pueblo, bandera, idproducto FROM kept),
pairs AS (
  SELECT a.pueblo, a.idproducto, a.bandera, b.bandera AS seguidora
  FROM present a JOIN present b ON a.pueblo = b.pueblo AND a.idproducto IS NOT DISTINCT FROM b.idproducto AND a.bandera <> b.bandera
), firsts AS (
  SELECT p.idproducto, p.bandera, p.seguidora, m.cambio, min(date_diff('microsecond', m.t, f.t)) / 3.6e9 AS horas
  FROM pairs p
  LEFT JOIN moves m ON m.pueblo = p.pueblo AND m.idproducto IS NOT DISTINCT FROM p.idproducto AND m.bandera = p.bandera
  LEFT JOIN moves f ON f.pueblo = p.pueblo AND f.idproducto IS NOT DISTINCT FROM p.idproducto AND f.bandera = p.seguidora
       AND f.sentido = m.sentido AND f.t > m.t AND f.t <= m.t + INTERVAL 168 HOUR
  GROUP BY p.pueblo, p.idproducto, p.bandera, p.seguidora, m.cambio
)
SELECT idproducto, bandera, seguidora AS bandera_seguidora, count(cambio) AS n_cambios, count(horas) AS n_seguidos,
       avg(horas) AS horas_promedio
FROM firsts GROUP BY ALL
