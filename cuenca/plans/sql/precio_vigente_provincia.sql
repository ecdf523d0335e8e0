-- Mean of the stations' latest prices per jurisdiction of the catalogue and product.
WITH cat AS (
    SELECT idprovincia, provincia,
           trim(regexp_replace(replace(strip_accents(upper(trim(provincia))), '-', ' '), '\s+', ' ', 'g')) AS f
    FROM provincias
), p AS (
    SELECT *, CASE f0 WHEN 'CAPITAL FEDERAL' THEN 'CIUDAD AUTONOMA DE BUENOS AIRES'
                      WHEN 'TIERRA DEL FUEGO' THEN (SELECT min(f) FROM cat WHERE f LIKE 'TIERRA DEL FUEGO%') ELSE f0 END AS f
    FROM (SELECT *, trim(regexp_replace(replace(strip_accents(upper(trim(provincia))), '-', ' '), '\s+', ' ', 'g')) AS f0
          FROM precios_surtidor)
    WHERE latitud IS NOT NULL AND longitud IS NOT NULL AND precio IS NOT NULL AND fecha_vigencia IS NOT NULL
), s AS (
    SELECT cat.idprovincia, cat.provincia, idempresa, latitud, longitud, idproducto, idtipohorario, precio,
           row_number() OVER (PARTITION BY cat.idprovincia, idempresa, latitud, longitud, idproducto, idtipohorario
                              ORDER BY fecha_vigencia DESC, precio DESC) AS n
    FROM p LEFT JOIN cat ON cat.f = p.f
)
SELECT idprovincia, provincia, idproducto, avg(precio) AS precio_promedio,
       count(DISTINCT (idempresa, latitud, longitud)) AS n_estaciones
FROM s WHERE n = 1 GROUP BY 1, 2, 3
