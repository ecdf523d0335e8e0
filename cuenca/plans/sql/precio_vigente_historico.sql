-- Latest reported price per station, product and tariff.
WITH s AS (
    SELECT idempresa, idproducto, idtipohorario, fecha_vigencia, precio
    FROM precios_historicos_raw
    WHERE anio BETWEEN 2016 AND 2026 AND precio IS NOT NULL AND fecha_vigencia IS NOT NULL
), g AS (
    SELECT idempresa, idproducto, idtipohorario, max(fecha_vigencia) AS fecha_vigencia,
           CAST(count(*) AS BIGINT) AS n_reportes
    FROM s GROUP BY ALL
)
SELECT g.idempresa, g.idproducto, g.idtipohorario, g.fecha_vigencia,
       (SELECT max(s.precio) FROM s
        WHERE s.idempresa IS NOT DISTINCT FROM g.idempresa AND s.idproducto IS NOT DISTINCT FROM g.idproducto
          AND s.idtipohorario IS NOT DISTINCT FROM g.idtipohorario AND s.fecha_vigencia = g.fecha_vigencia) AS precio,
       g.n_reportes
FROM g
