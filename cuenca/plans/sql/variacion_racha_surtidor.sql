-- Price-change streaks per station, product and tariff (one sorted pass per series).
WITH s AS (
    SELECT idempresa, idproducto, idtipohorario, fecha_vigencia, precio
    FROM precios_historicos_raw
    WHERE anio BETWEEN 2016 AND 2026 AND precio IS NOT NULL AND fecha_vigencia IS NOT NULL
), c AS (
    SELECT *, lag(precio) OVER w AS prev, row_number() OVER w AS rn
    FROM s
    WINDOW w AS (PARTITION BY idempresa, idproducto, idtipohorario ORDER BY fecha_vigencia, precio)
), d AS (
    SELECT *, CASE WHEN rn > 1 AND prev <> precio THEN prev END AS chg_prev FROM c
), r AS (
    SELECT *, 1 + count(chg_prev) OVER w AS racha_id, last_value(chg_prev IGNORE NULLS) OVER w AS precio_anterior
    FROM d
    WINDOW w AS (PARTITION BY idempresa, idproducto, idtipohorario ORDER BY fecha_vigencia, precio
                 ROWS UNBOUNDED PRECEDING)
)
SELECT idempresa, idproducto, idtipohorario, fecha_vigencia, precio, CAST(racha_id AS BIGINT) AS racha_id,
       precio_anterior, (precio - precio_anterior) / nullif(precio_anterior, 0) AS variacion
FROM r
