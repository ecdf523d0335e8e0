-- Daily Brent change against the previous different price (one sorted pass).
WITH s AS (
    SELECT observation_date AS fecha, CAST(DCOILBRENTEU AS DOUBLE) AS p FROM precio_brent
    WHERE regexp_full_match(DCOILBRENTEU, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(TRY_CAST(DCOILBRENTEU AS DOUBLE))
), c AS (
    SELECT *, CASE WHEN lag(p) OVER (ORDER BY fecha) IS DISTINCT FROM p
                    AND lag(p) OVER (ORDER BY fecha) IS NOT NULL THEN lag(p) OVER (ORDER BY fecha) END AS chg_prev,
              row_number() OVER (ORDER BY fecha) AS rn
    FROM s
), r AS (
    SELECT *, 1 + count(chg_prev) OVER (ORDER BY fecha ROWS UNBOUNDED PRECEDING) AS racha_id,
           last_value(chg_prev IGNORE NULLS) OVER (ORDER BY fecha ROWS UNBOUNDED PRECEDING) AS precio_anterior
    FROM c
)
SELECT fecha, p AS precio_usd_barril, CAST(racha_id AS BIGINT) AS racha_id, precio_anterior,
       (p - precio_anterior) / nullif(precio_anterior, 0) AS variacion
FROM r
