-- Monthly mean Brent, change against twelve rows earlier, latest month flagged.
WITH s AS (
    SELECT observation_date AS fecha, CAST(DCOILBRENTEU AS DOUBLE) AS p
    FROM precio_brent
    WHERE regexp_full_match(DCOILBRENTEU, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(TRY_CAST(DCOILBRENTEU AS DOUBLE))
), m AS (
    SELECT CAST(date_trunc('month', fecha) AS DATE) AS periodo, avg(p) AS x FROM s GROUP BY 1
), l AS (
    SELECT periodo, x, lag(x, 12) OVER (ORDER BY periodo) AS y FROM m
)
SELECT md5(coalesce(CAST(periodo AS VARCHAR), chr(30))) AS brent_mensual_id, periodo,
       x AS precio_promedio_usd_barril, (x - y) / nullif(y, 0) AS variacion_interanual_pct,
       periodo = (SELECT max(periodo) FROM m) AS es_ultimo_periodo
FROM l
