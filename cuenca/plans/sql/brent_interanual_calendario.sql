-- Monthly mean Brent against the same calendar month a year earlier.
WITH m AS (
    SELECT CAST(date_trunc('month', observation_date) AS DATE) AS periodo,
           avg(CAST(DCOILBRENTEU AS DOUBLE)) AS x
    FROM precio_brent
    WHERE regexp_full_match(DCOILBRENTEU, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(TRY_CAST(DCOILBRENTEU AS DOUBLE))
    GROUP BY 1
)
SELECT a.periodo, a.x AS precio_promedio_usd_barril, (a.x - b.x) / nullif(b.x, 0) AS variacion_interanual_pct
FROM m a LEFT JOIN m b ON b.periodo = CAST(a.periodo - INTERVAL 12 MONTH AS DATE)
