-- Daily Brent prices whose text is a finite decimal number.
SELECT observation_date AS fecha, CAST(DCOILBRENTEU AS DOUBLE) AS precio_usd_barril
FROM precio_brent
WHERE regexp_full_match(DCOILBRENTEU, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(TRY_CAST(DCOILBRENTEU AS DOUBLE))
