-- Raw province spellings of both price feeds matched to the catalogue.
WITH sp AS (
    SELECT provincia FROM precios_surtidor UNION ALL SELECT provincia FROM precios_historicos_raw
), c AS (SELECT provincia AS provincia_original, count(*) AS n_filas FROM sp GROUP BY 1),
cat AS (
    SELECT idprovincia, provincia,
           trim(regexp_replace(replace(strip_accents(upper(trim(provincia))), '-', ' '), '\s+', ' ', 'g')) AS f
    FROM provincias
)
SELECT c.provincia_original, cat.idprovincia, coalesce(cat.provincia, c.provincia_original) AS provincia,
       CAST(c.n_filas AS BIGINT) AS n_filas
FROM c LEFT JOIN cat
  ON cat.f = trim(regexp_replace(replace(strip_accents(upper(trim(c.provincia_original))), '-', ' '), '\s+', ' ', 'g'))
