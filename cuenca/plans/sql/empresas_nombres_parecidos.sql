-- All pairs of spellings.
WITH spellings AS (
  SELECT empresa, count(*) AS filas, regexp_replace(strip_accents(upper(empresa)), '[^\p{L}\p{N}]', '', 'g') AS nombre
  FROM (SELECT empresa FROM produccion_petroleo_empresa UNION ALL SELECT empresa FROM precios_surtidor
        UNION ALL SELECT empresa FROM precios_historicos_raw)
  WHERE empresa IS NOT NULL GROUP BY empresa
)
SELECT a.empresa AS empresa_a, b.empresa AS empresa_b, levenshtein(a.nombre, b.nombre) AS distancia, a.filas AS filas_a, b.filas AS filas_b
FROM spellings a JOIN spellings b ON a.empresa < b.empresa
WHERE a.nombre <> '' AND b.nombre <> '' AND levenshtein(a.nombre, b.nombre) <= 2
