-- Each text is looked up apart: latest time first, then the greatest text.
WITH seen AS (
  SELECT idempresa, latitud, longitud, fecha_vigencia, empresa, empresabandera, direccion, localidad, provincia, true AS en_tablero
  FROM precios_surtidor
  UNION ALL
  SELECT idempresa, latitud, longitud, fecha_vigencia, empresa, empresabandera, direccion, localidad, provincia, false
  FROM precios_historicos_raw WHERE anio BETWEEN 2016 AND 2026
), cased AS (
  SELECT * REPLACE (CASE WHEN provincia IS NOT NULL THEN list_reduce(list_prepend('', regexp_extract_all(provincia, '[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}]+')),
                                lambda a, b: a || upper(b[1]) || lower(b[2:])) END AS provincia)
  FROM seen WHERE latitud IS NOT NULL AND longitud IS NOT NULL
)
SELECT idempresa, latitud, longitud,
       first(empresa ORDER BY fecha_vigencia DESC NULLS LAST, empresa DESC) FILTER (empresa IS NOT NULL) AS empresa,
       first(empresabandera ORDER BY fecha_vigencia DESC NULLS LAST, empresabandera DESC) FILTER (empresabandera IS NOT NULL) AS bandera,
       first(direccion ORDER BY fecha_vigencia DESC NULLS LAST, direccion DESC) FILTER (direccion IS NOT NULL) AS direccion,
       first(localidad ORDER BY fecha_vigencia DESC NULLS LAST, localidad DESC) FILTER (localidad IS NOT NULL) AS localidad,
       first(provincia ORDER BY fecha_vigencia DESC NULLS LAST, provincia DESC) FILTER (provincia IS NOT NULL) AS provincia,
       min(fecha_vigencia) AS primera_vigencia, max(fecha_vigencia) AS ultima_vigencia, bool_or(en_tablero) AS en_tablero
FROM cased GROUP BY idempresa, latitud, longitud
