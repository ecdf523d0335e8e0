-- Staged current prices: brand renamed, province title-cased, no rows removed.
SELECT fecha_vigencia, indice_tiempo, idempresa, cuit, empresa, empresabandera AS bandera,
       direccion, localidad,
       array_to_string(list_transform(
           regexp_extract_all(provincia, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
           lambda t: upper(t[1]) || lower(t[2:])), '') AS provincia,
       region, idproducto, producto, idtipohorario, tipohorario, precio, latitud, longitud
FROM precios_surtidor
