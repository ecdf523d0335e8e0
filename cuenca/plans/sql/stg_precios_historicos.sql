-- Staged historical prices within report years 2016-2026.
SELECT idempresa, empresa, empresabandera AS bandera, direccion, localidad,
       array_to_string(list_transform(
           regexp_extract_all(provincia, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
           lambda t: upper(t[1]) || lower(t[2:])), '') AS provincia,
       idproducto, producto, idtipohorario, tipohorario, precio, fecha_vigencia, anio, mes,
       latitud, longitud
FROM precios_historicos_raw
WHERE anio BETWEEN 2016 AND 2026
