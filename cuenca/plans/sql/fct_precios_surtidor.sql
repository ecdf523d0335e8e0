-- Current prices with both coordinates, keyed on the price grain.
SELECT md5(concat_ws(chr(31),
           coalesce(CAST(idempresa AS VARCHAR), chr(30)),
           coalesce(CAST(CASE WHEN latitud = 0 THEN 0.0 ELSE latitud END AS VARCHAR), chr(30)),
           coalesce(CAST(CASE WHEN longitud = 0 THEN 0.0 ELSE longitud END AS VARCHAR), chr(30)),
           coalesce(CAST(idproducto AS VARCHAR), chr(30)),
           coalesce(CAST(idtipohorario AS VARCHAR), chr(30)),
           coalesce(CAST(fecha_vigencia AS VARCHAR), chr(30)))) AS precio_id,
       fecha_vigencia, CAST(fecha_vigencia AS DATE) AS fecha_vigencia_dia, idempresa, cuit, empresa,
       empresabandera AS bandera, direccion, localidad,
       array_to_string(list_transform(
           regexp_extract_all(provincia, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
           lambda t: upper(t[1]) || lower(t[2:])), '') AS provincia,
       region, idproducto, producto, idtipohorario, tipohorario, precio, latitud, longitud
FROM precios_surtidor
WHERE latitud IS NOT NULL AND longitud IS NOT NULL
