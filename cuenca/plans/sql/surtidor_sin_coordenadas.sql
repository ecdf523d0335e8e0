-- Current price rows lacking a coordinate.
SELECT idempresa, empresa, direccion, provincia, idproducto, idtipohorario, precio, fecha_vigencia
FROM precios_surtidor
WHERE latitud IS NULL OR longitud IS NULL
