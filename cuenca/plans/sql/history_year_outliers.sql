-- Historical reports rejected by staging for their report year.
SELECT idempresa, idproducto, idtipohorario, precio, fecha_vigencia, anio, mes
FROM precios_historicos_raw
WHERE anio IS NULL OR anio < 2016 OR anio > 2026
