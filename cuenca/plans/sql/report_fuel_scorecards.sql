-- National mean, minimum and maximum current price per product.
SELECT idproducto, producto, avg(precio) AS precio_promedio, min(precio) AS precio_minimo,
       max(precio) AS precio_maximo, CAST(count(*) AS BIGINT) AS n_filas
FROM precios_surtidor
WHERE latitud IS NOT NULL AND longitud IS NOT NULL
GROUP BY idproducto, producto
