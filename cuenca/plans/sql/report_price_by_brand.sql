-- Mean current price per product and brand, ranked within the product.
WITH g AS (
    SELECT idproducto, empresabandera AS bandera, avg(precio) AS precio_promedio
    FROM precios_surtidor
    WHERE latitud IS NOT NULL AND longitud IS NOT NULL
    GROUP BY 1, 2
)
SELECT idproducto, bandera, precio_promedio,
       CAST(row_number() OVER (PARTITION BY idproducto ORDER BY precio_promedio DESC NULLS LAST,
                                bandera ASC NULLS LAST) AS BIGINT) AS ranking
FROM g
