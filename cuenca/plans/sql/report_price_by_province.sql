-- Mean current price per product and title-cased province, ranked within the product.
WITH g AS (
    SELECT idproducto,
           array_to_string(list_transform(
               regexp_extract_all(provincia, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
               lambda t: upper(t[1]) || lower(t[2:])), '') AS provincia,
           avg(precio) AS precio_promedio
    FROM precios_surtidor
    WHERE latitud IS NOT NULL AND longitud IS NOT NULL
    GROUP BY 1, 2
)
SELECT idproducto, provincia, precio_promedio,
       CAST(row_number() OVER (PARTITION BY idproducto ORDER BY precio_promedio DESC NULLS LAST,
                                provincia ASC NULLS LAST) AS BIGINT) AS ranking
FROM g
