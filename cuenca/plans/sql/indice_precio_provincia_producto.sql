-- Base-100 index of each province and product series on its first month.
WITH m AS (
    SELECT array_to_string(list_transform(
               regexp_extract_all(provincia, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
               lambda t: upper(t[1]) || lower(t[2:])), '') AS provincia,
           idproducto, make_date(CAST(anio AS INTEGER), CAST(mes AS INTEGER), 1) AS periodo,
           avg(precio) AS precio_promedio, CAST(count(*) AS BIGINT) AS n_reportes
    FROM precios_historicos_raw
    WHERE anio BETWEEN 2016 AND 2026 AND mes BETWEEN 1 AND 12
    GROUP BY 1, 2, 3
)
SELECT provincia, idproducto, periodo, precio_promedio,
       (precio_promedio / first_value(precio_promedio) OVER (PARTITION BY provincia, idproducto ORDER BY periodo)) * 100
           AS indice
FROM m
