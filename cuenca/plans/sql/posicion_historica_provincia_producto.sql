-- Latest monthly mean of each province and product series within its own range.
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
, g AS (
    SELECT provincia, idproducto, arg_max(precio_promedio, periodo) AS valor_actual,
           min(precio_promedio) AS valor_minimo, max(precio_promedio) AS valor_maximo
    FROM m WHERE precio_promedio IS NOT NULL GROUP BY ALL
)
SELECT provincia, idproducto, valor_actual, valor_minimo, valor_maximo,
       round((valor_actual - valor_minimo) / nullif(valor_maximo - valor_minimo, 0) * 100, 2)
           AS pct_posicion_historica
FROM g
