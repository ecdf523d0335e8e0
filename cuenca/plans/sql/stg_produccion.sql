-- Staged province output, written independently in plain SQL.
SELECT make_date(TRY_CAST(split_part(indice_tiempo, '-', 1) AS INTEGER),
                 TRY_CAST(split_part(indice_tiempo, '-', 2) AS INTEGER), 1) AS periodo,
       anio, mes, provincia,
       produccion_petroleo_promedio_dia_m3 AS produccion_promedio_dia_m3
FROM produccion_petroleo
WHERE provincia <> 'Estado Nacional'
