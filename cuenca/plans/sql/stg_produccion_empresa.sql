-- Staged company output: no rows removed.
SELECT make_date(TRY_CAST(split_part(indice_tiempo, '-', 1) AS INTEGER),
                 TRY_CAST(split_part(indice_tiempo, '-', 2) AS INTEGER), 1) AS periodo,
       anio, mes, empresa,
       produccion_petroleo_promedio_dia_m3 AS produccion_promedio_dia_m3
FROM produccion_petroleo_empresa
