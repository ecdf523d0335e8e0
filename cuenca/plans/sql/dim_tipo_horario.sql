-- Distinct tariffs of the current price board.
SELECT DISTINCT idtipohorario, tipohorario FROM precios_surtidor
