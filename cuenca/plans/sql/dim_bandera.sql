-- Distinct brands of the current price board.
SELECT DISTINCT idempresabandera, empresabandera FROM precios_surtidor
