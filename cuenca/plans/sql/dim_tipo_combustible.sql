-- Distinct products of the current price board.
SELECT DISTINCT idproducto, producto FROM precios_surtidor
