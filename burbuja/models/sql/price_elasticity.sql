SELECT
    s.id_producto,
    count(*) AS n_sales,
    regr_slope(ln(cantidad), ln(precio)) AS elasticity,
    regr_intercept(ln(cantidad), ln(precio)) AS intercept
FROM (FROM operaciones WHERE cantidad > 0 AND fecha IS NOT NULL) AS s
ASOF JOIN announced_prices AS p ON p.id_producto = s.id_producto AND s.fecha >= p.vigente_desde
WHERE precio > 0
GROUP BY s.id_producto HAVING n_sales >= 30 AND max(precio) >= min(precio) * 1.01
