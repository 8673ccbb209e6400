WITH starts AS (
    SELECT *, lag(precio) OVER (PARTITION BY id_producto ORDER BY vigente_desde) AS previous_precio
    FROM announced_prices
    QUALIFY precio IS DISTINCT FROM previous_precio
)
SELECT
    id_producto, vigente_desde AS valid_from,
    lead(vigente_desde) OVER (PARTITION BY id_producto ORDER BY vigente_desde) AS valid_to,
    precio, previous_precio
FROM starts
