WITH priced AS (
    SELECT
        s.*,
        (
            SELECT arg_max(precio, vigente_desde) FROM announced_prices
            WHERE id_producto = s.id_producto AND vigente_desde <= s.fecha
        ) AS announced,
        (SELECT min(precio) FROM productos WHERE id_producto = s.id_producto) AS listed
    FROM operaciones AS s
)
SELECT
    id_registro, id_producto, fecha, cantidad, coalesce(announced, listed) AS precio,
    (cantidad * precio::DECIMAL(23, 2))::DECIMAL(23, 2) AS venta,
    CASE
        WHEN announced IS NOT NULL THEN 'change' WHEN listed IS NOT NULL THEN 'catalog' ELSE 'none'
    END AS price_source
FROM priced
