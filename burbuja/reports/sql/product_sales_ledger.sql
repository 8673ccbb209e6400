SELECT
    id_producto, fecha, id_registro, cantidad, venta,
    coalesce(sum(cantidad) OVER so_far, 0)::BIGINT AS running_units,
    coalesce(sum(venta) OVER so_far, 0) AS running_revenue
FROM vista
WINDOW so_far AS (PARTITION BY id_producto ORDER BY fecha NULLS LAST, id_registro NULLS LAST)
