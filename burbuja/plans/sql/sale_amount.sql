SELECT
    id_registro, id_producto, cantidad, precio,
    (cantidad * precio::DECIMAL(23, 2))::DECIMAL(23, 2) AS venta
FROM operaciones JOIN productos USING (id_producto)
