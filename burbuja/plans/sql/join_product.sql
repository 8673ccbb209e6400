SELECT s.*, p.nombre AS producto, p.precio
FROM operaciones AS s JOIN productos AS p USING (id_producto)
