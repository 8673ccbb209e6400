SELECT *, lag(id_registro) OVER same_sale AS earlier_id
FROM (SELECT DISTINCT id_registro, id_municipio, id_producto, fecha, cantidad FROM operaciones)
WHERE COLUMNS(*) IS NOT NULL
WINDOW same_sale AS (PARTITION BY id_municipio, id_producto, fecha, cantidad ORDER BY id_registro)
QUALIFY id_registro::HUGEINT - earlier_id <= 5
