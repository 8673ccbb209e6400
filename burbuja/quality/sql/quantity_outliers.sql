WITH quartiles AS (
    SELECT
        id_producto,
        list(cantidad ORDER BY cantidad)[(count(*) + 3) // 4] AS q1,
        list(cantidad ORDER BY cantidad)[(count(*) * 3 + 3) // 4] AS q3
    FROM operaciones WHERE cantidad > 0 GROUP BY id_producto HAVING count(*) >= 20
)
SELECT id_registro, id_producto, fecha, cantidad, q1, q3, q3 + 3 * (q3::BIGINT - q1) AS upper_limit
FROM operaciones JOIN quartiles USING (id_producto)
WHERE cantidad > upper_limit
