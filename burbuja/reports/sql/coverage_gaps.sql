WITH sold AS (FROM operaciones WHERE cantidad > 0 AND id_producto IS NOT NULL),
leaders AS (
    SELECT id_departamento, id_producto, sum(cantidad)::BIGINT AS department_units
    FROM sold GROUP BY id_departamento, id_producto
    QUALIFY 20 >= row_number() OVER (
        PARTITION BY id_departamento ORDER BY department_units DESC, id_producto
    )
)
SELECT DISTINCT id_departamento, id_municipio, id_producto, department_units
FROM municipios
JOIN leaders USING (id_departamento)
ANTI JOIN sold USING (id_municipio, id_producto)
WHERE id_municipio IS NOT NULL
