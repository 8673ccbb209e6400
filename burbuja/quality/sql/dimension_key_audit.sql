WITH mentions(relation_name, id, contents) AS (
    SELECT 'departamentos', id_departamento, to_json(d)::TEXT FROM departamentos AS d
    UNION ALL SELECT 'municipios', id_municipio, to_json(m)::TEXT FROM municipios AS m
    UNION ALL SELECT 'productos', id_producto, to_json(p)::TEXT FROM productos AS p
    UNION ALL SELECT 'departamentos', id_departamento, NULL FROM operaciones
    UNION ALL SELECT 'municipios', id_municipio, NULL FROM operaciones
    UNION ALL SELECT 'productos', id_producto, NULL FROM operaciones
)
SELECT
    relation_name, id,
    CASE
        WHEN count(contents) = 0 THEN 'missing'
        WHEN count(DISTINCT contents) > 1 THEN 'conflicting'
        WHEN count(contents) > 1 THEN 'repeated'
        WHEN count(*) = 1 THEN 'unused'
    END AS issue,
    count(contents) AS n_dimension_rows,
    count(*) - count(contents) AS n_sales
FROM mentions WHERE id IS NOT NULL
GROUP BY relation_name, id HAVING issue IS NOT NULL
