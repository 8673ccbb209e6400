SELECT *, nombre IS DISTINCT FROM raw_nombre AS changed
FROM (
    SELECT *, nullif(trim(regexp_replace(raw_nombre, '[\s\x0B\xA0]+', ' ', 'g'), ' '), '') AS nombre
    FROM (
        SELECT 'departamentos', id_departamento, nombre FROM departamentos
        UNION ALL SELECT 'municipios', id_municipio, nombre FROM municipios
        UNION ALL SELECT 'productos', id_producto, nombre FROM productos
    ) AS names(relation_name, id, raw_nombre)
)
