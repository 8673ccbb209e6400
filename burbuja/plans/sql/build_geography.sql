SELECT 'departamentos' AS relation_name, id_departamento AS id, nombre, NULL::BIGINT AS parent_id
FROM new_departments
UNION ALL
SELECT 'municipios', id_municipio, nombre, id_departamento FROM new_municipalities
UNION ALL
SELECT 'departamento_region', id_departamento, NULL, id_region
FROM new_departments WHERE id_region IS NOT NULL
