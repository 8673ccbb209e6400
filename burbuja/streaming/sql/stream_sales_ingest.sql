SELECT DISTINCT
    id_registro, id_departamento, id_municipio, id_producto, fecha, cantidad, estado, id_region
FROM judged_lines LEFT JOIN stored_regions USING (id_departamento)
WHERE reject_reason IS NULL
