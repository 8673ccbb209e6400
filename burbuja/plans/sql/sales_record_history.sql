SELECT
    id_cambio, id_registro, id_departamento, id_municipio, id_producto, fecha, cantidad, estado,
    (count(*) FILTER (accion != 'D') OVER log)::INT AS version_no,
    cambiado_en AS valid_from,
    lead(cambiado_en) OVER log AS valid_to,
    coalesce(lead(accion) OVER log = 'D', false) AS ended_by_delete
FROM (SELECT DISTINCT * FROM operaciones_cambios WHERE id_registro IS NOT NULL)
WINDOW log AS (PARTITION BY id_registro ORDER BY id_cambio)
QUALIFY accion != 'D'
