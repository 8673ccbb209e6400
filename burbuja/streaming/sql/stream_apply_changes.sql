SELECT
    id_registro,
    CASE WHEN accion != 'D'
        THEN COLUMNS('^(id_departamento|id_municipio|id_producto|fecha|cantidad|estado)$')
    END AS "\1",
    id_cambio, cambiado_en, accion = 'D' AS is_deleted
FROM last_changes
