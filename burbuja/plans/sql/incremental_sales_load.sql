SELECT
    id_registro, id_departamento, id_municipio, id_producto, fecha, cantidad, estado,
    id_linea, recibido_en
FROM judged_lines
WHERE reject_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY id_registro ORDER BY recibido_en DESC, id_linea DESC) = 1
