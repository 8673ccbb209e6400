SELECT
    id_linea, id_registro, id_departamento, id_municipio, id_producto, fecha, cantidad, estado,
    coalesce(reject_reason, if(row_number() OVER copies = 1, 'clean', 'duplicate')) AS outcome
FROM judged_lines
WINDOW copies AS (
    PARTITION BY id_registro, id_departamento, id_municipio, id_producto, fecha, cantidad, estado
    ORDER BY id_linea
)
