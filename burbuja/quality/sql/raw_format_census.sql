SELECT
    field_name,
    regexp_replace(regexp_replace(written, '[0-9]', '9', 'g'), '\pL+', 'A', 'g') AS shape,
    count(*) AS n_lines, count(DISTINCT origen) AS n_offices, min(id_linea) AS first_line
FROM operaciones_crudas
UNPIVOT INCLUDE NULLS (
    written FOR field_name
    IN (id_registro, id_departamento, id_municipio, id_producto, fecha, cantidad, estado)
)
GROUP BY ALL
