SELECT
    id_registro, departamento, municipio, producto,
    rank() OVER (ORDER BY departamento NULLS LAST, municipio NULLS LAST, producto NULLS LAST)
        AS sort_position
FROM vista ORDER BY sort_position
