SELECT
    id_registro, id_departamento, id_municipio, id_producto, fecha, cantidad,
    nullif(trim(regexp_replace(estado, '[\s\x0B\xA0]+', ' ', 'g'), ' '), '') AS estado,
    count(*) AS n_copies
FROM judged_sales WHERE reject_reason IS NULL GROUP BY ALL
