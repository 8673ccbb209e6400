SELECT
    id_departamento,
    count(*) AS n_sales,
    coalesce(sum(cantidad), 0)::BIGINT AS units,
    coalesce(sum(venta), 0) AS revenue,
    count(*) - count(estado) AS n_null_estado,
    sum(length(concat(estado, departamento, municipio, producto)))::BIGINT AS n_chars
FROM vista GROUP BY ALL
