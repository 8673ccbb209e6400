WITH stored AS (
    SELECT
        date_trunc('month', fecha)::DATE AS month_start, unknown_place,
        (SELECT count(*) FROM departamentos WHERE id_departamento = s.id_departamento)
        * (SELECT count(*) FROM municipios WHERE id_municipio = s.id_municipio)
        * (SELECT count(*) FROM productos WHERE id_producto = s.id_producto) AS n
    FROM judged_sales AS s
)
SELECT
    month_start,
    count(*) AS n_stored,
    count(*) FILTER (n = 0) AS n_dropped,
    count(*) FILTER (n > 1) AS n_multiplied,
    sum(greatest(n - 1, 0))::BIGINT AS n_extra,
    sum(n)::BIGINT AS n_view,
    count(*) FILTER (n > 0 AND unknown_place) AS n_geo_mismatch
FROM stored GROUP BY ALL
