WITH afterwards AS (
    SELECT DISTINCT id_registro, id_departamento, id_municipio, id_producto, fecha, cantidad, estado
    FROM judged_sales WHERE reject_reason IS NULL AND fecha BETWEEN '2024-03-01' AND '2024-05-31'
    UNION ALL
    SELECT * FROM operaciones WHERE fecha IS NULL OR fecha NOT BETWEEN '2024-03-01' AND '2024-05-31'
)
SELECT
    date_trunc('month', fecha)::DATE AS month_start,
    count(*) FILTER (NOT is_after) AS n_before,
    count(*) FILTER (is_after) AS n_after,
    coalesce(sum(cantidad) FILTER (is_after), 0)::BIGINT AS units_after
FROM (SELECT *, false AS is_after FROM operaciones UNION ALL SELECT *, true FROM afterwards)
GROUP BY ALL
