SELECT
    id_departamento,
    row_number() OVER (PARTITION BY id_departamento ORDER BY revenue DESC, id_municipio)::INT
        AS sales_rank,
    id_municipio, municipio, revenue,
    revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY id_departamento), 0)::DOUBLE
        AS revenue_share
FROM (
    SELECT
        id_departamento, id_municipio, min(municipio) AS municipio,
        coalesce(sum(venta), 0) AS revenue
    FROM vista GROUP BY ALL
)
QUALIFY sales_rank <= 5
