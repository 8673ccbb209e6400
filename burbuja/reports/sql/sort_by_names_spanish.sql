SELECT
    *,
    rank() OVER (
        ORDER BY
            departamento COLLATE es NULLS LAST,
            municipio COLLATE es NULLS LAST,
            producto COLLATE es NULLS LAST
    ) AS sort_position
FROM (
    SELECT
        departamento, municipio, producto, count(*) AS n_sales, coalesce(sum(venta), 0) AS revenue
    FROM vista GROUP BY ALL
)
ORDER BY sort_position
