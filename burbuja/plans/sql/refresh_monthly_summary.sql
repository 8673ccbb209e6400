SELECT
    date_trunc('month', fecha)::DATE AS month_start, id_producto,
    count(*) AS n_sales, coalesce(sum(cantidad), 0)::BIGINT AS units
FROM merged_sales GROUP BY ALL
