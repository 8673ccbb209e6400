SELECT
    id_region, fecha,
    count(*) AS n_sales,
    coalesce(sum(cantidad), 0)::BIGINT AS units,
    coalesce(sum(venta), 0) AS revenue
FROM regional_view GROUP BY ALL
