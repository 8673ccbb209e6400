SELECT
    grouping(id_region, id_producto, sale_year)::INT AS rolled_up,
    id_region, id_producto, sale_year,
    count(*) AS n_sales,
    count(DISTINCT id_municipio) AS n_municipalities,
    coalesce(sum(cantidad), 0)::BIGINT AS units,
    coalesce(sum(venta), 0) AS revenue
FROM regional_view GROUP BY CUBE (id_region, id_producto, sale_year) HAVING n_sales > 0
