SELECT
    CASE grouping(id_region, id_departamento, id_municipio)
        WHEN 0 THEN 'municipality' WHEN 1 THEN 'department' WHEN 3 THEN 'region' ELSE 'total'
    END AS geo_level,
    id_region, id_departamento, id_municipio,
    count(*) AS n_sales,
    coalesce(sum(cantidad), 0)::BIGINT AS units,
    coalesce(sum(venta), 0) AS revenue
FROM regional_view GROUP BY ROLLUP (id_region, id_departamento, id_municipio) HAVING n_sales > 0
