SELECT
    v.id_region AS old_region, n.id_region AS new_region,
    count(DISTINCT id_departamento) AS n_departments,
    count(*) AS n_sales,
    coalesce(sum(venta), 0) AS revenue
FROM regional_view AS v LEFT JOIN new_departments AS n USING (id_departamento)
GROUP BY ALL
