SELECT
    id_departamento, month_start,
    count(*) AS n_sales,
    count(*) FILTER (coalesce(latest, precio) IS DISTINCT FROM precio) AS n_repriced,
    coalesce(sum(venta), 0) AS revenue_before,
    coalesce(sum(cantidad * coalesce(latest, precio)::DECIMAL(23, 2)), 0) AS revenue_after
FROM regional_view
LEFT JOIN (
    SELECT id_producto, arg_max(precio, vigente_desde) AS latest FROM announced_prices GROUP BY ALL
) USING (id_producto)
GROUP BY ALL
