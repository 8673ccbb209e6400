SELECT
    id_producto, n_sales,
    amounts[1] AS min_venta,
    amounts[(n_sales * 25 + 99) // 100] AS p25,
    amounts[(n_sales * 50 + 99) // 100] AS p50,
    amounts[(n_sales * 75 + 99) // 100] AS p75,
    amounts[(n_sales * 99 + 99) // 100] AS p99,
    amounts[n_sales] AS max_venta
FROM (
    SELECT id_producto, count(*) AS n_sales, list(venta ORDER BY venta) AS amounts
    FROM vista WHERE venta IS NOT NULL GROUP BY ALL
)
