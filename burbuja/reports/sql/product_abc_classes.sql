SELECT
    id_producto, revenue, sales_rank, through::DOUBLE / whole::DOUBLE AS cumulative_share,
    CASE
        WHEN (through - revenue) * 100 < whole * 80 THEN 'A'
        WHEN (through - revenue) * 100 < whole * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (
    SELECT
        *, row_number() OVER best_first AS sales_rank,
        sum(revenue) OVER best_first AS through, sum(revenue) OVER () AS whole
    FROM (SELECT id_producto, sum(venta) AS revenue FROM vista GROUP BY ALL HAVING revenue > 0)
    WINDOW best_first AS (ORDER BY revenue DESC, id_producto)
)
