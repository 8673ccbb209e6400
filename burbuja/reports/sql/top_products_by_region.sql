WITH ranked AS (
    SELECT
        id_region, month_start, id_producto,
        coalesce(sum(cantidad), 0)::BIGINT AS units, coalesce(sum(venta), 0) AS revenue,
        row_number() OVER (
            PARTITION BY id_region, month_start ORDER BY units DESC, id_producto
        )::INT AS sales_rank
    FROM regional_view WHERE fecha IS NOT NULL GROUP BY id_region, month_start, id_producto
)
SELECT
    this.id_region, this.month_start, this.sales_rank, this.id_producto, this.units, this.revenue,
    earlier.sales_rank AS previous_rank
FROM ranked AS this
LEFT JOIN ranked AS earlier ON earlier.id_producto = this.id_producto
    AND earlier.id_region IS NOT DISTINCT FROM this.id_region
    AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
WHERE this.sales_rank <= 10
