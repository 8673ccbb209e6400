WITH months AS (
    SELECT id_departamento, month_start, coalesce(sum(venta), 0) AS revenue
    FROM regional_view WHERE fecha IS NOT NULL GROUP BY ALL
)
SELECT
    this.*,
    sum(this.revenue) OVER (
        PARTITION BY this.id_departamento, year(this.month_start) ORDER BY this.month_start
    ) AS revenue_ytd,
    (this.revenue - m.revenue)::DOUBLE / m.revenue::DOUBLE AS growth_mom,
    (this.revenue - y.revenue)::DOUBLE / y.revenue::DOUBLE AS growth_yoy
FROM months AS this
LEFT JOIN months AS m ON m.id_departamento = this.id_departamento
    AND m.month_start + INTERVAL 1 MONTH = this.month_start AND m.revenue > 0
LEFT JOIN months AS y ON y.id_departamento = this.id_departamento
    AND y.month_start + INTERVAL 1 YEAR = this.month_start AND y.revenue > 0
