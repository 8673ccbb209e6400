WITH calendar AS (
    SELECT id_departamento, DATE '2023-01-01' + unnest(range(731))::INT AS fecha
    FROM (SELECT DISTINCT id_departamento FROM vista)
),
credits AS (
    SELECT id_departamento, fecha + age::INT AS fecha, age, id_producto, venta
    FROM (SELECT *, unnest(range(28)) AS age FROM vista)
)
SELECT
    id_departamento, fecha,
    coalesce(sum(venta) FILTER (age = 0), 0) AS revenue,
    coalesce(sum(venta) FILTER (age < 7), 0) AS revenue_7d,
    coalesce(sum(venta), 0) AS revenue_28d,
    count(DISTINCT id_producto) AS n_products_28d
FROM calendar LEFT JOIN credits USING (id_departamento, fecha)
GROUP BY ALL
