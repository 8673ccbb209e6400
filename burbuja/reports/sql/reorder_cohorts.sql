WITH active AS (
    SELECT DISTINCT
        id_municipio, id_producto, date_trunc('month', fecha)::DATE AS month_start,
        min(month_start) OVER (PARTITION BY id_municipio, id_producto) AS cohort_month
    FROM operaciones
    WHERE cantidad > 0 AND year(fecha) IN (2023, 2024)
        AND id_municipio IS NOT NULL AND id_producto IS NOT NULL
),
sizes AS (
    SELECT cohort_month, count(DISTINCT (id_municipio, id_producto)) AS cohort_size
    FROM active GROUP BY ALL
)
SELECT
    cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_later,
    count(*) AS n_active, cohort_size, count(*) / cohort_size AS retention
FROM active JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_later, cohort_size
