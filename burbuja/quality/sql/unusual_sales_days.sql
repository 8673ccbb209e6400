WITH credits AS (
    SELECT id_municipio, fecha + 7 * weeks::INT AS fecha, weeks
    FROM (SELECT id_municipio, fecha, unnest(range(9)) AS weeks FROM operaciones)
),
days AS (
    SELECT
        id_municipio, fecha,
        count(*) FILTER (weeks = 0) AS n_sales, count(*) FILTER (weeks > 0) / 8 AS usual_sales
    FROM credits
    WHERE id_municipio IS NOT NULL AND fecha BETWEEN '2023-02-26' AND '2024-12-31'
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN n_sales >= 3 AND n_sales > 3 * usual_sales THEN 'spike'
        WHEN usual_sales >= 3 AND usual_sales > 3 * n_sales THEN 'slump'
    END AS kind
FROM days WHERE kind IS NOT NULL
