WITH cleansed AS (
    SELECT DISTINCT
        id_registro, id_departamento, id_municipio, id_producto, fecha, cantidad,
        nullif(trim(regexp_replace(estado, '[\s\x0B\xA0]+', ' ', 'g'), ' '), '') AS estado
    FROM judged_sales WHERE reject_reason IS NULL
),
stages AS (
    SELECT unnest(['loaded', 'regions']) AS stage, * FROM operaciones
    UNION ALL SELECT 'cleansed', * FROM cleansed
),
stored AS (SELECT stage, id_departamento, count(*) AS n_stored FROM stages GROUP BY ALL),
shown AS (
    SELECT stage, s.id_departamento, count(*) AS n_view, sum(cantidad * precio::DECIMAL(23, 2)) AS venta
    FROM stages AS s
    JOIN departamentos AS d ON d.id_departamento = s.id_departamento
    JOIN municipios USING (id_municipio)
    JOIN productos USING (id_producto)
    GROUP BY ALL
)
SELECT
    stage, id_departamento, if(stage = 'loaded', NULL, id_region) AS id_region, n_stored,
    coalesce(n_view, 0) AS n_view, coalesce(venta, 0) AS revenue
FROM stored
LEFT JOIN shown USING (stage, id_departamento)
LEFT JOIN new_departments USING (id_departamento)
