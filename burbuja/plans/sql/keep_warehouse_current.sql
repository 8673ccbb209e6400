WITH last_lines AS (
    SELECT id_registro, id_departamento, id_municipio, id_producto, fecha, cantidad, estado
    FROM judged_lines
    WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY id_registro ORDER BY recibido_en DESC, id_linea DESC) = 1
),
delivered AS (
    SELECT * FROM operaciones ANTI JOIN last_lines USING (id_registro) UNION ALL FROM last_lines
),
stages AS (
    SELECT 'opened' AS stage, * FROM operaciones
    UNION ALL SELECT 'delivered', * FROM delivered
    UNION ALL SELECT 'corrected', * FROM delivered ANTI JOIN last_changes USING (id_registro)
    UNION ALL SELECT 'corrected', * EXCLUDE (id_cambio, accion, cambiado_en)
    FROM last_changes WHERE accion != 'D'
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
    stage, id_departamento, id_region, n_stored,
    coalesce(n_view, 0) AS n_view, coalesce(venta, 0) AS revenue
FROM stored
LEFT JOIN shown USING (stage, id_departamento)
LEFT JOIN stored_regions USING (id_departamento)
