-- The relations that the plain statements of all jobs may use.
WITH
vista AS (
    SELECT
        s.id_registro, d.nombre AS departamento, s.id_departamento, m.nombre AS municipio,
        s.id_municipio, p.nombre AS producto, s.id_producto, s.fecha, s.cantidad, p.precio,
        (s.cantidad * p.precio::DECIMAL(23, 2))::DECIMAL(23, 2) AS venta, s.estado
    FROM operaciones AS s
    JOIN productos AS p USING (id_producto)
    JOIN departamentos AS d USING (id_departamento)
    JOIN municipios AS m USING (id_municipio)
),
stored_regions AS (
    SELECT id_departamento, min(id_region) AS id_region FROM departamento_region GROUP BY ALL
),
regional_view AS (
    SELECT *, date_trunc('month', fecha)::DATE AS month_start, year(fecha)::INT AS sale_year
    FROM vista LEFT JOIN stored_regions USING (id_departamento)
),
tidy_geography AS (
    SELECT nullif(trim(regexp_replace(COLUMNS(*), '[\s\x0B\xA0]+', ' ', 'g'), ' '), '') AS "\0"
    FROM geografia
),
typed_geography AS (
    SELECT
        departamento, municipio,
        try_cast(regexp_extract(COLUMNS('codigo_(.*)'), '^[+-]?[0-9]+$') AS BIGINT) AS "id_\1"
    FROM tidy_geography
),
geography_votes AS (
    SELECT attribute, code, name, number, count(*) AS n_rows
    FROM (
        SELECT 'department_name', id_departamento, departamento, NULL::BIGINT FROM typed_geography
        UNION ALL
        SELECT 'department_region', id_departamento, NULL, id_region FROM typed_geography
        UNION ALL
        SELECT 'municipality_name', id_municipio, municipio, NULL FROM typed_geography
        UNION ALL
        SELECT 'municipality_department', id_municipio, NULL, id_departamento FROM typed_geography
    ) AS claims(attribute, code, name, number)
    WHERE code IS NOT NULL
    GROUP BY ALL
),
geography_winners AS (
    SELECT * FROM geography_votes
    QUALIFY 1 = row_number() OVER (
        PARTITION BY attribute, code
        ORDER BY name IS NULL AND number IS NULL, n_rows DESC, name, number
    )
),
new_departments AS (
    SELECT code AS id_departamento, max(name) AS nombre, max(number) AS id_region
    FROM geography_winners WHERE attribute LIKE 'department%' GROUP BY code
),
new_municipalities AS (
    SELECT code AS id_municipio, max(name) AS nombre, max(number) AS id_departamento
    FROM geography_winners WHERE attribute LIKE 'municipality%' GROUP BY code
),
tidy_lines AS (
    SELECT
        id_linea, origen, recibido_en,
        nullif(trim(regexp_replace(
            COLUMNS('^(id_registro|id_departamento|id_municipio|id_producto|fecha|cantidad|estado)$'),
            '[\s\x0B\xA0]+', ' ', 'g'
        ), ' '), '') AS "\1"
    FROM operaciones_crudas
),
typed_lines AS (
    SELECT
        id_linea, origen, recibido_en,
        try_cast(regexp_extract(
            COLUMNS('^(id_registro|id_departamento|id_municipio|id_producto)$'), '^[+-]?[0-9]+$'
        ) AS BIGINT) AS "\1",
        CASE WHEN fecha SIMILAR TO '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}' AND fecha NOT LIKE '%0000%'
            THEN try_strptime(fecha, ['%Y-%m-%d', '%d/%m/%Y'])::DATE END AS fecha,
        try_cast(regexp_extract(cantidad, '^[+-]?[0-9]+$') AS INT) AS cantidad,
        estado
    FROM tidy_lines
),
checked_rows AS (
    SELECT
        *,
        id_registro IS NULL AS bad_id,
        fecha IS NULL AS bad_date,
        coalesce(cantidad, 0) <= 0 AS bad_quantity,
        NOT EXISTS (FROM departamentos AS d WHERE d.id_departamento = r.id_departamento)
            AS unknown_department,
        NOT EXISTS (FROM municipios AS m WHERE m.id_municipio = r.id_municipio)
            AS unknown_municipality,
        NOT EXISTS (FROM productos AS p WHERE p.id_producto = r.id_producto) AS unknown_product,
        NOT EXISTS (
            FROM municipios AS m
            WHERE m.id_municipio = r.id_municipio AND m.id_departamento = r.id_departamento
        ) AS unknown_place
    FROM (FROM typed_lines UNION ALL BY NAME FROM operaciones) AS r
),
judged_rows AS (
    SELECT
        *,
        CASE
            WHEN bad_id THEN 'bad_id'
            WHEN bad_date THEN 'bad_date'
            WHEN bad_quantity THEN 'bad_quantity'
            WHEN unknown_department THEN 'unknown_department'
            WHEN unknown_municipality THEN 'unknown_municipality'
            WHEN unknown_product THEN 'unknown_product'
            WHEN unknown_place THEN 'geo_mismatch'
        END AS reject_reason
    FROM checked_rows
),
judged_lines AS (FROM judged_rows WHERE id_linea IS NOT NULL),
judged_sales AS (FROM judged_rows WHERE id_linea IS NULL),
last_changes AS (
    FROM operaciones_cambios
    WHERE id_registro IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_registro ORDER BY id_cambio DESC) = 1
),
merged_sales AS (
    SELECT * FROM operaciones ANTI JOIN last_changes USING (id_registro)
    UNION ALL BY NAME
    SELECT * EXCLUDE (accion, cambiado_en) FROM last_changes WHERE accion != 'D'
),
announced_prices AS (
    SELECT id_producto, vigente_desde, arg_max(precio, id_cambio) AS precio
    FROM productos_cambios WHERE precio IS NOT NULL GROUP BY ALL
)
