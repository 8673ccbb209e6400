WITH cells(column_name, text, number) AS (
    SELECT 'id_registro', id_registro::TEXT, id_registro FROM operaciones
    UNION ALL SELECT 'id_departamento', id_departamento::TEXT, id_departamento FROM operaciones
    UNION ALL SELECT 'id_municipio', id_municipio::TEXT, id_municipio FROM operaciones
    UNION ALL SELECT 'id_producto', id_producto::TEXT, id_producto FROM operaciones
    UNION ALL SELECT 'fecha', fecha::TEXT, NULL FROM operaciones
    UNION ALL SELECT 'cantidad', cantidad::TEXT, cantidad FROM operaciones
    UNION ALL SELECT 'estado', estado, NULL FROM operaciones
),
counted AS (SELECT *, count(*) AS n, count(text) AS n_filled FROM cells GROUP BY ALL)
SELECT
    column_name,
    sum(n)::BIGINT AS n_rows,
    sum(n - n_filled)::BIGINT AS n_null,
    count(text) AS n_distinct,
    first(text ORDER BY number NULLS LAST, text NULLS LAST) AS min_value,
    last(text ORDER BY number NULLS FIRST, text NULLS FIRST) AS max_value,
    first(text ORDER BY n_filled DESC, number, text) AS top_value,
    max(n_filled) AS top_count
FROM counted GROUP BY column_name
