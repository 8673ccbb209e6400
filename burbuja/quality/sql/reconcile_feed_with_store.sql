WITH fed AS (SELECT DISTINCT * EXCLUDE (id_linea, origen, recibido_en) FROM typed_lines),
stored AS (
    SELECT DISTINCT * REPLACE (
        nullif(trim(regexp_replace(estado, '[\s\x0B\xA0]+', ' ', 'g'), ' '), '') AS estado
    )
    FROM operaciones
),
shared AS (FROM fed INTERSECT FROM stored),
counted AS (
    SELECT
        id_registro,
        count(*) AS n_feed_versions,
        (SELECT count(*) FROM stored WHERE id_registro = fed.id_registro) AS n_stored_versions,
        (SELECT count(*) FROM shared WHERE id_registro = fed.id_registro) AS n_shared_versions
    FROM fed WHERE id_registro IS NOT NULL GROUP BY id_registro
)
SELECT
    *,
    CASE
        WHEN n_stored_versions = 0 THEN 'new'
        WHEN n_shared_versions = n_feed_versions THEN 'same'
        ELSE 'changed'
    END AS verdict
FROM counted
