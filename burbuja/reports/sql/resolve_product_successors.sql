WITH RECURSIVE links AS (
    SELECT id_producto, last(id_sucesor ORDER BY vigente_desde, id_cambio) AS successor
    FROM productos_cambios WHERE id_sucesor IS NOT NULL GROUP BY ALL
),
ids AS (
    SELECT id_producto FROM productos WHERE id_producto IS NOT NULL
    UNION SELECT id_producto FROM productos_cambios
    UNION SELECT id_sucesor FROM productos_cambios WHERE id_sucesor IS NOT NULL
),
resolved AS (
    SELECT id_producto, id_producto AS current_id, 0 AS n_steps
    FROM ids ANTI JOIN links USING (id_producto)
    UNION ALL
    SELECT links.id_producto, current_id, n_steps + 1
    FROM links JOIN resolved ON resolved.id_producto = links.successor
),
families AS (
    SELECT current_id, coalesce(sum(cantidad), 0)::BIGINT AS family_units
    FROM resolved LEFT JOIN operaciones USING (id_producto) GROUP BY ALL
)
SELECT * FROM ids LEFT JOIN resolved USING (id_producto) LEFT JOIN families USING (current_id)
