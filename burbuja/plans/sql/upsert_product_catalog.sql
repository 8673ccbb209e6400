WITH stored AS (
    SELECT id_producto, min(nombre) AS nombre, min(precio) AS precio
    FROM productos WHERE id_producto IS NOT NULL GROUP BY ALL
),
changed AS (
    SELECT
        id_producto,
        last(nombre ORDER BY vigente_desde, id_cambio) FILTER (nombre IS NOT NULL) AS nombre,
        last(precio ORDER BY vigente_desde, id_cambio) FILTER (precio IS NOT NULL) AS precio,
        count(DISTINCT id_cambio) AS n_changes
    FROM productos_cambios WHERE vigente_desde <= '2024-06-30' GROUP BY ALL
)
SELECT
    id_producto, coalesce(c.nombre, s.nombre) AS nombre, coalesce(c.precio, s.precio) AS precio,
    s.id_producto IS NULL AS is_new, coalesce(n_changes, 0) AS n_changes
FROM stored AS s FULL JOIN changed AS c USING (id_producto)
