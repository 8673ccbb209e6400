WITH days AS (
    SELECT
        id_producto, fecha, sum(cantidad) AS units,
        fecha - lag(fecha) OVER (PARTITION BY id_producto ORDER BY fecha) AS gap
    FROM operaciones WHERE cantidad > 0 AND id_producto IS NOT NULL AND fecha IS NOT NULL
    GROUP BY id_producto, fecha
),
labelled AS (
    SELECT
        *,
        max(fecha) FILTER (gap IS NULL OR gap > 14) OVER (PARTITION BY id_producto ORDER BY fecha)
            AS spell_start
    FROM days
)
SELECT
    id_producto, spell_start, max(fecha) AS spell_end, count(*) AS n_days,
    sum(units)::BIGINT AS units,
    (spell_start - lag(spell_end) OVER (PARTITION BY id_producto ORDER BY spell_start) - 1)::INT
        AS idle_days_before
FROM labelled GROUP BY id_producto, spell_start
