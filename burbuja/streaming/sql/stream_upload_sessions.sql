WITH marked AS (
    SELECT
        origen, recibido_en,
        recibido_en > lag(recibido_en) OVER (PARTITION BY origen ORDER BY recibido_en)
            + INTERVAL 30 MINUTE AS opens
    FROM operaciones_crudas
)
SELECT origen, min(recibido_en) AS session_start, max(recibido_en) AS session_end, count(*) AS n_lines
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY origen ORDER BY recibido_en) AS number
    FROM marked
)
GROUP BY origen, number
