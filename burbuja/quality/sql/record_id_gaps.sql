SELECT before + 1 AS gap_start, id - 1 AS gap_end, try(id - 1 - before) AS n_missing
FROM (
    SELECT id_registro AS id, lag(id_registro) OVER (ORDER BY id_registro) AS before
    FROM operaciones WHERE id_registro IS NOT NULL
)
WHERE id::HUGEINT - before > 1
