SELECT
    origen,
    count(*) AS n_lines,
    list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS median_delay,
    list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_delay,
    count(*) FILTER (delay > 3) AS n_late,
    count(*) FILTER (delay < 0) AS n_future
FROM (SELECT origen, (recibido_en::DATE - fecha)::INT AS delay FROM typed_lines)
WHERE delay IS NOT NULL GROUP BY origen
