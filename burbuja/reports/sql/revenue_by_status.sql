SELECT
    id_departamento, month_start,
    coalesce(sum(venta) FILTER (code = 'F'), 0) AS invoiced,
    coalesce(sum(venta) FILTER (code = 'P'), 0) AS pending,
    coalesce(sum(venta) FILTER (code = 'A'), 0) AS cancelled,
    coalesce(sum(venta) FILTER (code = 'D'), 0) AS returned,
    coalesce(sum(venta) FILTER (coalesce(code, '') NOT IN ('F', 'P', 'A', 'D')), 0) AS unclassified,
    coalesce(sum(venta), 0) AS revenue
FROM (
    SELECT *, upper(nullif(trim(regexp_replace(estado, '[\s\x0B\xA0]+', ' ', 'g'), ' '), '')) AS code
    FROM regional_view
)
GROUP BY ALL
