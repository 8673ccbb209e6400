SELECT
    time_bucket(INTERVAL 6 HOUR, recibido_en) - to_hours(hours_back) AS window_start,
    count(*) AS n_lines,
    count(*) FILTER (
        id_registro IS NULL OR id_departamento IS NULL OR id_municipio IS NULL
        OR id_producto IS NULL OR fecha IS NULL OR cantidad IS NULL
    ) AS n_unreadable,
    n_unreadable * 10 > n_lines AS alert
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM typed_lines)
GROUP BY window_start
