SELECT
    origen, date_trunc('month', recibido_en)::DATE AS month_start,
    count(*) AS n_lines,
    count(*) FILTER (bad_id) AS n_bad_id,
    count(*) FILTER (bad_date) AS n_bad_date,
    count(*) FILTER (bad_quantity) AS n_bad_quantity,
    count(*) FILTER (unknown_department) AS n_unknown_department,
    count(*) FILTER (unknown_municipality) AS n_unknown_municipality,
    count(*) FILTER (unknown_product) AS n_unknown_product,
    count(*) FILTER (unknown_place AND NOT unknown_department AND NOT unknown_municipality)
        AS n_geo_mismatch,
    count(reject_reason) AS n_rejected,
    count(reject_reason) / count(*) AS reject_rate
FROM judged_lines GROUP BY ALL
