SELECT
    s.* REPLACE (coalesce(sure, s.id_departamento) AS id_departamento),
    s.id_departamento AS old_departamento,
    CASE
        WHEN sure IS NULL THEN 'unverified'
        WHEN s.id_departamento IS NULL THEN 'filled'
        WHEN s.id_departamento != sure THEN 'corrected'
        ELSE 'confirmed'
    END AS repair_action
FROM operaciones AS s
LEFT JOIN (
    SELECT id_municipio, min(id_departamento) AS sure
    FROM municipios GROUP BY ALL HAVING count(DISTINCT id_departamento) = 1
) USING (id_municipio)
