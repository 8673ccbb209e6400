SELECT s.*, CASE WHEN fecha >= '2024-01-01' THEN id_region END AS id_region
FROM operaciones AS s LEFT JOIN stored_regions USING (id_departamento)
