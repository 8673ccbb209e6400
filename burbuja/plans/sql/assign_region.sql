SELECT s.*, id_region FROM operaciones AS s LEFT JOIN stored_regions USING (id_departamento)
