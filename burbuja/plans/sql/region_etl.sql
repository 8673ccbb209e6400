SELECT s.*, id_region FROM operaciones AS s LEFT JOIN new_departments USING (id_departamento)
