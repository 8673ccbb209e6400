SELECT s.*, m.nombre AS municipio
FROM operaciones AS s JOIN municipios AS m USING (id_municipio)
