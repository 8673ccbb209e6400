SELECT s.*, d.nombre AS departamento
FROM operaciones AS s JOIN departamentos AS d USING (id_departamento)
