SELECT DISTINCT * FROM operaciones
