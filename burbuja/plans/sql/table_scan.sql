SELECT * FROM operaciones
