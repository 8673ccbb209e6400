SELECT * FROM vista ORDER BY departamento NULLS LAST, municipio NULLS LAST, producto NULLS LAST
