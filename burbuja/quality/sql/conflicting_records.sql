SELECT
    id_registro, count(*) AS n_rows, count(DISTINCT s) AS n_versions,
    concat_ws(
        ',',
        if(count(DISTINCT [id_departamento]) > 1, 'id_departamento', NULL),
        if(count(DISTINCT [id_municipio]) > 1, 'id_municipio', NULL),
        if(count(DISTINCT [id_producto]) > 1, 'id_producto', NULL),
        if(count(DISTINCT [fecha]) > 1, 'fecha', NULL),
        if(count(DISTINCT [cantidad]) > 1, 'cantidad', NULL),
        if(count(DISTINCT [estado]) > 1, 'estado', NULL)
    ) AS differing_fields
FROM operaciones AS s WHERE id_registro IS NOT NULL
GROUP BY id_registro HAVING n_versions > 1
