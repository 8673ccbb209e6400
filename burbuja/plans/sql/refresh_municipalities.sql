WITH voted AS (
    SELECT
        *,
        count(nombre) OVER (PARTITION BY id_municipio, nombre) AS name_votes,
        count(id_departamento) OVER (PARTITION BY id_municipio, id_departamento) AS parent_votes
    FROM municipios WHERE id_municipio IS NOT NULL
),
stored AS (
    SELECT
        id_municipio,
        first(nombre ORDER BY name_votes DESC, nombre) AS nombre,
        first(id_departamento ORDER BY parent_votes DESC, id_departamento) AS id_departamento
    FROM voted GROUP BY id_municipio
),
merged AS (
    SELECT
        id_municipio,
        coalesce(n.nombre, s.nombre) AS nombre,
        coalesce(n.id_departamento, s.id_departamento) AS id_departamento,
        CASE
            WHEN s.id_municipio IS NULL THEN 'inserted'
            WHEN n.id_municipio IS NULL THEN 'kept'
            WHEN coalesce(n.nombre, s.nombre) IS DISTINCT FROM s.nombre
                OR coalesce(n.id_departamento, s.id_departamento) IS DISTINCT FROM s.id_departamento
                THEN 'updated'
            ELSE 'unchanged'
        END AS merge_action
    FROM stored AS s FULL JOIN new_municipalities AS n USING (id_municipio)
)
SELECT *, (SELECT count(*) FROM operaciones WHERE id_municipio = merged.id_municipio) AS n_sales
FROM merged
