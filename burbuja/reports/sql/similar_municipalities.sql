WITH mixes AS (
    SELECT
        id_municipio, id_producto, sum(cantidad)::DOUBLE AS units,
        sqrt(sum(units * units) OVER (PARTITION BY id_municipio)) AS norm
    FROM operaciones
    WHERE cantidad > 0 AND id_municipio IS NOT NULL AND id_producto IS NOT NULL
    GROUP BY id_municipio, id_producto
),
peers AS (
    SELECT
        a.id_municipio, b.id_municipio AS peer_id,
        sum(a.units * b.units) / any_value(a.norm * b.norm) AS similarity, count(*) AS n_shared
    FROM mixes AS a JOIN mixes AS b USING (id_producto)
    WHERE a.id_municipio != b.id_municipio GROUP BY ALL
)
SELECT
    id_municipio,
    row_number() OVER (PARTITION BY id_municipio ORDER BY round(similarity, 9) DESC, peer_id)::INT
        AS peer_rank,
    peer_id, similarity, n_shared
FROM peers QUALIFY peer_rank <= 5
