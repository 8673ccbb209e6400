SELECT
    *,
    units / sum(units) OVER (PARTITION BY id_region) AS region_share,
    sum(units) OVER (PARTITION BY id_producto) / sum(units) OVER () AS national_share,
    region_share / national_share AS affinity
FROM (
    SELECT id_region, id_producto, sum(cantidad)::BIGINT AS units
    FROM regional_view WHERE cantidad > 0 AND id_region IS NOT NULL GROUP BY ALL
)
