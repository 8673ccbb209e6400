SELECT
    p.id_producto, vigente_desde, precio,
    count(*) FILTER (fecha < vigente_desde) AS n_before,
    coalesce(sum(cantidad) FILTER (fecha < vigente_desde), 0)::BIGINT AS units_before,
    count(*) FILTER (fecha >= vigente_desde) AS n_after,
    coalesce(sum(cantidad) FILTER (fecha >= vigente_desde), 0)::BIGINT AS units_after
FROM announced_prices AS p
LEFT JOIN operaciones AS s ON s.id_producto = p.id_producto
    AND cantidad > 0 AND fecha BETWEEN vigente_desde - 28 AND vigente_desde + 27
GROUP BY ALL
