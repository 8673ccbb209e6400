SELECT
    s.id_registro, d.nombre AS departamento, s.id_departamento, m.nombre AS municipio,
    s.id_municipio, p.nombre AS producto, s.id_producto, s.fecha, s.cantidad, p.precio,
    (s.cantidad * p.precio::DECIMAL(23, 2))::DECIMAL(23, 2) AS venta, s.estado, d.id_region
FROM (SELECT DISTINCT * EXCLUDE (id_linea, origen, recibido_en) FROM typed_lines) AS s
JOIN new_municipalities AS m USING (id_municipio, id_departamento)
JOIN new_departments AS d USING (id_departamento)
JOIN productos AS p USING (id_producto)
WHERE s.id_registro IS NOT NULL AND s.fecha IS NOT NULL AND s.cantidad > 0
