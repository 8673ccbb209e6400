SELECT DISTINCT
    id_linea, id_cambio, id_registro, origen, accion,
    (epoch_us(cambiado_en) - epoch_us(recibido_en)) // 1000000 AS delay_seconds
FROM typed_lines JOIN operaciones_cambios USING (id_registro)
WHERE accion IN ('U', 'D') AND cambiado_en BETWEEN recibido_en AND recibido_en + INTERVAL 72 HOUR
