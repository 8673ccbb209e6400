SELECT * EXCLUDE (origen, recibido_en) FROM typed_lines
