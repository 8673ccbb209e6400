SELECT
    id_registro, id_departamento, id_municipio, id_producto, fecha, cantidad, estado, reject_reason
FROM judged_sales
