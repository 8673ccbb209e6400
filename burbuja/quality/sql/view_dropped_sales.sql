SELECT
    id_registro, id_departamento, id_municipio, id_producto, fecha, cantidad, estado,
    unknown_department AS no_department, unknown_municipality AS no_municipality,
    unknown_product AS no_product
FROM judged_sales WHERE unknown_department OR unknown_municipality OR unknown_product
