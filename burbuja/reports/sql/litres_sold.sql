SELECT
    id_departamento, sale_year,
    count(*) AS n_sales,
    count(*) FILTER (coalesce(size.unit, '') = '') AS n_unsized,
    coalesce(sum(
        cantidad * coalesce(try_cast(size.pack AS DOUBLE), 1)
        * try_cast(replace(size.number, ',', '.') AS DOUBLE) / if(size.unit = 'ml', 1000, 1)
    ), 0) AS litres
FROM (
    SELECT
        *,
        regexp_extract(
            lower(regexp_replace(producto, '[\s\x0B\xA0]+', ' ', 'g')),
            '(\d+(?:[.,]\d+)?) ?(ml|l)(?: x(\d+)|[^a-z]|$)', ['number', 'unit', 'pack']
        ) AS size
    FROM regional_view
)
GROUP BY ALL
