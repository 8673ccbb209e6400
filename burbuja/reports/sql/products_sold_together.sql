WITH members AS (
    SELECT DISTINCT id_municipio, date_trunc('week', fecha) AS monday, id_producto AS item
    FROM operaciones
    WHERE cantidad > 0 AND id_municipio IS NOT NULL AND item IS NOT NULL AND fecha IS NOT NULL
),
baskets AS (SELECT count(DISTINCT (id_municipio, monday)) FROM members),
shares AS (SELECT item, count(*) / (FROM baskets) AS share FROM members GROUP BY item),
pairs AS (
    SELECT id_municipio, monday, a.item AS product_a, b.item AS product_b
    FROM members AS a JOIN members AS b USING (id_municipio, monday) WHERE a.item < b.item
),
counted AS (
    SELECT 2 AS set_size, product_a, product_b, NULL::BIGINT AS product_c, count(*) AS n_baskets
    FROM pairs GROUP BY product_a, product_b
    UNION ALL
    SELECT 3, product_a, product_b, item, count(*)
    FROM pairs JOIN members USING (id_municipio, monday)
    WHERE product_b < item GROUP BY product_a, product_b, item
)
SELECT
    set_size,
    row_number() OVER (
        PARTITION BY set_size ORDER BY n_baskets DESC, product_a, product_b, product_c
    )::INT AS set_rank,
    product_a, product_b, product_c, n_baskets,
    n_baskets / (FROM baskets) / (a.share * b.share * coalesce(c.share, 1)) AS lift
FROM counted
JOIN shares AS a ON a.item = product_a
JOIN shares AS b ON b.item = product_b
LEFT JOIN shares AS c ON c.item = product_c
WHERE n_baskets >= 2
QUALIFY set_rank <= 100
