WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY category_id) AS n_baskets
    FROM (SELECT DISTINCT sale_id, category_id FROM priced_lines WHERE quantity > 0)
)
SELECT
    a.category_id,
    b.category_id AS attached_category_id,
    a.n_baskets,
    count(*) AS n_both,
    count(*) / a.n_baskets AS attach_rate,
    count(*) / a.n_baskets / (b.n_baskets / (SELECT count(DISTINCT sale_id) FROM contents)) AS lift
FROM contents AS a
JOIN contents AS b ON a.sale_id = b.sale_id AND a.category_id <> b.category_id
GROUP BY a.category_id, b.category_id, a.n_baskets, b.n_baskets
