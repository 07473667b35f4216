SELECT
    ['region_category', 'region', 'category', 'total'][grouping(store_region, category_id) + 1] AS grain,
    store_region,
    category_id,
    count(*) AS n_lines,
    count(DISTINCT sale_id) AS n_sales,
    sum(quantity)::BIGINT AS units,
    sum(revenue)::DOUBLE AS revenue
FROM priced_lines
JOIN located_stores USING (store_id)
GROUP BY CUBE (store_region, category_id)
HAVING count(*) > 0
