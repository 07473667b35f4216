SELECT
    product_id,
    count(*) AS n_lines,
    sum(quantity)::BIGINT AS units_sold,
    sum(revenue) AS revenue,
    count(DISTINCT store_id) AS n_stores
FROM priced_lines
GROUP BY product_id
