SELECT
    product_age_yrs,
    sum(revenue)::DOUBLE AS total_revenue,
    sum(quantity)::BIGINT AS units_sold,
    count(DISTINCT product_id) AS num_products
FROM priced_lines
JOIN gold_products USING (product_id)
GROUP BY ALL
ORDER BY product_age_yrs NULLS FIRST
