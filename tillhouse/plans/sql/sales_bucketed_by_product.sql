SELECT
    p.product_id,
    p.category_id,
    price_bucket,
    count(sale_id) AS n_lines,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(revenue), 0)::DOUBLE AS revenue,
    max(sale_date) AS last_sale_date
FROM gold_products AS p
LEFT JOIN priced_lines USING (product_id)
GROUP BY ALL
