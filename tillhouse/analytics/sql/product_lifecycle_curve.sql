SELECT
    l.category_id,
    date_diff('month', date_trunc('month', launch_date), date_trunc('month', sale_date))::INTEGER
        AS months_since_launch,
    sum(l.revenue)::DOUBLE AS revenue,
    sum(quantity)::BIGINT AS units,
    count(DISTINCT product_id) AS n_products,
    sum(l.revenue)::DOUBLE / n_products AS revenue_per_product,
    (sum(sum(l.revenue)) OVER (PARTITION BY l.category_id ORDER BY months_since_launch))::DOUBLE
        AS cumulative_revenue
FROM priced_lines AS l
JOIN silver_products USING (product_id)
WHERE sale_date IS NOT NULL AND launch_date IS NOT NULL
GROUP BY l.category_id, months_since_launch
