SELECT
    * EXCLUDE (category_id, revenue),
    revenue::DOUBLE AS total_revenue,
    CASE WHEN quantity > 0 THEN 'sale' WHEN quantity < 0 THEN 'return' END AS txn_type,
    CASE
        WHEN revenue > 3000 THEN 'high'
        WHEN revenue > 750 THEN 'medium'
        WHEN revenue > 0 THEN 'low'
        WHEN revenue < 0 THEN 'negative'
    END AS rev_bucket,
    (sum(revenue) OVER (PARTITION BY sale_date ORDER BY sale_id, product_id ROWS 6 PRECEDING))::DOUBLE
        AS rolling_7_day_rev
FROM priced_lines
