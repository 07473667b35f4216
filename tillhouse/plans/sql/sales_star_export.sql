WITH claims AS (
    SELECT sale_id, product_id, count(*) AS filed, sum(is_early_failure) AS early
    FROM gold_warranty
    GROUP BY ALL
)
SELECT
    sale_id, product_id, sale_date, store_id, quantity, revenue::DOUBLE AS total_revenue,
    product_name, price_bucket, product_age_yrs, category_name, city, country, store_region,
    coalesce(filed, 0) AS n_claims,
    coalesce(early, 0)::BIGINT AS n_early_failures
FROM priced_lines
JOIN silver_category USING (category_id)
JOIN gold_products USING (product_id)
JOIN located_stores USING (store_id)
LEFT JOIN claims USING (sale_id, product_id)
