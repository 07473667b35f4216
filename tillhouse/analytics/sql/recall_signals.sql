SELECT
    product_id,
    category_id,
    count(*) AS n_sales,
    sum(failed_early)::BIGINT AS early_sales,
    (sum(early_sales) OVER category)::DOUBLE / (sum(n_sales) OVER category)::DOUBLE AS category_rate,
    n_sales * category_rate AS expected_early,
    (early_sales - expected_early) / nullif(sqrt(expected_early * (1 - category_rate)), 0) AS z_score
FROM sale_waits
GROUP BY product_id, category_id
WINDOW category AS (PARTITION BY category_id)
QUALIFY early_sales >= 3 AND z_score > 3
