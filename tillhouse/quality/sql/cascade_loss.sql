WITH lost_products AS (SELECT * FROM filled_products ANTI JOIN silver_category USING (category_id)),
lost_lines AS (
    SELECT sale_id, category_id, quantity * price::DECIMAL(28, 2) AS revenue
    FROM filled_sales
    JOIN lost_products USING (product_id)
    SEMI JOIN silver_stores USING (store_id)
),
lost_claims AS (
    SELECT DISTINCT claim_id, category_id
    FROM filled_warranty
    JOIN lost_lines USING (sale_id)
    ANTI JOIN silver_sales USING (sale_id)
)
SELECT
    category_id,
    count(product_id) AS products_lost,
    count(sale_id) AS lines_lost,
    coalesce(sum(revenue), 0)::DOUBLE AS revenue_lost,
    count(claim_id) AS claims_lost
FROM (FROM lost_products UNION ALL BY NAME FROM lost_lines UNION ALL BY NAME FROM lost_claims)
GROUP BY category_id
