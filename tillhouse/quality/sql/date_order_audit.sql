SELECT
    'sale_before_launch' AS violation,
    sale_id,
    product_id,
    NULL::VARCHAR AS claim_id,
    sale_date AS event_date,
    (launch_date - sale_date)::INTEGER AS days_early
FROM silver_sales
JOIN silver_products USING (product_id)
WHERE sale_date < launch_date
UNION ALL
SELECT 'claim_before_sale', sale_id, product_id, claim_id, claim_date, -days_to_claim
FROM gold_warranty
WHERE days_to_claim < 0
