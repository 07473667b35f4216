SELECT
    w.*,
    product_id,
    (claim_date - sale_date)::INTEGER AS days_to_claim,
    coalesce(claim_date - sale_date BETWEEN 1 AND 89, false)::INTEGER AS is_early_failure,
    ((2000 * count(*) OVER (PARTITION BY product_id) + n_lines) // (2 * n_lines)) / 10
        AS claim_pct_per_product
FROM silver_warranty AS w
JOIN lead_lines USING (sale_id)
JOIN (SELECT product_id, count(*) AS n_lines FROM silver_sales GROUP BY ALL) USING (product_id)
