SELECT
    category_id,
    repair_status,
    count(*) AS n_claims,
    count(*) / (sum(count(*)) OVER (PARTITION BY category_id))::DOUBLE AS claim_share,
    sum(is_early_failure)::BIGINT AS early_failures,
    median(days_to_claim)::DOUBLE AS median_days_to_claim
FROM gold_warranty
JOIN silver_products USING (product_id)
GROUP BY category_id, repair_status
