SELECT
    product_id,
    units_sold,
    sum(is_early_failure)::BIGINT AS early_failures,
    avg(days_to_claim) AS avg_days_to_claim,
    early_failures / nullif(units_sold, 0) AS early_failure_rate
FROM gold_warranty
JOIN product_volumes USING (product_id)
GROUP BY product_id, units_sold
ORDER BY early_failure_rate DESC NULLS LAST, product_id
