SELECT
    sale_id,
    sale_date,
    store_id,
    l.product_id,
    category_id,
    quantity,
    min(days_to_claim) FILTER (days_to_claim > 0) AS wait,
    coalesce(max(is_early_failure), 0) AS failed_early
FROM lead_lines AS l
LEFT JOIN gold_warranty USING (sale_id)
GROUP BY ALL
