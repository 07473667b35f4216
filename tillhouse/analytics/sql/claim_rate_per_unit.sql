SELECT
    product_id,
    n_lines,
    units_sold,
    count(claim_id) AS n_claims,
    CASE WHEN units_sold > 0 THEN 100 * n_claims / units_sold END AS claim_pct_per_unit,
    100 * n_claims / n_lines AS claim_pct_per_line
FROM product_volumes
LEFT JOIN gold_warranty USING (product_id)
GROUP BY product_id, n_lines, units_sold
