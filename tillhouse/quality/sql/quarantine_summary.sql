WITH reasons(table_name, reason, n_rows) AS (
    SELECT table_name, 'null_key', null_key FROM silver_build
    UNION ALL
    SELECT table_name, 'repeated_key', repeated_key FROM silver_build
    UNION ALL
    SELECT table_name, 'orphan_category', orphaned FROM silver_build WHERE table_name = 'products'
    UNION ALL
    SELECT table_name, 'orphan_sale', orphaned FROM silver_build WHERE table_name = 'warranty'
    UNION ALL
    SELECT 'sales', reason, count(*) FROM sales_quarantine WHERE reason LIKE 'orphan%' GROUP BY reason
)
SELECT table_name, reason, n_rows, n_rows / rows_in AS share_of_input
FROM reasons
JOIN silver_build USING (table_name)
WHERE n_rows > 0
