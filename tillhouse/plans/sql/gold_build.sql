SELECT 'category' AS table_name, count(*) AS n_rows, 0::DOUBLE AS control_total, 0::BIGINT AS n_marked
FROM silver_category
UNION ALL
SELECT 'products', count(*), coalesce(fsum(price), 0), count(*) FILTER (price_bucket = 'premium')
FROM gold_products
UNION ALL
SELECT 'stores', count(*), coalesce(fsum(total_store_revenue), 0), count(*) FILTER (rank_by_region = 1)
FROM gold_stores
UNION ALL
SELECT 'sales', count(*), coalesce(fsum(total_revenue), 0), count(*) FILTER (rev_bucket = 'high')
FROM gold_sales
UNION ALL
SELECT 'warranty', count(*), coalesce(fsum(days_to_claim), 0), count(*) FILTER (is_early_failure = 1)
FROM gold_warranty
