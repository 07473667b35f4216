SELECT *
FROM gold_stores
WHERE total_store_revenue IS NOT NULL
