SELECT
    *,
    avg(total_store_revenue) OVER () AS avg_region_revenue,
    total_store_revenue - avg_region_revenue AS revenue_vs_region_avg
FROM gold_stores
WHERE store_region = 'APAC'
ORDER BY rank_by_region, store_id
