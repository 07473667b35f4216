SELECT
    store_id,
    store_region,
    total_store_revenue,
    avg(total_store_revenue) OVER (PARTITION BY store_region) AS region_mean,
    stddev_samp(total_store_revenue) OVER (PARTITION BY store_region) AS region_stddev,
    total_store_revenue / nullif(region_mean, 0) AS ratio_to_mean,
    (total_store_revenue - region_mean) / nullif(region_stddev, 0) AS z_score,
    CASE WHEN z_score > 2 THEN 'high' WHEN z_score < -2 THEN 'low' ELSE 'none' END AS outlier
FROM trading_stores
WHERE store_region IS NOT NULL
