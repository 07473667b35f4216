SELECT
    store_region,
    side,
    (rank() OVER (
        PARTITION BY store_region, side ORDER BY if(side = 'top', -1, 1) * total_store_revenue
    ))::INTEGER AS place,
    store_id,
    store_name,
    total_store_revenue
FROM (SELECT *, unnest(['top', 'bottom']) AS side FROM trading_stores)
WHERE store_region IS NOT NULL
QUALIFY place <= 3
