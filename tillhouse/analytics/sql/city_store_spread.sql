SELECT
    country,
    city,
    count(*) AS n_stores,
    avg(total_store_revenue) AS avg_revenue,
    min(total_store_revenue) AS min_revenue,
    max(total_store_revenue) AS max_revenue,
    max_revenue - min_revenue AS revenue_gap,
    first(store_id ORDER BY total_store_revenue DESC, store_id) AS best_store_id,
    first(store_id ORDER BY total_store_revenue, store_id) AS worst_store_id
FROM trading_stores
WHERE city IS NOT NULL
GROUP BY country, city
HAVING count(*) >= 2
