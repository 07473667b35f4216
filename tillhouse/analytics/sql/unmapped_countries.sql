SELECT
    country,
    if(country = 'unknown', 'missing', 'unmapped') AS reason,
    count(*) AS n_stores,
    coalesce(fsum(total_store_revenue), 0) AS revenue,
    revenue / nullif((SELECT sum(revenue)::DOUBLE FROM priced_lines), 0) AS revenue_share
FROM gold_stores
WHERE coalesce(store_region, 'UNKNOWN') = 'UNKNOWN'
GROUP BY country
