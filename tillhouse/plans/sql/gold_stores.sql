SELECT
    located_stores.*,
    revenue::DOUBLE AS total_store_revenue,
    (rank() OVER (PARTITION BY store_region ORDER BY revenue DESC NULLS LAST))::INTEGER AS rank_by_region
FROM located_stores
LEFT JOIN (SELECT store_id, sum(revenue) AS revenue FROM priced_lines GROUP BY ALL) USING (store_id)
