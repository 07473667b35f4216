SELECT
    category_id,
    category_name,
    sum(revenue)::DOUBLE AS total_revenue,
    avg(revenue)::DOUBLE AS avg_txn_revenue,
    stddev_samp(revenue) AS revenue_volatility
FROM priced_lines
JOIN silver_category USING (category_id)
GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST, category_id
