WITH rated AS (
    SELECT store_id, failed_early, avg(failed_early) OVER (PARTITION BY category_id) AS rate
    FROM sale_waits
)
SELECT
    store_id,
    count(*) AS n_sales,
    sum(failed_early)::BIGINT AS early_sales,
    sum(rate) AS expected_early,
    early_sales / nullif(expected_early, 0) AS failure_ratio,
    (early_sales - expected_early) / nullif(sqrt(sum(rate * (1 - rate))), 0) AS z_score
FROM rated
GROUP BY store_id
